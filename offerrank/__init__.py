"""Spark jobs that turn the logs of a discount-offer site into top-ten recommendation lists."""
