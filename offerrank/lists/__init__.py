"""Heuristic rankings that require no trained model, and their backtests."""
