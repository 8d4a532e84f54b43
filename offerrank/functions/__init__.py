"""Column expressions. All are built-in Spark SQL, so no Python runs on the executors."""
