"""Column expressions. All are built from Spark functions and ignore the session time zone."""
