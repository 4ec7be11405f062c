"""Column expressions and small helpers that run inside Spark tasks."""
