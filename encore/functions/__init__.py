"""Column expressions shared by the jobs; each is a native Spark expression."""
