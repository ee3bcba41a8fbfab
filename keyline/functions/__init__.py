"""Column expressions: line splitting and the strict number grammar."""
