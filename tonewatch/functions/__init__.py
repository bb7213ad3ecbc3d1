"""Column expressions: each maps one row to one value and runs no job."""
