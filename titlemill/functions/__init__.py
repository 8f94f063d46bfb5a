"""Column expressions for cleaning, parsing and statistics. None of them uses a Python UDF."""
