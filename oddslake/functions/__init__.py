"""Column expressions shared by the batch and streaming jobs.

Everything here builds :class:`pyspark.sql.Column` objects from built-in
functions, so it runs inside whole-stage code generation and never calls
back into Python per row.
"""
