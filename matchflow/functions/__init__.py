"""Row-level SQL expression builders.

Each function takes a SQL expression, usually a column name, and returns a SQL expression, so they can be
composed and used in `selectExpr`, `where` or `spark.sql`. They use only Spark's built-in functions and
return null instead of raising an error on invalid input.
"""
