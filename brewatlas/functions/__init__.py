"""Row-level SQL expression builders.

Each function takes column names (or any Spark SQL expressions) and returns a Spark SQL expression string, for use
in `selectExpr`, `where`, `F.expr` or `spark.sql`. They use built-in functions only, so they benefit from codegen.
"""
