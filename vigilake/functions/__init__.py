"""Scalar expressions for security data, using only Spark's built-in functions.

Each function takes and returns Spark SQL expression strings, so the same definition works in
``selectExpr``, ``where``, higher-order function lambdas and the functions exposed to SQL users.
"""
