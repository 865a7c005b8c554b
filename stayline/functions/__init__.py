"""Builders for scalar Spark SQL expressions.

Each function takes and returns SQL strings for use in ``selectExpr``, ``where`` or ``expr``.
A wide projection therefore needs only one JVM call per column, and no expression needs a Python
worker. Results are independent of ANSI mode and the session time zone.
"""
