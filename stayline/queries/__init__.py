"""Predefined analytical queries over a folder of source Parquet tables.

Each query takes ``(spark, folder)`` and returns a DataFrame. Intermediate output is written to ``location``
if given, or to a new folder under ``spark.checkpoint.dir`` otherwise. A module's ``_sql`` counterpart holds
the equivalent DuckDB reference queries, and the tests compare their results.
"""
