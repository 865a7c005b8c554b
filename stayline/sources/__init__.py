"""Readers and writers for Parquet and CSV sources and the jobs' table store."""
