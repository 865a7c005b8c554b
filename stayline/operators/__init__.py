"""Generic table operators that take and return DataFrames, with no churn-specific logic."""
