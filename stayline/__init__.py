"""Spark jobs for subscription churn analytics."""

__version__ = "0.1.0"
