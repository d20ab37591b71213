"""Profiling, feature engineering and price regression for product catalogues, on Spark."""

__version__ = "0.1.0"
