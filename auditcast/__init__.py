"""Spark jobs for fraud detection in transaction reports and annual time series forecasting."""

__version__ = "0.1.0"
