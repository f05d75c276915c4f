"""Daily load forecasting for many grid regions on Apache Spark."""

__version__ = "0.2.0"
