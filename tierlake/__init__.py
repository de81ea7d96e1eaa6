"""Streaming bronze, silver and gold tables on PySpark."""

__version__ = "0.1.0"
