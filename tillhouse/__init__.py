"""Tillhouse: a retail sales warehouse and its reports, built with PySpark."""

__version__ = "0.1.0"
