"""Audited sales and customer reporting over invoice lines, built on Apache Spark."""

__version__ = "0.1.0"
