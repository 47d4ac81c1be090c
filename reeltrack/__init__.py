"""A daily popularity tracker for films and series, built on PySpark."""

__version__ = "0.1.0"
