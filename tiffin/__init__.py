"""Tiffin: a Spark data warehouse for food delivery orders."""

__version__ = "0.1.0"
