"""Tallyhouse: a retail invoice warehouse built on Spark DataFrames."""

__version__ = "0.1.0"
