"""Fraud analytics on large tables of labelled transactions, built on Spark."""

__version__ = "0.1.0"
