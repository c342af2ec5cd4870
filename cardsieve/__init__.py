"""Detect rare card payment fraud with Spark: profile, prepare, train, evaluate, explain and score."""

__version__ = "0.1.0"
