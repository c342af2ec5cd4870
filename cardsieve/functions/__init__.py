"""Scalar expression helpers, written as Spark SQL strings so that thirty-column projections stay cheap to build."""
