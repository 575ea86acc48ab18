"""Scalar expression builders that take and return Spark SQL expressions as strings."""
