"""Spark SQL expression builders.

They return SQL strings, which keeps plans with hundreds of expressions fast to build.
"""
