"""Transformations that take DataFrames and return DataFrames.

Large column expressions are cached per rule set, because building one takes hundreds of JVM calls
and every micro-batch reuses it.
"""
