"""Operators that turn web text into training data for language models.

Nothing else in the library depends on this package. ``queries`` applies each operator to a data
directory; the other modules take and return DataFrames.
"""
