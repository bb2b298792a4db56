"""Operators for preparing language-model training data at scale.

Every operator takes and returns DataFrames, reads only the columns it is
given, and returns a new table keyed by the row's id, so extra columns of the
input never clash with its results.
"""
