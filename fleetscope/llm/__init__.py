"""Operators that prepare text collections for training language models.

Nothing else in the library imports this subpackage. Each module holds one operator
on DataFrames; ``jobs`` applies them to the tables of a data folder.
"""
