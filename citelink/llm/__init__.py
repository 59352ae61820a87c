"""Operators that prepare text collections for language-model training.

Each module holds one operator as a function from DataFrames to DataFrames;
``queries`` applies them to stored tables.
"""
