"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own interface on DataFrames;
``queries`` applies them to the standard corpus tables.
"""
