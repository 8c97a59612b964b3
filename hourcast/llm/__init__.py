"""Operators that prepare text corpora for language-model training.

Each module holds one operator on DataFrames; ``jobs`` applies the operators to
the tables of a data folder.
"""
