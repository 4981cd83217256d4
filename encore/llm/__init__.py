"""Operators that turn crawled text into training data: cleaning, deduplication, encoding, storage, search.

Each module holds one operator that takes and returns DataFrames; ``jobs`` applies them to the
corpus tables.  Nothing else in the library imports this subpackage.
"""
