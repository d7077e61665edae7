"""Operators for preparing text corpora as training data.

Each module holds one operator with a general interface; ``queries`` applies
them to stored tables.
"""
