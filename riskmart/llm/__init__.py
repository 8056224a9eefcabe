"""Operators that turn a raw text corpus into training data for language models.

They take DataFrames with a ``text`` column and, where documents must be identified, an integer
``doc_id``. Nothing else in the library depends on this package.
"""
