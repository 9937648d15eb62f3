"""Operators that prepare a text corpus for training language models.

Operators take DataFrames with `doc_id` and `text` columns, ignore other columns, and return one
row per input row unless documented otherwise. Nothing else in the library depends on this package.
"""
