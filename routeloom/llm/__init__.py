"""Operators that prepare a text corpus for language model training.

Operators take a DataFrame with `doc_id` and `text`. Additional columns may have any name: an operator
that passes input columns through overwrites those that share a name with its outputs and preserves the rest.
Nothing else in the library depends on this package.
"""
