"""Prepare a text corpus for training language models.

Each module provides one DataFrame operator, and `jobs` applies them to stored tables. Row-wise
operators return the input rows with additional columns; an input column with the same name as a
new one is overwritten, and all others pass through. The rest of the library doesn't depend on
this package.
"""
