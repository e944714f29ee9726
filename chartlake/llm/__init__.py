"""Operators that turn crawled pages and raw documents into training data for language models.

Each operator takes DataFrames and returns one; ``jobs`` applies them to the corpus tables. Nothing
else in the library depends on this package.
"""
