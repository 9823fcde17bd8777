"""Operators that turn a text corpus into training data for language models.

Each module holds one operator, or the array arithmetic that its tasks do. Nothing else in the
library depends on this package.
"""
