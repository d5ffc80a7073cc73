"""Operators that turn a large text corpus into training data for language models.

Each module holds one operator with its own interface; ``queries`` applies them to
the corpus tables. Nothing outside this package imports it.
"""
