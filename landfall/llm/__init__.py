"""Operators that turn a text corpus into training data for language models.

Each operator's docstring lists its required input columns, usually ``doc_id`` and ``text``. Reports ignore all
other columns, and operators that return documents pass them through unchanged, regardless of their names.
"""
