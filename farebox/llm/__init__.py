"""Operators that turn a corpus of documents into training data for language models.

Each operator takes DataFrames with a ``doc_id`` and a ``text`` column (further columns are allowed) and
returns a DataFrame. ``jobs`` holds the runnable jobs over a lake's tables.
"""
