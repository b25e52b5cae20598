"""Operators that prepare a text corpus for language model training. See README.md in this directory.

Every operator takes a DataFrame with the columns ``doc_id`` (an integer) and ``text``.
"""
