"""Operators that prepare a text corpus for training language models.

Each module holds one operator; ``queries`` applies them to the tables of a folder.
The operators take DataFrames with ``doc_id`` and ``text`` (or ``vec_id`` and ``embedding``).
"""
