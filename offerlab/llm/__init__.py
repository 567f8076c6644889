"""Operators that prepare a text corpus for training language models.

A *documents* table has an integer ``doc_id`` and a ``text`` column. Unless documented otherwise, an operator returns
one row per input row, including duplicates, and no rows for empty input. Results are added as columns,
overwriting input columns of the same name. All other columns pass through unchanged, including nulls.
"""
