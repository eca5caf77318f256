"""Operators that prepare a text corpus for language-model training.

Inputs have an integer ``doc_id`` and a ``text`` column. *Reporting* operators return ``doc_id`` and
their own columns, one row per input row. *Cleaning* operators return the input columns, regardless
of their names. Ids may be null or duplicated; where order matters, nulls sort last.
"""
