"""Operators that clean, deduplicate and tokenize a text corpus for language-model training.

The input is any DataFrame with an integer `doc_id` column and a `text` column. Reporting functions
return a fixed schema with one row per input row. The `drop_...` and `redact` functions return the
documents with all input columns preserved. In both cases, extra input columns cannot collide with
the column names an operator uses.

Nothing else in shelfcast imports this package.
"""
