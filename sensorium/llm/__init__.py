"""Operators that prepare text corpora and embeddings for model training.

Every operator takes DataFrames and returns DataFrames.  Documents have the
columns ``doc_id`` and ``text``; further columns are ignored or carried along,
as each docstring says.  ``jobs`` holds ready-made jobs over stored tables.
"""
