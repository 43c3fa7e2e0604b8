"""Corpus preparation for language-model training: cleaning, deduplication, tokenisation and packing.

Operators take a DataFrame of documents with a ``text`` column and, where documents reference each other, an integer
``doc_id``. Texts are never truncated, and null text is treated as an empty string.
"""
