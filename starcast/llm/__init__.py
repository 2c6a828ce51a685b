"""Prepare text corpora for language-model training: extract, filter, deduplicate, encode, pack and shard.

*Documents* are rows with an integer ``doc_id`` and a ``text``. Both are nullable, and ids need not be unique.
Operators that add columns overwrite input columns of the same name and preserve all others.
"""
