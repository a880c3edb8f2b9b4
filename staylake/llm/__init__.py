"""Preparation of text corpora for language-model training.

Each module holds one operator over a ``documents`` table (``doc_id``, ``text``,
``lang``, ``source``, ``n_chars``) or a table like it; ``jobs`` has one entry
point of ``(spark, source_dir)`` per operator.
"""
