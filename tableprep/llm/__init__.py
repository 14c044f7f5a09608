"""Operators that prepare text corpora, page lists and embeddings for training language models.

Each module holds one operator with a general interface (DataFrame in,
DataFrame out) and a ``run_*`` job that applies it to a folder of tables.
"""
