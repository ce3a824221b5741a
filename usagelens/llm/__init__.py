"""Operators that prepare text and vectors for training language models.

Each module holds one operator with its general interface and the query that applies it
to a data folder; ``corpus_pipeline.py`` at the repository's top chains several of them.
Nothing outside this package imports it.
"""
