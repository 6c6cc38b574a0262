"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames and a thin job over the corpus tables
(``documents``, ``pages``, ``embeddings``, ``conversations``).  Import the modules directly;
nothing else in the library depends on this subpackage.
"""
