"""Operators that prepare text and embeddings for language-model training.

Each module holds one operator over Spark DataFrames with the columns of a
``documents``, ``pages`` or ``embeddings`` table; ``queries`` applies them to a
folder of such tables. Nothing else in the package depends on this one.
"""
