"""Operators that prepare text collections for language-model training.

Each module holds one operator as a function on DataFrames; ``jobs`` applies
them to a folder of tables (``documents``, ``embeddings``, ``benchmark``,
``labels``).
"""
