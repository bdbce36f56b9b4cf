"""Operators that prepare text, pages and embeddings for model training.

Each operator takes a DataFrame and returns a DataFrame; :mod:`queries` applies
them to the tables of a data folder.  Nothing else in the library imports this
subpackage.
"""
