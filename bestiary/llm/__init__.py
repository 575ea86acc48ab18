"""Operators that prepare a text corpus for training a language model.

Operators take DataFrames with an integer ``doc_id`` column and a ``text`` column, and ignore any
columns they do not reference. ``bestiary.llm.queries`` runs each operator on a directory of tables.
Nothing else in the library imports this package.
"""
