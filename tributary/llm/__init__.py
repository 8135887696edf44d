"""Preparation of text corpora for training language models.

Each module holds one operator as plain functions on DataFrames. :mod:`tributary.llm.queries`
applies them to the tables ``documents``, ``pages`` and ``benchmark`` of a folder. Nothing
else in the library depends on this subpackage.
"""
