"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface (DataFrames in and out) and the
jobs that apply it to the tables ``documents``, ``pages`` and ``benchmark`` of a folder.
"""
