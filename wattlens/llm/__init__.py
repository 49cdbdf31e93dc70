"""Preparing text corpora for training language models.

Each module holds one operator on DataFrames of documents, pages or vectors;
``jobs`` applies them to stored tables.
"""
