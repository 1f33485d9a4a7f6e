"""Preparation of text and embedding corpora for training language models.

Each module holds one operator: it takes DataFrames and parameters and returns
DataFrames.  :mod:`pedalcast.llm.queries` applies the operators to a folder of corpus
tables.
"""
