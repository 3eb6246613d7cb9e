"""Operators that prepare text corpora for training language models.

Each module holds one operator.  They take DataFrames of documents or web
pages and return DataFrames; ``queries`` applies them to a folder of tables.
"""
