"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a table of documents (or web pages): a
general function of DataFrames, and a thin job that applies it to the tables
of a folder. Nothing outside this package imports it.
"""
