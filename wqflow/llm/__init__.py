"""Preparing text corpora for language-model training.

Each module holds one operator as functions from DataFrames to a DataFrame, and the job that applies it to the
``documents`` or ``pages`` table of a folder.  Nothing outside this package depends on it.
"""
