"""Preparing text corpora for training language models.

Each module holds one operator as a function from DataFrames to a DataFrame,
and one job of ``(spark, folder)`` that applies it with production settings to
a whole table.  Nothing else in the library imports this package.
"""
