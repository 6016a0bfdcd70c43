"""Operators that prepare text corpora for language-model training.

Each module holds one operator on DataFrames and a query function of
(spark, folder) that applies it to the whole `documents` or `conversations`
table of that folder.
"""
