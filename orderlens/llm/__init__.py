"""Operators that prepare text corpora for training language models.

Each module holds one operator: a function of DataFrames with its own parameters, and a query
function of (spark, data_dir) that applies it to a whole table. Helpers shared by several
operators are in ``words`` (hashed words of whole texts) and ``storage`` (shared checkpoints,
table reads). Nothing outside this package imports it.
"""
