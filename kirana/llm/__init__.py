"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface and, at the end, the named job
``(spark, data_dir) -> DataFrame`` that applies it to a whole table.  Nothing outside this
subpackage imports it.
"""
