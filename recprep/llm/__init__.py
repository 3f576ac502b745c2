"""Operators that prepare text corpora for language-model training.

Each module holds one operator: its function on DataFrames, and the named
query that applies it to a folder of tables. Python functions run inside
Spark tasks, so executors need this package installed or shipped with
``--py-files``.
"""
