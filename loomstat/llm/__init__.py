"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface and, at the end,
a job that applies it to a whole table.  Nothing outside this package imports it.
"""
