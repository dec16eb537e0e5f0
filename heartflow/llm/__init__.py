"""Operators that prepare text corpora for training language models.

Each module holds one operator with its general interface and, at its end,
a query function of ``(spark, folder)`` that applies it to the tables of a
folder.
"""
