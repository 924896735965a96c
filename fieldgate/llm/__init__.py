"""Preparing text, page and embedding corpora for model training, as Spark jobs.

Each module holds one operator with a general interface (any DataFrame, column
names as arguments) and, below it, the ready-made job over the corpus tables.
"""
