"""Operators that prepare text and vectors as training data for language models.

Each module holds one operator with its own interface over any DataFrame, and
a job of ``(spark, root) -> DataFrame`` that applies it to the tables under a
root folder.
"""
