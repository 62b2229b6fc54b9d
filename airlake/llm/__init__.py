"""Preparing text, pages and vectors as training data for language models.

Each module holds one operation with a general function over any DataFrame and
a ``*_job(spark, data_dir)`` that applies it to the tables of a folder.
"""
