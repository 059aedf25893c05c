"""Operators that prepare text for training language models.

Each module holds one operator and, at its end, a function of
(spark, source_dir) that applies it to the whole tables of a folder.
"""
