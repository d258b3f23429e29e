"""Preparation of text corpora for training language models, as Spark jobs.

Each module holds one operator with a general interface (DataFrame in, DataFrame out) and
the job that applies it to a folder of tables.  Nothing outside this package imports it.
"""
