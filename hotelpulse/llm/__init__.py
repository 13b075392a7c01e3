"""Jobs that prepare text corpora and vectors for training language models.

Each module holds one operator that takes and returns DataFrames, and a ``*_job`` that applies
it to the tables of a data folder.
"""
