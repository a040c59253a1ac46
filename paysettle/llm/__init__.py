"""Operators that prepare text for training language models.

Each module holds one operator: DataFrames in, DataFrames out, with the work inside
Arrow batches or in Spark's own functions.
"""
