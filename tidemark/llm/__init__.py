"""Operators that prepare text for training language models.

Every operator takes and returns DataFrames; Python code runs inside Spark tasks
over Arrow batches, in blocks of bounded size. Intermediate tables go to the
shared folder in ``spark.checkpoint.dir``.
"""
