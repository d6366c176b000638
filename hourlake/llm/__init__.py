"""Operators that prepare text for training language models.

Each module holds one operator as functions of DataFrames, and beside it the
job ``(spark, data_dir) -> DataFrame`` that applies it to a folder of landed
Parquet tables.  Nothing outside this package depends on it.
"""
