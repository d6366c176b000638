"""Whole jobs over a folder of landed Parquet tables.

Every job is a function ``(spark, data_dir) -> DataFrame`` that reads the
tables it needs from ``data_dir`` and returns its result lazily (jobs that
write outputs return what they wrote, read back).
"""
