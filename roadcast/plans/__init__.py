"""End-to-end jobs composed from the operators.

Functions named ``*_job`` take ``(spark, tables_dir)`` -- a folder holding the
archive tables as ``{name}.parquet`` -- plus keyword parameters with defaults,
and return a DataFrame.
"""
