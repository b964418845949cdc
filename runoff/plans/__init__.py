"""End-to-end jobs over a folder of named Parquet tables.

Each job takes ``(spark, tables_dir)`` and returns a lazy DataFrame.
"""
