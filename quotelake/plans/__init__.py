"""Jobs: each reads the stored tables of a folder and runs one analysis.

Every job takes ``(spark, tables_dir)`` and returns a DataFrame; the folder
holds one Parquet dataset per table (``<tables_dir>/<name>.parquet``).
"""
