"""Batch jobs that read files and write their results.

Each job takes input and output paths and returns the data it wrote. A companion function taking
``(spark, data_dir)`` runs the job on a directory of Parquet tables and writes to a scratch path.
The ``*_sql`` modules define equivalent queries in plain DuckDB SQL.
"""
