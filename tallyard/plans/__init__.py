"""Analyses over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

Each module has a companion ``*_sql`` module with equivalent queries in plain DuckDB SQL.
"""
