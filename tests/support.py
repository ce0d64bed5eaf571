"""Helpers for building test tables and comparing results."""

import csv
import gzip
import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallyard.sources import datasets

DATASETS = {
    value.name: value
    for value in vars(datasets).values()
    if type(value) is datasets.Dataset
}

SQL_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "string": "VARCHAR",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}


def write_rows(path, dataset, rows):
    """Write dicts to a single Parquet file with the dataset's schema. Missing keys become null."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(dataset.schema)), path)


def write_tables(data_dir, **tables):
    """Write every dataset to ``data_dir``. Datasets not in ``tables`` are written empty."""
    for name, dataset in DATASETS.items():
        write_rows(dataset.path(data_dir), dataset, tables.get(name, []))
    return str(data_dir)


def write_csv_export(path, dataset, rows):
    """Write dicts as CSV with the dataset's export headers, gzipped if ``path`` ends in ``.gz``."""
    headers = {column: header for header, column in dataset.headers.items()}
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    opener = gzip.open if str(path).endswith(".gz") else open
    with opener(path, "wt", encoding="utf-8", newline="") as file:
        writer = csv.writer(file)
        writer.writerow(headers.get(name, name) for name in dataset.schema.names)
        writer.writerows(
            [row.get(name) for name in dataset.schema.names] for row in rows
        )
    return str(path)


def read_rows(data_dir, dataset):
    return pq.read_table(dataset.path(data_dir)).to_pylist()


def run_sql(sql, data_dir):
    connection = duckdb.connect()
    for name, dataset in DATASETS.items():
        connection.execute(f"CREATE VIEW {name} AS FROM '{dataset.path(data_dir)}'")
    return connection.sql(sql)


def assert_matches_sql(df, sql, data_dir):
    """Assert that ``df`` matches the query's column names, types and rows, ignoring row order."""
    expected = run_sql(sql, data_dir)
    assert [(name, SQL_TYPES[dtype]) for name, dtype in df.dtypes] == list(
        zip(expected.columns, map(str, expected.types))
    )
    assert_same_rows(df.collect(), expected.fetchall())


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, comparing floats with a tolerance of 1e-9."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    mismatches = [
        (a, e)
        for a, e in zip(actual, expected)
        if len(a) != len(e) or not all(map(_values_match, a, e))
    ]
    assert not mismatches[:3]
    assert len(actual) == len(expected)


def _sort_key(row):
    non_float_key = [repr(None if isinstance(value, float) else value) for value in row]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _values_match(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def get_executed_plan(df):
    """Execute ``df`` and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def has_valid_coordinates(lat, lng):
    return lat is not None and lng is not None and abs(lat) <= 90 and abs(lng) <= 180


def haversine_km(points, sites):
    """Return the pairwise distance matrix in km between ``(lat, lng)`` points and sites."""
    points = np.reshape(points, (-1, 1, 2))
    sites = np.reshape(sites, (1, -1, 2))
    lat_term, lng_term = np.moveaxis(np.sin(np.radians(sites - points) / 2) ** 2, 2, 0)
    cosines = np.cos(np.radians(points[..., 0])) * np.cos(np.radians(sites[..., 0]))
    return (
        2 * 6371.0088 * np.arcsin(np.sqrt(np.minimum(lat_term + cosines * lng_term, 1)))
    )
