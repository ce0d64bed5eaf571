"""CSV, JSON and Parquet readers and writers for any Hadoop-compatible file system."""

import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tallyard.operators.skew import ensure_parallelism
from tallyard.sources.datasets import Dataset
from tallyard.sources.tree import FileTree
from tallyard.workspace import stage_to_parquet

# RFC 4180, preserving whitespace. By default Spark escapes with a backslash and trims on write.
CSV_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# By default Spark writes timestamps with only millisecond precision.
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    string_cols: Sequence[str] = (),
    multi_line: bool = True,
) -> DataFrame:
    """Read plain or compressed CSV with a header, failing on malformed records.

    Without a ``schema``, types are inferred in an extra pass; ``string_cols`` then remain strings,
    which preserves leading zeros in identifiers. Disable ``multi_line`` if no field contains a line
    break: Spark can then split a large uncompressed file across tasks.
    """
    if schema is None:
        inferred_schema = (
            _with_strict_csv_options(spark.read, multi_line)
            .csv(path, inferSchema=True)
            .schema
        )
        schema = StructType(
            [
                StructField(f.name, StringType()) if f.name in string_cols else f
                for f in inferred_schema
            ]
        )
    return _with_strict_csv_options(spark.read, multi_line).csv(path, schema)


def _with_strict_csv_options(
    reader: DataFrameReader | DataStreamReader, multi_line: bool
):
    return reader.options(
        header=True, multiLine=multi_line, mode="FAILFAST", **CSV_DIALECT
    )


def write_csv(df: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write CSV with a header, readable by ``read_csv``. Empty strings are read back as null."""
    df.write.options(**CSV_DIALECT, **_TIMESTAMP_FORMAT_OPTIONS).csv(
        path, header=True, compression=compression
    )


def read_json(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a directory of JSON Lines files, failing on malformed records."""
    return spark.read.json(path, schema=schema, mode="FAILFAST")


def write_json(df: DataFrame, path: str, records_per_file: int | None = None) -> None:
    """Write JSON Lines files with at most ``records_per_file`` records each."""
    if records_per_file is not None and records_per_file < 1:
        raise ValueError("records_per_file must be at least 1")
    df.write.options(
        maxRecordsPerFile=records_per_file or 0, **_TIMESTAMP_FORMAT_OPTIONS
    ).json(path)


def is_parquet(path: str) -> bool:
    """Return whether ``path`` is a Parquet table rather than text files, based on its extension."""
    return path.rstrip("/").endswith(".parquet")


def read_export(
    spark: SparkSession, path: str, dataset: Dataset, single_pass: bool = False
) -> DataFrame:
    """Read a dataset with its schema: from Parquet if ``path`` ends in ``.parquet``, else from CSV.

    CSV columns are matched by header, ignoring order and case, and extra columns are dropped. A
    missing leading id column is generated. Unless ``single_pass`` is set, the CSV is parsed once
    and staged as Parquet, since gzip supports neither splitting nor column pruning.
    """
    if is_parquet(path):
        return spark.read.schema(dataset.schema).parquet(path)
    raw_df = load_csv_columns(spark.read, path, read_csv_header(spark, path), dataset)
    typed_df = cast_to_schema(ensure_parallelism(raw_df), dataset)
    return typed_df if single_pass else stage_to_parquet(typed_df)


def read_csv_header(spark: SparkSession, path: str) -> list[str]:
    """Return the header of one CSV file at ``path``, or an empty list if there are no rows."""
    if spark.read.text(path).isEmpty():
        return []
    first_row = spark.read.options(multiLine=True, **CSV_DIALECT).csv(path).first()
    return [header or "" for header in first_row or ()]


def load_csv_columns(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    headers: Sequence[str],
    dataset: Dataset,
) -> DataFrame:
    """Load the dataset's columns by name as strings, failing on a file with different ``headers``."""
    string_schema = StructType(
        [StructField(header, StringType()) for header in headers]
    )
    raw_df = _with_strict_csv_options(reader, multi_line=True).csv(
        path, string_schema, enforceSchema=False
    )
    aliases = {header.lower(): name for header, name in dataset.headers.items()}
    cols_by_name = {aliases.get(h.lower(), h.lower()): F.col(f"`{h}`") for h in headers}
    if dataset.schema[0].dataType == LongType() and not raw_df.isStreaming:
        cols_by_name.setdefault(dataset.schema[0].name, F.monotonically_increasing_id())
    missing_cols = [name for name in dataset.schema.names if name not in cols_by_name]
    if missing_cols:
        raise ValueError(
            f"{path} lacks these columns of {dataset.name}: {', '.join(missing_cols)}"
        )
    return raw_df.select(
        *(cols_by_name[name].alias(name) for name in dataset.schema.names)
    )


def cast_to_schema(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Cast string columns to the dataset's types, failing on invalid values."""
    return raw_df.select(
        *(F.col(field.name).cast(field.dataType) for field in dataset.schema)
    )


def write_outputs(
    output_dir: str, outputs: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write the outputs concurrently as Parquet to ``output_dir/<name>`` and read them back.

    Fails if an output already exists, so use a separate directory for each run. Outputs are staged
    under temporary names and renamed only after all writes succeed, so a failed run can be retried.
    """
    spark = next(iter(outputs.values())).sparkSession
    tree = FileTree(spark, output_dir)
    staging_prefix = f"_draft-{uuid.uuid4().hex}-"
    for name in filter(tree.exists, outputs):
        raise FileExistsError(f"{tree.locate(name)} already exists")

    def stage_output(name: str) -> None:
        outputs[name].write.parquet(tree.locate(staging_prefix + name))

    with ThreadPoolExecutor(len(outputs)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(stage_output), name)
            for name in outputs
        ]
    for future in futures:
        future.result()
    for name in outputs:
        tree.rename(staging_prefix + name, name)
    return {
        name: spark.read.schema(df.schema).parquet(tree.locate(name))
        for name, df in outputs.items()
    }


def literal_table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Build a small DataFrame via Arrow, which inlines ``rows`` in the plan and runs no tasks."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)
