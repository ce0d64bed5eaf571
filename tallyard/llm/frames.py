"""Apply NumPy batch functions to a DataFrame's text column in chunks of bounded byte size."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 1 << 20
BATCH_BYTES = 4 << 20
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
KEY_COLUMNS = ("id_hash", "text_hash")

BatchFunction = Callable[..., Mapping[str, Sequence]]


def to_utf8_bytes(text_col: str | Column) -> Column:
    """Cast a text column to binary, replacing nulls with empty bytes."""
    column = F.col(text_col) if isinstance(text_col, str) else text_col
    return F.coalesce(column.cast("binary"), F.lit(b""))


def document_key(id_col: str, text_col: str) -> list[Column]:
    """Build ``KEY_COLUMNS``, a non-null join key shared only by rows with the same id and text."""
    return [
        F.xxhash64(id_col).alias(KEY_COLUMNS[0]),
        F.xxhash64(to_utf8_bytes(text_col)).alias(KEY_COLUMNS[1]),
    ]


def nest_columns(documents: DataFrame, text_col: str, *extra_cols: Column) -> DataFrame:
    """Return ``(row, text, *extra_cols)``, nesting the input in ``row`` to avoid name collisions."""
    return documents.select(
        F.struct("*").alias("row"), to_utf8_bytes(text_col).alias("text"), *extra_cols
    )


def expand_struct(struct_col: Column) -> Column:
    """Expand a struct into columns, evaluating it only once even if a later filter reads them."""
    return F.inline(F.array(struct_col))


def unnest_columns(df: DataFrame, result_col: Column) -> DataFrame:
    """Flatten ``row`` and append the fields of ``result_col``, replacing columns of the same name."""
    expanded_df = df.select("row", expand_struct(result_col))
    added_cols = expanded_df.columns[1:]
    added_cols_lower = {name.lower() for name in added_cols}
    passthrough_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_cols_lower
    ]
    return expanded_df.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols), *added_cols
    )


def make_text_udf(
    batch_fn: BatchFunction, schema: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that maps ``(bytes, *others)`` to one struct of ``schema`` per row.

    ``batch_fn`` receives one list per argument and returns one sequence per output field.
    """
    limit_arrow_batch_size(SparkSession.active())
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        batches = _apply_in_chunks(batch_fn, columns, arrow_schema, chunk_bytes)
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    return F.arrow_udf(process_batch, return_type)


def flat_map_texts(df: DataFrame, batch_fn: BatchFunction, schema: str) -> DataFrame:
    """Apply ``batch_fn`` to all columns as in ``make_text_udf``, allowing any number of output rows."""
    limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches):
        for batch in batches:
            yield from _apply_in_chunks(
                batch_fn, batch.columns, arrow_schema, CHUNK_BYTES
            )

    return df.mapInArrow(process_partition, schema)


def iter_chunks(
    columns: Sequence[pa.Array], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[list[list]]:
    """Yield chunks as one list per column, each with about ``chunk_bytes`` in the first column."""
    sizes = pc.binary_length(columns[0]).to_numpy().astype(np.int64)
    split_points = np.flatnonzero(np.diff(np.cumsum(sizes) // chunk_bytes)) + 1
    for start, end in pairwise([0, *split_points.tolist(), len(sizes)]):
        yield [column[start:end].to_pylist() for column in columns]


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def broadcast_with_class(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size object with its class definition. Workers cache it across tasks."""
    return spark.sparkContext.broadcast(_PickledByValue(value))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless the user has already configured a limit.

    Several copies of each batch are held in memory, across the JVM and Python.
    """
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, BATCH_BYTES)


class _PickledByValue:
    def __init__(self, value):
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self.pickled,)


def _apply_in_chunks(batch_fn, columns, schema, chunk_bytes):
    for chunk in iter_chunks(columns, chunk_bytes):
        yield pa.RecordBatch.from_pydict(batch_fn(*chunk), schema)
    # Workers are reused across tasks, and Arrow would otherwise retain this task's peak memory.
    pa.default_memory_pool().release_unused()
