"""Raw CSV ingestion with per-line validation, which flags invalid lines without failing the load."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyard.functions.columns import empty_to_null
from tallyard.functions.parsing import parse_csv_line, parse_as
from tallyard.operators.columns import with_non_inlined_column
from tallyard.operators.ordering import with_global_row_number
from tallyard.operators.skew import Lookup, ensure_parallelism
from tallyard.sources.datasets import TRANSACTION_LINES
from tallyard.sources.files import is_parquet
from tallyard.sources.stored import AppendTable
from tallyard.workspace import checkpoint_df

# Line validation verdicts, in evaluation order.
VERDICTS = ("header", "bad_shape", "missing_id", "bad_value", "good")

# Candidate types for inference, narrowest first, mapped to the Spark type used to parse each.
INFERRED_TYPES = {
    "int": "int",
    "bigint": "bigint",
    "double": "double",
    "date": "date",
    "timestamp": "timestamp_ntz",
    "boolean": "boolean",
}

# Numbers in file paths are zero-padded to this many digits, so that they sort numerically.
_NATURAL_SORT_DIGITS = 20


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzip text files as ``(line_id, file_name, line)``.

    Lines are numbered by file path in natural sort order (day9 before day10), then by position in
    the file. A path ending in ``.parquet`` is read as a table that already has this schema.
    """
    if is_parquet(path):
        return ensure_parallelism(
            spark.read.schema(TRANSACTION_LINES.schema).parquet(path)
        )
    return _read_numbered_lines(spark, path).select(*TRANSACTION_LINES.schema.names)


def read_deliveries(spark: SparkSession, path: str, ledger: AppendTable) -> DataFrame:
    """Like ``read_lines``, but with a ``(delivery, line_id)`` ordering that is stable across runs.

    Files are identified by name and content hash. Each new file is recorded in ``ledger`` with the
    next ``delivery`` number, and ``line_id`` restarts in each file. Lines from a Parquet table
    keep their existing stable ids and are all assigned to delivery 0.
    """
    if is_parquet(path):
        return read_lines(spark, path).select(
            F.lit(0).cast("bigint").alias("delivery"), "*"
        )
    lines = _read_numbered_lines(spark, path)
    file_key_cols = ["file_name", "digest"]
    file_offsets = lines.groupBy("file_path").agg(F.min("line_id").alias("first_line"))
    lines = Lookup(file_offsets, ["file_path"]).attach(lines)
    lines = lines.withColumn("line_id", F.col("line_id") - F.col("first_line") + 1)
    digest = F.bit_xor(F.xxhash64("line_id", "line")).alias("digest")
    files = checkpoint_df(
        lines.groupBy("file_path", "file_name", "first_line").agg(digest)
    )

    known_files = ledger.read_or_empty(
        files.select(*file_key_cols, F.col("first_line").alias("delivery"))
    )
    new_files = files.join(known_files, file_key_cols, "left_anti").groupBy(
        *file_key_cols
    )
    new_files = with_global_row_number(
        new_files.agg(F.min("first_line").alias("first_line")), ["first_line"]
    )
    if not new_files.isEmpty():
        delivery_number = F.col("list_position") + known_files.count()
        ledger.append(
            new_files.select(*file_key_cols, delivery_number.alias("delivery"))
        )
    delivery_lookup = files.join(ledger.read(), file_key_cols).select(
        "file_path", "delivery"
    )
    lines_with_delivery = Lookup(delivery_lookup, ["file_path"]).attach(lines)
    return lines_with_delivery.select("delivery", *TRANSACTION_LINES.schema.names)


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    lines = spark.read.text(path).select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("read_order"),
        F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))).alias(
            "file_name"
        ),
        F.col("value").alias("line"),
    )
    padded_path = F.regexp_replace(
        "file_path", "[0-9]+", "0" * _NATURAL_SORT_DIGITS + "$0"
    )
    natural_sort_key = F.regexp_replace(
        padded_path, f"0*([0-9]{{{_NATURAL_SORT_DIGITS}}})", "$1"
    )
    sort_keys = [natural_sort_key, "file_path", "file_block_start", "read_order"]
    return with_global_row_number(lines, sort_keys, "line_id")


def validate_lines(
    lines: DataFrame, schema: StructType, key_col: str, header_prefix: str
) -> DataFrame:
    """Parse each ``line`` into a typed ``record`` and add its ``verdict``, one of ``VERDICTS``.

    The verdict is 'bad_shape' for malformed quoting or a wrong field count, and 'bad_value' if a
    non-empty field cannot be parsed as its schema type.
    """
    raw_fields = {
        name: empty_to_null(F.get("_fields", index))
        for index, name in enumerate(schema.names)
    }
    dtypes = {field.name: field.dataType.simpleString() for field in schema}
    record = F.struct(
        *(
            parse_as(raw_fields[name], dtype).alias(name)
            for name, dtype in dtypes.items()
        )
    )
    parse_failures = (
        raw_fields[name].isNotNull() & F.col("record")[name].isNull()
        for name, dtype in dtypes.items()
        if dtype != "string"
    )
    verdict = (
        F.when(F.col("line").startswith(header_prefix), "header")
        .when(~F.size("_fields").eqNullSafe(len(schema)), "bad_shape")
        .when(raw_fields[key_col].isNull(), "missing_id")
        .when(reduce(or_, parse_failures, F.lit(False)), "bad_value")
        .otherwise("good")
    )
    parsed_lines = with_non_inlined_column(
        lines.withColumn("_fields", parse_csv_line("line")), "record", record
    )
    return parsed_lines.withColumn("verdict", verdict).drop("_fields")


def infer_field_types(
    lines: DataFrame,
    field_count: int,
    header_prefix: str,
    string_fields: Sequence[int] = (),
) -> DataFrame:
    """Return ``value_count`` and the narrowest common type per ``file_name`` and ``field_number``.

    Malformed lines are ignored. ``string_fields`` (1-based) hold identifiers and remain strings.
    """
    value = F.col("value")
    records = lines.filter(~F.col("line").startswith(header_prefix))
    field_values = (
        with_non_inlined_column(records, "fields", parse_csv_line("line"))
        .filter(F.size("fields") == field_count)
        .select("file_name", F.posexplode("fields").alias("index", "value"))
        .withColumn("field_number", F.col("index") + 1)
    )
    type_names = [*INFERRED_TYPES, "string"]
    # Checking the first character rules out most plain strings before any pattern matching.
    should_parse = ~F.col("field_number").isin(*string_fields) & (
        F.substring(value, 1, 1).between("-", "9") | value.isin("true", "false")
    )
    candidate_ranks = (
        F.when(parse_as(value, dtype).isNotNull(), rank)
        for rank, dtype in enumerate(INFERRED_TYPES.values())
    )
    narrowest_rank = F.coalesce(
        F.when(should_parse, F.coalesce(*candidate_ranks)),
        F.lit(type_names.index("string")),
    )

    # Mixed numeric types are promoted to the widest one. Any other mix falls back to string.
    widest_rank = F.max("place")
    has_common_type = (widest_rank <= type_names.index("double")) | (
        F.min("place") == widest_rank
    )
    return (
        field_values.withColumn("place", F.when(value != "", narrowest_rank))
        .groupBy("file_name", "field_number")
        .agg(
            F.count("place").alias("value_count"),
            F.when(has_common_type, F.lit(type_names)[widest_rank])
            .otherwise("string")
            .alias("inferred_type"),
        )
    )
