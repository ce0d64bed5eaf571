"""Headerless CSV tables partitioned by a string column into ``column=value`` directories.

The partition value is stored in the path, not in the data files. Values that are not plain ASCII
are escaped, since a JVM in a non-UTF-8 locale cannot create such directories. A value too long for
a directory name is replaced by its digest, and the full value is encoded in nested subdirectories.
As usual with CSV, empty strings are read back as null.

Each write is staged in full in a hidden directory. A single rename commits it as ``_pending``, and
its partitions are then moved into place. If that is interrupted, the next write completes it first.
Replaced partitions are archived in ``_history``, so readers of the root see only current rows.
"""

import json
import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tallyard.functions.columns import empty_to_null
from tallyard.functions.parsing import is_full_match
from tallyard.operators.ordering import with_global_row_number
from tallyard.session import setting
from tallyard.sources.files import CSV_DIALECT, literal_table
from tallyard.sources.tree import FileTree
from tallyard.workspace import stage_to_parquet

# Partitions are listed and moved one at a time, so writes that affect more than this are rejected.
MAX_FOLDERS = 200_000

# Quoting all fields and setting the line separator preserves carriage returns and byte order marks.
_PARTITION_CSV_OPTIONS = {
    **CSV_DIALECT,
    "quoteAll": "true",
    "lineSep": "\n",
    "multiLine": "true",
}

# Prefixes every encoded partition name and replaces the percent sign in URL escapes.
_ESCAPE_CHAR = "~"
_DIGEST_PREFIX = "~~~"
_LEVEL_MARKER = "-"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MAX_NAME_BYTES = 255
_PENDING, _HISTORY = "_pending", "_history"


def write_partitioned(df: DataFrame, path: str, by: str, replace: bool = False) -> None:
    """Write ``df`` partitioned by ``by``. Overwriting an existing table requires ``replace``."""
    tree = _recover_table(df.sparkSession, path)
    existing = tree.names()
    if (existing or tree.exists(_HISTORY)) and not replace:
        raise FileExistsError(
            f"{path} already exists; pass replace=True to replace its table"
        )
    _replace_partitions(
        tree, df, by, retired=[name for name in existing if name.startswith(f"{by}=")]
    )


def append_partitioned(df: DataFrame, path: str, by: str, batch_id: int) -> None:
    """Append a micro-batch to the table, skipping it if it has already been committed."""
    tree = _recover_table(df.sparkSession, path)
    label = f"batch-{batch_id}"
    if not tree.exists(f"{_HISTORY}/{label}"):
        _replace_partitions(tree, df, by, label=label)


def upsert_partitioned(changes: DataFrame, path: str, by: str, key: str) -> DataFrame:
    """Upsert rows on their unique ``key``, moving them between partitions if ``by`` has changed.

    ``changes`` must have the table's columns. Only affected partitions are rewritten, and a missing
    table is treated as empty. Returns each change's key and ``outcome``: inserted or updated.
    """
    spark = changes.sparkSession
    tree = _recover_table(spark, path)
    key_counts = changes.groupBy(key).count()
    invalid_key = key_counts.filter(F.isnull(key) | (F.col("count") > 1)).first()
    if invalid_key:
        raise ValueError(f"each change needs a {key} of its own, unlike {invalid_key}")

    existing = tree.names()
    target_df = _scan(spark, tree, [""] if existing else [], changes.schema, by)
    old_partitions = target_df.select(
        key, F.coalesce(by, F.lit(_NULL_PARTITION)).alias("_former")
    )
    key_partitions = stage_to_parquet(
        changes.select(key, _partition_dir_name(by).alias("_new")).join(
            old_partitions, key, "left"
        )
    )
    affected = {
        name
        for (name,) in _collect_bounded(
            key_partitions.select(F.explode(F.array("_former", "_new")))
        )
    }
    stale_folders = [
        folder for folder in existing if _parse_partition_name(folder) in affected
    ]

    unchanged_df = _read_partitions(
        spark, tree, stale_folders, changes.schema, by
    ).join(key_partitions, key, "left_anti")
    _replace_partitions(
        tree,
        changes.unionByName(unchanged_df),
        by,
        retired=stale_folders,
        new_values=changes,
    )
    outcome = F.when(F.isnull("_former"), "inserted").otherwise("updated")
    return key_partitions.select(key, outcome.alias("outcome"))


def read_partitioned(
    spark: SparkSession, path: str, schema: StructType, by: str
) -> DataFrame:
    """Read the table with ``schema``, decoding the partition column ``by`` from the file paths."""
    return _read_partitions(spark, _open_for_read(spark, path), [""], schema, by)


def partition_values(
    spark: SparkSession, path: str, schema: StructType, by: str, value: str, col: str
) -> DataFrame:
    """Read only the ``by=value`` partition and return ``col`` numbered in order, nulls last."""
    (name,) = (
        literal_table(spark, [(value,)], f"`{by}` string")
        .select(_partition_dir_name(by))
        .first()
    )
    tree = _open_for_read(spark, path)
    folders = [
        folder for folder in tree.names() if _parse_partition_name(folder) == name
    ]
    partition_df = _read_partitions(spark, tree, folders, schema, by).select(col)
    return with_global_row_number(partition_df, [F.asc_nulls_last(col)]).select(
        "list_position", col
    )


def _escape_partition_value(by: str) -> Column:
    return F.replace(F.url_encode(by), F.lit("%"), F.lit(_ESCAPE_CHAR))


def _partition_dir_name(by: str) -> Column:
    value = empty_to_null(by)
    is_safe_name = is_full_match(value, "[ -z]+") & (value != _NULL_PARTITION)
    name = F.when(is_safe_name, value).otherwise(
        F.concat(F.lit(_ESCAPE_CHAR), _escape_partition_value(by))
    )
    # Spark may percent-encode any character outside this set, which takes three bytes.
    encoded_length = F.length(name) + 2 * F.regexp_count(
        name, F.lit("[^A-Za-z0-9 ~+._-]")
    )
    return (
        F.when(value.isNull(), _NULL_PARTITION)
        .when(encoded_length <= _MAX_NAME_BYTES - len(f"{by}=".encode()), name)
        .otherwise(F.concat(F.lit(_DIGEST_PREFIX), F.sha2(value, 256)))
    )


def _partition_value_from_path(by: str) -> Column:
    """Decode the original partition value from a file's path."""
    name = F.col(by)
    subpath = F.regexp_extract(
        "_metadata.file_path", f"((?:/{_LEVEL_MARKER}[^/]*)+)/[^/]*$", 1
    )
    escaped = F.coalesce(
        F.when(
            name.startswith(_DIGEST_PREFIX),
            F.replace(subpath, F.lit(f"/{_LEVEL_MARKER}")),
        ),
        F.when(name.startswith(_ESCAPE_CHAR), F.substr(name, F.lit(2))),
    )
    return F.coalesce(
        F.try_url_decode(F.replace(escaped, F.lit(_ESCAPE_CHAR), F.lit("%"))), name
    )


def _parse_partition_name(folder: str) -> str:
    return unquote(folder.partition("=")[2])


def _collect_bounded(partitions_df: DataFrame) -> list:
    rows = partitions_df.distinct().take(MAX_FOLDERS + 1)
    if len(rows) > MAX_FOLDERS:
        raise ValueError(f"a change may touch at most {MAX_FOLDERS} folders")
    return rows


def _replace_partitions(
    tree: FileTree,
    df: DataFrame,
    by: str,
    retired: Sequence[str] = (),
    label: str | None = None,
    new_values: DataFrame | None = None,
) -> None:
    """Replace the ``retired`` partitions with ``df``.

    If given, ``new_values`` must include every partition value in ``df`` that they do not have.
    """
    spark = df.sparkSession
    staging_dir = f"_draft-{uuid.uuid4().hex}"
    # Rebalancing limits the files per partition while still splitting skewed ones. Even tiny
    # partition directories take time to create, so avoid coalescing a small write into one task.
    with setting(spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k"):
        encoded_df = df.withColumn(by, _partition_dir_name(by)).hint("rebalance", by)
        encoded_df.write.partitionBy(by).options(**_PARTITION_CSV_OPTIONS).csv(
            tree.locate(f"{staging_dir}/new")
        )
    written = tree.names(f"{staging_dir}/new")
    _expand_digest_dirs(
        tree, staging_dir, written, df if new_values is None else new_values, by
    )
    plan = {
        "label": label or staging_dir.lstrip("_"),
        "retired": list(retired),
        "written": written,
    }
    tree.write_text(f"{staging_dir}/plan.json", json.dumps(plan))
    tree.make_folder(f"{staging_dir}/old")
    tree.rename(staging_dir, _PENDING)
    _apply_pending_commit(tree)


def _expand_digest_dirs(
    tree: FileTree, staging_dir: str, folders: Sequence[str], values: DataFrame, by: str
) -> None:
    """Move each digest-named partition's files into subdirectories that encode its full value."""
    digest_folders = [
        folder
        for folder in folders
        if _parse_partition_name(folder).startswith(_DIGEST_PREFIX)
    ]
    if not digest_folders:
        return
    subpath = F.regexp_replace(
        _escape_partition_value(by),
        f"(.{{1,{_MAX_NAME_BYTES - 1}}})",
        f"/{_LEVEL_MARKER}$1",
    )
    paths_df = values.select(_partition_dir_name(by).alias("name"), subpath)
    path_by_digest = dict(
        _collect_bounded(paths_df.filter(F.col("name").startswith(_DIGEST_PREFIX)))
    )
    for folder in digest_folders:
        path = path_by_digest.get(_parse_partition_name(folder), "")
        if not path:
            while (child := tree.names(folder + path)[0]).startswith(_LEVEL_MARKER):
                path += f"/{child}"
        target = f"{staging_dir}/new/{folder}{path}"
        tree.rename(f"{staging_dir}/new/{folder}", f"{staging_dir}/files")
        tree.make_folder(target.rpartition("/")[0])
        tree.rename(f"{staging_dir}/files", target)


def _apply_pending_commit(tree: FileTree) -> None:
    """Apply the pending commit. Every step is safe to retry."""
    plan = json.loads(tree.read_text(f"{_PENDING}/plan.json"))
    for folder in plan["retired"]:
        if not tree.exists(f"{_PENDING}/old/{folder}"):
            tree.rename(folder, f"{_PENDING}/old/{folder}")
    for folder in plan["written"]:
        _move_staged_path(tree, folder)
    tree.make_folder(_HISTORY)
    tree.rename(_PENDING, f"{_HISTORY}/{plan['label']}")


def _move_staged_path(tree: FileTree, path: str) -> None:
    try:
        tree.rename(f"{_PENDING}/new/{path}", path)
    except FileExistsError:
        for name in tree.names(f"{_PENDING}/new/{path}"):
            _move_staged_path(tree, f"{path}/{name}")


def _recover_table(spark: SparkSession, path: str) -> FileTree:
    tree = FileTree(spark, path)
    if tree.exists(_PENDING):
        _apply_pending_commit(tree)
    return tree


def _open_for_read(spark: SparkSession, path: str) -> FileTree:
    tree = FileTree(spark, path)
    if tree.exists(_PENDING):
        raise RuntimeError(
            f"{path} is halfway through a change; wait for its job or run it again"
        )
    return tree


def _scan(
    spark: SparkSession,
    tree: FileTree,
    folders: Sequence[str],
    schema: StructType,
    by: str,
) -> DataFrame:
    """Read ``folders``, leaving the encoded partition name in the ``by`` column."""
    data_schema = StructType([field for field in schema if field.name != by])
    reader = spark.read.schema(data_schema.add(by, StringType()))
    cores = spark.sparkContext.defaultParallelism
    # Run partition discovery with one task per core instead of Spark's one task per directory.
    with setting(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", cores
    ):
        path_options = {"basePath": tree.root} if folders else {}
        return reader.options(**path_options, **_PARTITION_CSV_OPTIONS).csv(
            list(map(tree.locate, folders))
        )


def _read_partitions(
    spark: SparkSession,
    tree: FileTree,
    folders: Sequence[str],
    schema: StructType,
    by: str,
) -> DataFrame:
    df = _scan(spark, tree, folders, schema, by)
    return df.withColumn(by, _partition_value_from_path(by)).select(*schema.names)
