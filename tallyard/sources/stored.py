"""Parquet tables with atomic appends and upserts that can be resumed safely after a failure."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructType

from tallyard.operators.joins import join_null_safe
from tallyard.operators.merge import latest_per_key
from tallyard.operators.skew import Lookup
from tallyard.sources.manifest import WRITE_COLUMN, Manifests, TableVersion

RowFilter = Callable[[DataFrame], DataFrame]

MAX_FOLDERS = 24

_TOMBSTONE_COLUMN = "_removed"


def _all_rows(rows: DataFrame) -> DataFrame:
    return rows


class StoredTable:
    """A Parquet table with atomic commits.

    A write whose ``batch_id`` is already committed is skipped, which gives ``foreachBatch``
    exactly-once semantics. Each write adds a directory. Once there are more than ``max_folders``,
    recent ones are compacted, skipping old directories larger than all later ones combined.
    """

    def __init__(self, spark: SparkSession, root: str, max_folders: int = MAX_FOLDERS):
        self._spark = spark
        self._manifests = Manifests(spark, root)
        self._max_folders = max_folders

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._manifests.latest() is not None

    def read(self, row_filter: RowFilter = _all_rows) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the result.

        ``row_filter`` is applied at scan time, before record versions are deduplicated. If it
        keeps one version of a record, it must also keep all later versions.
        """
        version = self._manifests.latest()
        if version is None:
            raise FileNotFoundError(f"nothing is stored at {self._manifests.root} yet")
        return self._rows(version.schema, version.folders, row_filter)

    def read_or_empty(self, template_df: DataFrame) -> DataFrame:
        """Read the table, or return an empty DataFrame with ``template_df``'s schema if missing."""
        return self.read() if self.exists() else template_df.limit(0)

    def read_matching(
        self, keys: DataFrame, predicate: Column | str = "true"
    ) -> DataFrame:
        """Read the rows matching ``keys``. ``predicate`` is pushed down to allow file skipping."""
        key_lookup = Lookup(keys.distinct(), keys.columns)
        return self.read(lambda rows: key_lookup.attach(rows.filter(predicate)))

    def replace(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the table with ``rows``."""
        parent = self._manifests.latest()
        if not _is_batch_committed(parent, batch_id):
            self._publish(parent, [], rows, rows.schema, batch_id)

    def _add(self, rows: DataFrame, schema: StructType, batch_id: int | None) -> None:
        parent = self._manifests.latest()
        if parent and parent.schema.simpleString() != schema.simpleString():
            raise ValueError(
                f"{self._manifests.root} holds {parent.schema.simpleString()}, "
                f"not {schema.simpleString()}"
            )
        if _is_batch_committed(parent, batch_id):
            return
        existing_folders = parent.folders if parent else []
        self._publish(parent, existing_folders, rows, schema, batch_id)
        if len(existing_folders) >= self._max_folders:
            self._merge_recent_folders()

    def _merge_recent_folders(self) -> None:
        version = self._manifests.latest()
        sizes = [self._manifests.size_of(folder) for folder in version.folders]
        start = 0
        while start < len(sizes) - 2 and sizes[start] > sum(sizes[start + 1 :]):
            start += 1
        compacted = (
            self._changes(version.schema, version.folders[start:])
            if start
            else self.read()
        )
        self._publish(
            version,
            version.folders[:start],
            compacted,
            version.schema,
            version.batch_id,
        )

    def _publish(
        self,
        parent: TableVersion | None,
        retained_folders: list[str],
        rows: DataFrame,
        schema: StructType,
        batch_id: int | None,
    ) -> None:
        folder = self._manifests.new_folder(parent)
        rows.write.parquet(self._manifests.locate(folder))
        self._manifests.publish(parent, schema, [*retained_folders, folder], batch_id)

    def _scan(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        reader = self._spark.read.schema(
            StructType([*schema]).add(WRITE_COLUMN, StringType())
        )
        paths = map(self._manifests.locate, folders)
        return reader.option("basePath", self._manifests.root).parquet(*paths)

    def _rows(
        self, schema: StructType, folders: Sequence[str], row_filter: RowFilter
    ) -> DataFrame:
        return row_filter(self._scan(schema, folders)).select(*schema.names)

    def _changes(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        """Return the compacted contents of ``folders``, which must exclude the base directory."""
        return self._scan(schema, folders).drop(WRITE_COLUMN)


class AppendTable(StoredTable):
    """An append-only table."""

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append ``rows`` to the table."""
        self._add(rows, rows.schema, batch_id)


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key, using null-safe key equality.

    Upserts write only deltas. Reads merge them with the base snapshot in the first directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        max_folders: int = MAX_FOLDERS,
    ):
        super().__init__(spark, root, max_folders)
        self.keys = list(keys)

    def upsert(
        self,
        rows: DataFrame,
        batch_id: int | None = None,
        removed: DataFrame | None = None,
    ) -> None:
        """Delete the ``removed`` rows, then upsert ``rows``, whose keys must be unique."""
        changes = rows
        if removed is not None and self.exists():
            tombstones = removed.withColumn(_TOMBSTONE_COLUMN, F.lit(True))
            changes = rows.unionByName(tombstones, allowMissingColumns=True)
        self._add(changes, rows.schema, batch_id)

    def _rows(
        self, schema: StructType, folders: Sequence[str], row_filter: RowFilter
    ) -> DataFrame:
        base_df = super()._rows(schema, folders[:1], row_filter)
        if len(folders) == 1:
            return base_df
        changed_keys = super()._rows(schema, folders[1:], row_filter).select(*self.keys)
        upserted_df = self._changes(schema, folders[1:], row_filter).filter(
            F.isnull(_TOMBSTONE_COLUMN)
        )
        unchanged_df = join_null_safe(base_df, changed_keys, self.keys, "left_anti")
        return unchanged_df.unionByName(upserted_df.select(*schema.names))

    def _changes(
        self,
        schema: StructType,
        folders: Sequence[str],
        row_filter: RowFilter = _all_rows,
    ) -> DataFrame:
        versions = row_filter(
            self._scan(
                StructType([*schema]).add(_TOMBSTONE_COLUMN, BooleanType()), folders
            )
        )
        latest = latest_per_key(
            versions, self.keys, [WRITE_COLUMN, F.isnull(_TOMBSTONE_COLUMN)]
        )
        return latest.drop(WRITE_COLUMN)


def _is_batch_committed(version: TableVersion | None, batch_id: int | None) -> bool:
    return version is not None and batch_id is not None and batch_id <= version.batch_id
