"""Data skew mitigation for inputs where one key, or one file, holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tallyard.operators.joins import join_null_safe
from tallyard.session import shuffle_partitions
from tallyard.workspace import checkpoint_df

BROADCAST_LIMIT_KEY = "spark.tallyard.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20

_SLOT_BYTES = 8


class Lookup:
    """A derived table, checkpointed and sized once, for joining to a large fact table.

    Spark does not know a derived table's size until it has also shuffled the facts. This class
    broadcasts the table if its estimated size is at most ``spark.tallyard.broadcastBytes``, which
    avoids shuffling the facts. Larger tables use a shuffle join, with the facts' hot keys salted
    unless ``unique_in_facts`` is set.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], unique_in_facts: bool = False
    ):
        self.table = checkpoint_df(table)
        self.unique_in_facts = unique_in_facts
        self.keys = list(keys)
        limit = table.sparkSession.conf.get(
            BROADCAST_LIMIT_KEY, str(DEFAULT_BROADCAST_BYTES)
        )
        row_bytes = _estimate_bytes(F.struct(*table.columns), table.schema)
        self.fits_broadcast = (self.table.agg(F.sum(row_bytes)).first()[0] or 0) <= int(
            limit
        )

    def attach(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        """Join the table to ``facts`` using null-safe equality on the join keys."""
        if self.fits_broadcast:
            return join_null_safe(facts, F.broadcast(self.table), self.keys, how)
        join_fn = join_null_safe if self.unique_in_facts else salted_join
        return join_fn(facts, self.table, self.keys, how)


def _estimate_bytes(value: Column, dtype: DataType) -> Column:
    """Estimate a value's size in bytes in Spark's in-memory row format."""
    slot_bytes = F.lit(_SLOT_BYTES).cast("long")
    if isinstance(dtype, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in dtype),
            slot_bytes,
        )
    if isinstance(dtype, MapType):
        key_bytes = _estimate_bytes(F.map_keys(value), ArrayType(dtype.keyType))
        return key_bytes + _estimate_bytes(
            F.map_values(value), ArrayType(dtype.valueType)
        )
    if isinstance(dtype, ArrayType):
        array_bytes = F.aggregate(
            value,
            slot_bytes,
            lambda acc, x: acc + _estimate_bytes(x, dtype.elementType),
        )
        return F.coalesce(array_bytes, slot_bytes)
    if isinstance(dtype, StringType | BinaryType):
        return slot_bytes + F.coalesce(F.octet_length(value), F.lit(0))
    return slot_bytes


def salted_join(
    facts: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left or anti shuffle join, salting hot keys in ``facts`` to avoid skew.

    A key with ``n`` shuffle partitions' worth of rows gets ``n`` salt values, and only its rows in
    ``table`` are replicated. The join is null-safe.
    """
    num_partitions = shuffle_partitions(facts.sparkSession)
    counts = facts.groupBy(*keys).agg(F.count("*").alias("_rows"))
    salts_per_key = F.ceil(
        F.col("_rows") * num_partitions / counts.agg(F.sum("_rows")).scalar()
    ).cast("int")
    # Safe to broadcast: fewer than ``num_partitions`` keys can exceed the average partition size.
    hot_keys = F.broadcast(
        checkpoint_df(
            counts.select(*keys, salts_per_key.alias("_ways")).filter("_ways > 1")
        )
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            join_null_safe(df, hot_keys, keys, "left")
            .withColumn("_salt", salt)
            .drop("_ways")
        )

    num_salts = F.coalesce("_ways", F.lit(1))
    # Salt by input partition id, which is stable across task retries and separates duplicate rows.
    salted_facts = add_salt(facts, F.spark_partition_id() % num_salts)
    salted_table = add_salt(table, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    joined = join_null_safe(
        salted_facts, salted_table.hint("merge"), [*keys, "_salt"], how
    )
    return joined.drop("_salt")


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few unsplittable files across all cores before costly per-row work.

    A scan that already uses every core is returned unchanged, so large inputs avoid a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    # Check the file count too: Spark can split a single Parquet row group into several
    # partitions, all but one of them empty.
    if df.rdd.getNumPartitions() <= num_cores and len(df.inputFiles()) < num_cores:
        return df.repartition(num_cores)
    return df
