"""Bin-pack tokenized pieces into as few training sequences as possible.

Only the length histogram, at most ``capacity`` rows, is collected to the driver. ``packing_plan``
turns it into packing patterns for the whole corpus. Each piece is then assigned a slot based on
its rank among pieces of the same length.
"""

from collections import Counter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyard.llm.frames import unnest_columns
from tallyard.llm.packing_plan import plan_sequences
from tallyard.session import shuffle_partitions
from tallyard.sources.files import literal_table
from tallyard.workspace import stage_to_parquet

_SLOT_SCHEMA = """
    length bigint, first_rank bigint, stop_rank bigint, copies bigint, first_sequence bigint,
    first_offset bigint"""


def pack_pieces(
    pieces_df: DataFrame, capacity: int = 2048, length_col: str = "length"
) -> DataFrame:
    """Add each piece's zero-based ``sequence_id`` and ``offset``, leaving no gaps between pieces.

    Pieces of equal length are interchangeable, and duplicate rows each get their own slot. Rows
    whose length is null, below 1 or above ``capacity`` are kept with nulls in both columns.
    Existing columns with the output names are overwritten. Empty input returns no rows.
    """
    spark = pieces_df.sparkSession
    length = F.when(
        F.col(length_col).between(1, capacity), F.col(length_col)
    ).otherwise(0)
    indexed_df = stage_to_parquet(
        pieces_df.select(
            F.struct("*").alias("row"),
            length.cast("bigint").alias("length"),
            F.monotonically_increasing_id().alias("number"),
        )
    )
    # Salt to avoid skew on common lengths: rank within each salt, then add the preceding counts.
    indexed_df = indexed_df.withColumn(
        "salt", F.pmod(F.xxhash64("number"), F.lit(shuffle_partitions(spark)))
    )
    counts_df = stage_to_parquet(
        indexed_df.groupBy("length", "salt").agg(F.count("*").alias("n"))
    )
    rank_offset = F.sum("n").over(Window.partitionBy("length").orderBy("salt")) - F.col(
        "n"
    )
    local_rank = (
        F.row_number().over(Window.partitionBy("length", "salt").orderBy("number")) - 1
    )
    ranked_df = indexed_df.withColumn("place", local_rank).join(
        counts_df.withColumn("before", rank_offset).hint("merge"), ["length", "salt"]
    )

    histogram = dict(
        counts_df.filter(F.col("length") > 0).groupBy("length").sum("n").collect()
    )
    # Each pattern nearly exhausts one length, so the slot table has O(capacity) rows.
    slots_df = literal_table(
        spark, list(_generate_slots(plan_sequences(histogram, capacity))), _SLOT_SCHEMA
    )
    rank = F.col("before") + F.col("place")
    in_rank_range = (rank >= F.col("first_rank")) & (rank < F.col("stop_rank"))
    assigned_df = ranked_df.join(
        F.broadcast(slots_df),
        (ranked_df["length"] == slots_df["length"]) & in_rank_range,
        "left",
    )
    slot_index = rank - F.col("first_rank")
    sequence_id = F.col("first_sequence") + F.call_function(
        "div", slot_index, F.col("copies")
    )
    offset = F.col("first_offset") + slot_index % F.col("copies") * slots_df["length"]
    return unnest_columns(
        assigned_df, F.struct(sequence_id.alias("sequence_id"), offset.alias("offset"))
    )


def assemble_sequences(packed_df: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Group packed ``token_pieces`` by sequence, with token ``ids``, document IDs and offsets."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", F.col(id_col).alias("id"), "ids"))
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            "n_tokens",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            F.col("pieces.id").alias(f"{id_col}s"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _generate_slots(patterns):
    assigned_counts, first_sequence = Counter(), 0
    for pieces, num_sequences in patterns:
        offset = 0
        for length, copies in pieces:
            first_rank = assigned_counts[length]
            assigned_counts[length] += copies * num_sequences
            yield length, first_rank, assigned_counts[
                length
            ], copies, first_sequence, offset
            offset += copies * length
        first_sequence += num_sequences
