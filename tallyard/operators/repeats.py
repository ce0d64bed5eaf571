"""Detection of duplicate records stored under different ids."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.operators.skew import Lookup
from tallyard.workspace import stage_to_parquet


def find_duplicate_records(
    df: DataFrame, row_id: str, content: Sequence[Column]
) -> DataFrame:
    """Return ``(row_id, first_id, copies)`` for each row that duplicates a lower id's ``content``.

    The comparison is null-safe. ``copies`` counts all rows with that content, including the first.
    Only ids and SHA-256 digests are shuffled, regardless of record width.
    """
    serialised = F.to_json(F.array(*(value.cast("string") for value in content)))
    digests = stage_to_parquet(
        df.select(row_id, F.unhex(F.sha2(serialised, 256)).alias("_digest"))
    )
    groups = digests.groupBy("_digest").agg(
        F.min(row_id).alias("first_id"), F.count("*").alias("copies")
    )
    duplicates = Lookup(groups.filter(F.col("copies") > 1), ["_digest"]).attach(digests)
    return duplicates.filter(F.col(row_id) > F.col("first_id")).drop("_digest")
