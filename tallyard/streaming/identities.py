"""Streaming validation of identity records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyard.operators.columns import with_non_inlined_column
from tallyard.plans.identities import with_validity_flags
from tallyard.sources.datasets import IDENTITIES
from tallyard.streaming.feed import Feed, await_all
from tallyard.workspace import new_scratch_path


def screen_identities(
    spark: SparkSession, feed: Feed, output: str
) -> list[StreamingQuery]:
    """Append records with a valid PESEL and card number to ``accepted``, others to ``quarantine``.

    A quarantined record's ``outcome`` is 'bad_national_id', 'bad_card' or 'bad_both'. Spark's file
    sink provides exactly-once semantics for both outputs.
    """
    is_valid_id = F.col("valid_pesel")
    is_valid_card = F.col("valid_cc")
    outcome = (
        F.when(is_valid_id & is_valid_card, "accepted")
        .when(is_valid_card, "bad_national_id")
        .when(is_valid_id, "bad_card")
        .otherwise("bad_both")
    )
    validated = with_validity_flags(feed.read(spark, IDENTITIES))
    screened = with_non_inlined_column(validated, "outcome", outcome).drop(
        "valid_pesel", "valid_cc"
    )
    is_accepted = F.col("outcome") == "accepted"
    return [
        feed.append_to(
            screened.filter(predicate).writeStream.format("parquet"), output, name
        )
        for name, predicate in (("accepted", is_accepted), ("quarantine", ~is_accepted))
    ]


def stream_identity_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``screen_identities`` over the identities table and return every record's outcome."""
    output = new_scratch_path(spark, "screening")
    await_all(screen_identities(spark, Feed.of_table(IDENTITIES, data_dir), output))
    reader = spark.read.schema("identity_id bigint, outcome string")
    return reader.parquet(f"{output}/accepted").union(
        reader.parquet(f"{output}/quarantine")
    )
