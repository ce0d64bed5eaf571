"""Streaming jobs that ingest payments and maintain amount statistics and fraud tables."""

from functools import reduce
from heapq import nlargest
from itertools import chain, pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyard.operators.merge import deduplicate_by_key
from tallyard.plans.payments import (
    fraud_aggregates,
    top_payments_by_category,
    state_year_amount_stats,
)
from tallyard.sources.datasets import TRANSACTIONS
from tallyard.sources.stored import AppendTable, KeyedTable, StoredTable
from tallyard.streaming.feed import Feed
from tallyard.workspace import checkpoint_df, new_scratch_path

_ID_BUCKETS = 16_384
_MAX_ID_RANGES = 64


def landed_payments(spark: SparkSession, output: str) -> AppendTable:
    """Return the output table of ``land_payments``."""
    return AppendTable(spark, f"{output}/payments")


def land_payments(spark: SparkSession, feed: Feed, output: str) -> StreamingQuery:
    """Append incoming payments to a table, dropping duplicates no matter how late they arrive.

    Each batch is anti-joined against the target table, so there is no streaming state to grow.
    Only the id column is read. Files are sorted by id, so the scan skips files and pages outside
    the batch's id ranges.
    """

    def append_new_payments(batch_df: DataFrame, batch_id: int) -> None:
        table = landed_payments(batch_df.sparkSession, output)
        new_payments = deduplicate_by_key(batch_df, "txn_id")
        if table.exists():
            incoming_ids = checkpoint_df(batch_df.select("txn_id"))
            existing_ids = (
                table.read()
                .filter(_build_id_range_filter(incoming_ids))
                .select("txn_id")
            )
            new_payments = new_payments.join(existing_ids, "txn_id", "left_anti")
        table.append(new_payments.sortWithinPartitions("txn_id"), batch_id)

    return feed.for_each_batch(
        feed.read(spark, TRANSACTIONS), output, append_new_payments
    )


def _build_id_range_filter(payments: DataFrame) -> Column:
    """Build a filter covering all ids in up to ``_MAX_ID_RANGES`` ranges, split at the widest gaps."""
    txn_id = F.col("txn_id")
    span = payments.agg(F.max(txn_id).cast("double") - F.min(txn_id) + 1).scalar()
    bucketed = payments.withColumn(
        "cell", F.floor(txn_id / F.greatest(span / _ID_BUCKETS, F.lit(2)))
    )
    id_ranges = sorted(
        bucketed.groupBy("cell")
        .agg(F.min(txn_id), F.max(txn_id))
        .drop("cell")
        .collect()
    )
    if not id_ranges:
        return F.lit(False)
    gaps = [(left[1], right[0]) for left, right in pairwise(id_ranges)]
    widest_gaps = nlargest(_MAX_ID_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    bounds = [id_ranges[0][0], *chain(*sorted(widest_gaps)), id_ranges[-1][1]]
    return reduce(or_, map(txn_id.between, bounds[::2], bounds[1::2]))


def state_year_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the output table of ``track_state_years``."""
    return KeyedTable(spark, f"{output}/state_years", ["state", "txn_year"])


def track_state_years(spark: SparkSession, feed: Feed, output: str) -> StreamingQuery:
    """Maintain amount statistics per state and year, upserting the changed groups."""
    stats = state_year_amount_stats(feed.read(spark, TRANSACTIONS))
    return feed.upsert_into(stats, output, state_year_table(spark, output))


def fraud_rate_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the output table of ``track_fraud_rates``."""
    return KeyedTable(spark, f"{output}/fraud_rates", ["category", "window_start"])


def track_fraud_rates(
    spark: SparkSession, feed: Feed, output: str, days: int = 7
) -> StreamingQuery:
    """Maintain fraud rates per category over sliding windows of ``days``, starting each midnight.

    The state is three counts per category and day, small enough to keep every window open for
    late payments.
    """
    rates = (
        feed.read(spark, TRANSACTIONS)
        .groupBy("category", F.window("ts", f"{days} days", "1 day"))
        .agg(*fraud_aggregates())
        .withColumn("window", F.col("window.start").cast("date"))
        .withColumnRenamed("window", "window_start")
    )
    return feed.upsert_into(rates, output, fraud_rate_table(spark, output))


def top_fraud_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the output table of ``track_top_frauds``."""
    return StoredTable(spark, f"{output}/top_frauds")


def track_top_frauds(
    spark: SparkSession, feed: Feed, output: str, k: int = 3
) -> StreamingQuery:
    """Maintain the ``k`` largest frauds per category in a table that can be read at any time.

    A fraud that drops out of the top ``k`` can never re-enter it, so no other state is needed.
    """
    columns = ["txn_id", "cc_number", "amt"]
    frauds = (
        feed.read(spark, TRANSACTIONS).filter("is_fraud").select("category", *columns)
    )

    def update_top_frauds(batch_df: DataFrame, batch_id: int) -> None:
        table = top_fraud_table(batch_df.sparkSession, output)
        candidates = batch_df.unionByName(
            table.read_or_empty(batch_df).select(*batch_df.columns)
        ).distinct()
        table.replace(
            top_payments_by_category(candidates, k).select(
                "category", "amt_rank", *columns
            ),
            batch_id,
        )

    return feed.for_each_batch(frauds, output, update_top_frauds)


def stream_transaction_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``land_payments`` over the payments table and return the ingested rows."""
    output = new_scratch_path(spark, "landing")
    land_payments(
        spark, Feed.of_table(TRANSACTIONS, data_dir), output
    ).awaitTermination()
    return landed_payments(spark, output).read()


def stream_state_year_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``track_state_years`` over the payments table and return the final statistics."""
    output = new_scratch_path(spark, "state-years")
    track_state_years(
        spark, Feed.of_table(TRANSACTIONS, data_dir), output
    ).awaitTermination()
    return state_year_table(spark, output).read()


def stream_weekly_fraud_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``track_fraud_rates`` over the payments table and return the final rates."""
    output = new_scratch_path(spark, "fraud-rates")
    track_fraud_rates(
        spark, Feed.of_table(TRANSACTIONS, data_dir), output
    ).awaitTermination()
    return fraud_rate_table(spark, output).read()


def stream_top_frauds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``track_top_frauds`` over the payments table and return the final ranking."""
    output = new_scratch_path(spark, "top-frauds")
    track_top_frauds(
        spark, Feed.of_table(TRANSACTIONS, data_dir), output
    ).awaitTermination()
    return top_fraud_table(spark, output).read()
