"""Order-dependent per-card aggregations that handle late-arriving payments.

State is kept in stored tables rather than in Spark's state store, which would put a high-volume
card's entire history into a single task.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyard.functions.columns import all_not_null
from tallyard.functions.dates import month_start
from tallyard.operators.merge import deduplicate_by_key
from tallyard.operators.runs import merge_runs
from tallyard.operators.skew import Lookup
from tallyard.operators.trends import (
    merge_segment_summaries,
    summarise_segments,
    with_trend_verdict,
)
from tallyard.sources.datasets import TRANSACTIONS
from tallyard.sources.stored import AppendTable, KeyedTable
from tallyard.streaming.feed import Feed
from tallyard.workspace import checkpoint_df, new_scratch_path

_CARD_KEYS = ["cc_number"]
_CARD_MONTH_KEYS = ["cc_number", "month"]
_RUN_AGGREGATIONS = {"txn_count": F.sum, "fraud_count": F.sum, "max_amt": F.max}


def card_trend_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table maintained by ``track_card_trends``."""
    return KeyedTable(spark, f"{output}/card_trends", _CARD_KEYS)


def track_card_trends(spark: SparkSession, feed: Feed, output: str) -> StreamingQuery:
    """Maintain each card's rising or falling trend verdict, deduplicating redelivered payments.

    A late payment changes which payments are consecutive, so individual amounts are stored along
    with a summary per card-month. In-order payments update that summary incrementally. Only
    card-months that receive a late or duplicate payment are recomputed from history.
    """
    payments = (
        feed.read(spark, TRANSACTIONS)
        .filter(all_not_null("cc_number", "ts", "amt"))
        .select("cc_number", month_start("ts").alias("month"), "ts", "txn_id", "amt")
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        history = AppendTable(batch.sparkSession, f"{output}/history")
        monthly_table = KeyedTable(
            batch.sparkSession, f"{output}/card_months", _CARD_MONTH_KEYS
        )

        # Drive every step from the full batch, not just the new payments: if the job fails between
        # table writes, replaying the batch still updates the remaining tables.
        new_payments = incoming = checkpoint_df(deduplicate_by_key(batch, "txn_id"))
        has_state = monthly_table.exists()
        if has_state:
            new_payments, summaries = _compute_monthly_updates(
                incoming, history, monthly_table
            )
        else:
            summaries = _summarise_card_months(incoming)
        history.append(
            new_payments.sortWithinPartitions(*reversed(_CARD_MONTH_KEYS)), batch_id
        )
        monthly_table.upsert(summaries, batch_id)

        segments = (
            _filter_by_keys(monthly_table, incoming, _CARD_KEYS)
            if has_state
            else monthly_table.read()
        )
        verdicts = with_trend_verdict(
            merge_segment_summaries(segments, _CARD_KEYS, "month")
        )
        card_trend_table(batch.sparkSession, output).upsert(
            verdicts.withColumnRenamed("row_count", "txn_count"), batch_id
        )

    return feed.for_each_batch(payments, output, process_batch)


def _summarise_card_months(payments: DataFrame) -> DataFrame:
    return summarise_segments(payments, _CARD_MONTH_KEYS, ["ts", "txn_id"], "amt")


def _compute_monthly_updates(
    incoming: DataFrame, history: AppendTable, monthly_table: KeyedTable
) -> tuple[DataFrame, DataFrame]:
    """Return previously unseen payments and the updated summary of each affected card-month."""
    earliest = incoming.groupBy(*_CARD_MONTH_KEYS).agg(F.min("ts").alias("earliest"))
    stored = checkpoint_df(
        _filter_by_keys(monthly_table, earliest, _CARD_MONTH_KEYS).join(
            earliest, _CARD_MONTH_KEYS
        )
    )
    is_in_order = F.col("earliest") > F.col("last_place")
    recompute_keys = stored.filter(~is_in_order).select(*_CARD_MONTH_KEYS)

    new_payments = to_summarise = incoming
    if late_months := [
        month for (month,) in recompute_keys.select("month").distinct().collect()
    ]:
        existing_payments = checkpoint_df(
            history.read_matching(recompute_keys, F.col("month").isin(late_months))
        )
        new_payments = checkpoint_df(
            incoming.join(existing_payments, "txn_id", "left_anti").select(
                *incoming.columns
            )
        )
        to_summarise = existing_payments.unionByName(new_payments)
    prior_segments = (
        stored.filter(is_in_order).drop("earliest").withColumn("turn", F.lit(0))
    )
    segments = prior_segments.unionByName(
        _summarise_card_months(to_summarise).withColumn("turn", F.lit(1))
    )
    return new_payments, merge_segment_summaries(segments, _CARD_MONTH_KEYS, "turn")


def _filter_by_keys(
    monthly_table: KeyedTable, keys_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Semi-join the summaries with ``keys_df``. Each card has few, so there are no hot keys."""
    return monthly_table.read(
        lambda df: df.join(keys_df.select(*keys).distinct(), keys, "left_semi")
    )


def _run_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, f"{output}/runs", [*_CARD_KEYS, "first_ts"])


def read_bursts(spark: SparkSession, output: str, min_payments: int = 3) -> DataFrame:
    """Read the runs stored by ``track_card_runs`` that have at least ``min_payments`` payments."""
    return _run_table(spark, output).read().filter(F.col("txn_count") >= min_payments)


def track_card_runs(
    spark: SparkSession, feed: Feed, output: str, gap_minutes: int = 30
) -> StreamingQuery:
    """Sessionise each card's payments into runs with gaps of at most ``gap_minutes``.

    Short runs are stored too, since a late payment can extend one or merge two. Each batch is
    merged with the stored runs within the gap of its payments. Do not change the gap on restart.
    """
    gap = timedelta(minutes=gap_minutes)
    intervals = (
        feed.read(spark, TRANSACTIONS)
        .filter(all_not_null("cc_number", "ts"))
        .select(
            "cc_number",
            F.col("ts").alias("first_ts"),
            F.col("ts").alias("last_ts"),
            F.lit(1).alias("txn_count"),
            F.col("is_fraud").eqNullSafe(True).cast("int").alias("fraud_count"),
            F.col("amt").alias("max_amt"),
        )
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        runs = _run_table(batch.sparkSession, output)
        overlapping = (
            _read_overlapping_runs(runs, batch, gap)
            if runs.exists()
            else batch.limit(0)
        )
        merged = merge_runs(
            batch.unionByName(overlapping), _CARD_KEYS, gap, _RUN_AGGREGATIONS
        )
        runs.upsert(merged, batch_id, removed=overlapping)

    return feed.for_each_batch(intervals, output, process_batch)


def _read_overlapping_runs(
    runs: KeyedTable, intervals: DataFrame, gap: timedelta
) -> DataFrame:
    time_bounds = intervals.groupBy(*_CARD_KEYS).agg(
        (F.min("first_ts") - F.lit(gap)).alias("since"),
        (F.max("last_ts") + F.lit(gap)).alias("until"),
    )
    bounds_lookup = Lookup(time_bounds, _CARD_KEYS)
    earliest_day = bounds_lookup.table.agg(F.min("since").cast("date")).first()[0]
    is_recent = F.col("last_ts") >= F.lit(earliest_day).cast("timestamp_ntz")
    # Safe to filter at scan time: a run with the same start can only end later, so if one version
    # overlaps, all later versions do too.
    overlaps = (F.col("last_ts") >= F.col("since")) & (
        F.col("first_ts") <= F.col("until")
    )
    return checkpoint_df(
        runs.read(
            lambda df: bounds_lookup.attach(df.filter(is_recent)).filter(overlaps)
        )
    )


def stream_card_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``track_card_trends`` over the payments table and return the final verdicts."""
    output = new_scratch_path(spark, "card-trends")
    track_card_trends(
        spark, Feed.of_table(TRANSACTIONS, data_dir), output
    ).awaitTermination()
    return card_trend_table(spark, output).read()


def stream_card_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``track_card_runs`` over the payments table and return runs of at least 3 payments."""
    output = new_scratch_path(spark, "card-runs")
    track_card_runs(
        spark, Feed.of_table(TRANSACTIONS, data_dir), output
    ).awaitTermination()
    return read_bursts(spark, output)
