"""Time-series analyses of payments and road-work reports. Payments are deduplicated by ID."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.columns import normalize_text, all_not_null
from tallyard.functions.dates import wall_clock_micros, seconds_between
from tallyard.operators.merge import deduplicate_by_key
from tallyard.operators.ordering import GroupRangePartitioner
from tallyard.operators.stays import collapse_consecutive_values
from tallyard.sources.datasets import ROADWORKS, TRANSACTIONS
from tallyard.workspace import stage_to_parquet

LOOKBACKS = {"1d": timedelta(hours=24), "30d": timedelta(hours=720)}
MICROSECOND = timedelta(microseconds=1)
DELAY_THRESHOLDS_SECONDS = (0, 60, 3600, 86_400, 604_800, 2_592_000)


def _read_deduplicated_payments(
    spark: SparkSession, data_dir: str, needed: Sequence[str], *more: str
) -> DataFrame:
    payments = TRANSACTIONS.read(spark, data_dir).filter(all_not_null(*needed))
    return stage_to_parquet(
        deduplicate_by_key(payments.select("txn_id", *needed, *more), "txn_id")
    )


def card_spending_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the card's rolling 1-day and 30-day payment count and total for each payment.

    Windows include only the card's strictly earlier payments, and ``idle_seconds`` is the time
    since its latest earlier payment. Each rolling total is the cumulative total minus the
    cumulative total before the window, which avoids a self-join.
    """
    payments = _read_deduplicated_payments(spark, data_dir, ["cc_number", "ts"], "amt")
    # Use decimals to avoid floating-point error when subtracting cumulative totals.
    amount = F.col("amt").cast("decimal(38,8)")
    events = payments.withColumns(
        {"micros": wall_clock_micros("ts"), "count": F.lit(1), "amt": amount}
    )
    offset_micros = {
        period: duration // MICROSECOND + 1 for period, duration in LOOKBACKS.items()
    }
    cumulative = GroupRangePartitioner(events, ["cc_number"], ["micros"]).sweep(
        events,
        {"count": F.sum, "amt": F.sum, "ts": F.max},
        delays={"before": 1, **offset_micros},
    )

    def rolling_total(metric: str, period: str) -> Column:
        # Reserve one digit of precision, or Spark would round the difference of two decimals.
        exact_type, output_type = (
            ("decimal(37,8)", "double") if metric == "amt" else ("bigint", "bigint")
        )
        total, expired = (
            F.zeroifnull(f"{metric}_{suffix}").cast(exact_type)
            for suffix in ("before", period)
        )
        return F.round(total - expired, 2).cast(output_type).alias(f"{metric}_{period}")

    totals = (
        rolling_total(metric, period)
        for period in LOOKBACKS
        for metric in ("count", "amt")
    )
    return cumulative.select(
        "txn_id", *totals, seconds_between("ts_before", "ts").alias("idle_seconds")
    )


def cardholder_place_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each cardholder's location from the card's payments.

    Locations are compared ignoring case and surrounding spaces. Each interval uses the state and
    city from its first payment and ends when the next interval begins.
    """
    payments = _read_deduplicated_payments(
        spark, data_dir, ["cc_number", "ts", "state", "city"]
    )
    location = F.array(normalize_text("state"), normalize_text("city"))
    return collapse_consecutive_values(
        payments, ["cc_number"], ["ts", "txn_id"], location
    ).select(
        "cc_number",
        "stay_number",
        "first.state",
        "first.city",
        F.col("first.ts").alias("valid_from"),
        F.col("until").alias("valid_to"),
        F.col("row_count").alias("txn_count"),
    )


def feed_lateness(
    spark: SparkSession,
    data_dir: str,
    wait_seconds: Sequence[int] = DELAY_THRESHOLDS_SECONDS,
) -> DataFrame:
    """Count the late payments and road-work reports a stream would drop at each watermark delay.

    Records are assumed to arrive in ID order. A record's lateness is how far its event time lags
    the maximum event time seen so far.
    """
    payments = TRANSACTIONS.read(spark, data_dir).select("txn_id", "ts")
    feeds = {
        TRANSACTIONS.name: deduplicate_by_key(payments, "txn_id"),
        ROADWORKS.name: ROADWORKS.read(spark, data_dir).select("work_id", "start_time"),
    }
    tagged_feeds = (
        df.select(F.lit(feed), "*").toDF("feed", "id", "ts")
        for feed, df in feeds.items()
    )
    records = stage_to_parquet(
        reduce(DataFrame.union, tagged_feeds).filter(all_not_null("ts"))
    )
    partitioner = GroupRangePartitioner(records, ["feed"], ["id"])
    with_max_ts = partitioner.sweep(
        records.withColumn("latest", F.col("ts")), {"latest": F.max}
    )

    def summarise_lateness(feed: str, delay: int) -> Column:
        late_seconds = F.when(F.col("feed") == feed, F.col("late"))
        return F.struct(
            F.lit(feed).alias("feed"),
            F.lit(delay).cast("bigint").alias("wait_seconds"),
            F.count(late_seconds).alias("record_count"),
            F.count_if(late_seconds > delay).alias("late_count"),
            F.try_divide(F.count_if(late_seconds > delay), F.count(late_seconds)).alias(
                "late_share"
            ),
            F.max(late_seconds).alias("max_late_seconds"),
        )

    # Use a global aggregation so that empty feeds still produce summary rows.
    summaries = F.array(
        *(summarise_lateness(feed, delay) for feed in feeds for delay in wait_seconds)
    )
    lateness = with_max_ts.withColumn("late", seconds_between("ts", "latest"))
    return lateness.agg(summaries.alias("summaries")).select(F.inline("summaries"))
