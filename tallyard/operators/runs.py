"""Gap-based sessionisation of events."""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tallyard.functions.dates import wall_clock_seconds


def merge_runs(
    intervals: DataFrame,
    key: Sequence[str],
    gap: timedelta,
    measures: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Merge each key's ``[first_ts, last_ts]`` intervals that are at most ``gap`` apart.

    An interval is a single event or an existing session, so new events can be merged incrementally.
    ``measures`` maps other columns to the aggregate function that combines them, such as ``F.sum``.

    Intervals that start in the same gap-sized time bucket always merge, so they are pre-aggregated
    before the shuffle. A key's window then has one row per bucket, regardless of its event count.
    """
    if gap < timedelta(seconds=1):
        raise ValueError("the gap must be at least one second")

    def merge_intervals(groups: GroupedData) -> DataFrame:
        return groups.agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            *(agg_fn(name).alias(name) for name, agg_fn in measures.items()),
        )

    time_bucket = F.floor(wall_clock_seconds("first_ts") / int(gap.total_seconds()))
    window = Window.partitionBy(*key).orderBy("first_ts")
    session_expiry = F.max("last_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    ) + F.lit(gap)
    sessionised = (
        merge_intervals(intervals.groupBy(*key, time_bucket.alias("_slot")))
        .withColumn("_opens_run", F.col("first_ts") > session_expiry)
        .withColumn("_run", F.count_if("_opens_run").over(window))
    )
    return merge_intervals(sessionised.groupBy(*key, "_run")).drop("_run")
