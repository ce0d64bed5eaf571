"""Filters and aggregations over timestamps, ages and intervals."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyard.functions.columns import ColumnOrName, all_not_null
from tallyard.functions.dates import age_years, elapsed_months
from tallyard.operators.aggregates import group_counts
from tallyard.operators.ordering import GroupRangePartitioner


def filter_within_year(df: DataFrame, start: str, end: str, year: int) -> DataFrame:
    """Keep rows whose ``start`` and ``end`` both fall in ``year``, in either order."""

    def is_in_year(name: str) -> Column:
        # A range filter in the column's own type is pushed down to the file scan, unlike
        # ``year(...) = n``.
        dtype = df.schema[name].dataType
        year_start, next_year_start = (
            F.lit(date(y, 1, 1)).cast(dtype) for y in (year, year + 1)
        )
        return (F.col(name) >= year_start) & (F.col(name) < next_year_start)

    return df.filter(is_in_year(start) & is_in_year(end))


def filter_under_age(
    df: DataFrame, ts: str, dob: str, limit: int = 21, exact: bool = False
) -> DataFrame:
    """Add ``age`` as of ``ts`` and keep rows where it is below ``limit``."""
    return df.withColumn("age", age_years(ts, dob, exact)).filter(F.col("age") < limit)


def time_span_agg(ts: ColumnOrName) -> Column:
    """Aggregate to a struct of ``row_count``, ``first_ts``, ``last_ts`` and ``elapsed_months``."""
    return F.struct(
        F.count(ts).alias("row_count"),
        F.min(ts).alias("first_ts"),
        F.max(ts).alias("last_ts"),
        elapsed_months(F.min(ts), F.max(ts)).alias("elapsed_months"),
    )


def time_span(df: DataFrame, ts: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the fields of ``time_span_agg`` for each group, or for the whole table."""
    return df.groupBy(*by).agg(time_span_agg(ts).alias("_span")).select(*by, "_span.*")


def month_histogram(df: DataFrame, date_col: ColumnOrName) -> DataFrame:
    """Return ``row_count`` per calendar ``month``, including null.

    ``is_peak`` flags the non-null months with the highest count.
    """
    monthly_counts = group_counts(df, [F.month(date_col).alias("month")])
    non_null_count = F.when(F.col("month").isNotNull(), F.col("row_count"))
    max_count = monthly_counts.agg(F.max(non_null_count)).scalar()
    return monthly_counts.withColumn(
        "is_peak", F.coalesce(non_null_count == max_count, F.lit(False))
    )


def count_open_per_day(
    df: DataFrame, by: Sequence[str], start: str, end: str, year: int
) -> DataFrame:
    """Return daily ``open_count``, ``started_count`` and ``ended_count`` per group for ``year``.

    An interval is open from its start date to its end date, inclusive. Days with no open intervals
    are omitted. Each interval produces three deltas regardless of its length. These are
    pre-aggregated by day, so a group's window covers at most a year of daily rows.
    """
    year_start = F.lit(date(year, 1, 1))
    year_end = F.lit(date(year, 12, 31))
    start_date = F.col(start).cast("date")
    end_date = F.col(end).cast("date")

    def build_delta(
        day: Column, delta: int, is_start: Column, is_end: Column
    ) -> Column:
        return F.struct(
            day.alias("day"),
            F.lit(delta).alias("step"),
            is_start.alias("starts"),
            is_end.alias("ends"),
        )

    false_lit = F.lit(False)
    deltas = F.array(
        build_delta(
            F.greatest(start_date, year_start), 1, start_date >= year_start, false_lit
        ),
        build_delta(F.least(end_date, year_end), 0, false_lit, end_date <= year_end),
        build_delta(
            F.date_add(F.least(end_date, year_end), 1), -1, false_lit, false_lit
        ),
    )
    group_window = Window.partitionBy(*by).orderBy("changed_on")
    is_change_day = (F.col("day") == F.col("changed_on")).cast("int")
    return (
        df.filter(
            (F.col(end) >= F.col(start))
            & (start_date <= year_end)
            & (end_date >= year_start)
        )
        .select(*by, F.inline(deltas))
        .groupBy(*by, F.col("day").alias("changed_on"))
        .agg(
            F.sum("step").alias("step"),
            F.count_if("starts").alias("starts"),
            F.count_if("ends").alias("ends"),
        )
        .withColumn("open_count", F.sum("step").over(group_window))
        .withColumn(
            "holds_until", F.date_sub(F.lead("changed_on").over(group_window), 1)
        )
        .filter(F.col("open_count") > 0)
        .withColumn("day", F.explode(F.sequence("changed_on", "holds_until")))
        .select(
            *by,
            "day",
            "open_count",
            (F.col("starts") * is_change_day).alias("started_count"),
            (F.col("ends") * is_change_day).alias("ended_count"),
        )
    )


def count_open_intervals(
    events: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    ts: str,
    start: str,
    end: str,
    out: str = "open_count",
) -> DataFrame:
    """Add to each event the number of same-key intervals containing its ``ts``, bounds inclusive.

    Uses a sweep line over events and interval endpoints to avoid a range join. Events are shuffled
    once, with hot keys split into blocks. Null keys never match, and intervals that end before
    they start are ignored.
    """
    start_phase, event_phase, end_phase = range(3)

    def build_endpoint(endpoint_col: str, phase: int, delta: int) -> Column:
        return F.struct(
            F.col(endpoint_col).alias(ts),
            F.lit(phase).alias("_phase"),
            F.lit(delta).alias("_step"),
        )

    endpoints = (
        intervals.filter(all_not_null(*keys))
        .filter(F.col(end) >= F.col(start))
        .select(
            *keys,
            F.inline(
                F.array(
                    build_endpoint(start, start_phase, 1),
                    build_endpoint(end, end_phase, -1),
                )
            ),
        )
    )
    probes = events.withColumn("_phase", F.lit(event_phase))
    order = [ts, "_phase"]
    partitioner = GroupRangePartitioner(
        probes.unionByName(endpoints, allowMissingColumns=True), keys, order
    )
    deltas = endpoints.groupBy(*keys, *order).agg(F.sum("_step").alias(out))
    running_counts = partitioner.sweep(deltas, {out: F.sum}, probes=probes)
    return (
        running_counts.filter(F.col("_phase") == event_phase)
        .drop("_phase")
        .fillna(0, out)
    )
