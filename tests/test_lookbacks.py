"""Test lookback window aggregates for correctness across range boundaries and shuffle volume."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tallyard.operators.ordering import GroupRangePartitioner
from tallyard.plans.histories import card_spending_velocity
from tallyard.plans.histories_sql import CARD_SPENDING_VELOCITY
from tests.support import assert_matches_sql, assert_same_rows, write_tables

# Falls in the daylight saving gap of the session time zone.
START = datetime(2020, 3, 8, 2, 30)


def write_payments(data_dir, payments):
    """Write synthetic payments from ``(card, offset from START, amount)`` tuples."""
    rows = [
        {"txn_id": n, "cc_number": card, "ts": START + offset, "amt": amt}
        for n, (card, offset, amt) in enumerate(payments)
    ]
    return write_tables(data_dir, card_transactions=rows + rows[::50])


def count_shuffled_rows(plan):
    """Return the total number of shuffle records written by an executed physical plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(plan.plan())
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        count_shuffled_rows(children.apply(n)) for n in range(children.size())
    )
    return child_total + (metric.get().value() if metric.isDefined() else 0)


def test_velocity_shuffles_about_one_row_per_payment(spark, tmp_path):
    rng = random.Random(0)
    payments = [
        (
            f"card {n % 300}" if n % 10 else "busy",
            timedelta(days=rng.uniform(0, 500)),
            1.25,
        )
        for n in range(6000)
    ]
    input_dir = write_payments(tmp_path, payments)

    result_df = card_spending_velocity(spark, input_dir)

    assert_matches_sql(result_df, CARD_SPENDING_VELOCITY, input_dir)
    shuffled_row_count = count_shuffled_rows(
        result_df._jdf.queryExecution().executedPlan()
    )
    assert len(payments) <= shuffled_row_count < 1.5 * len(payments)


@pytest.mark.parametrize(
    "days", [[0, 1, 30, 31, 400], range(70)], ids=["ties", "dense"]
)
def test_velocity_respects_window_bounds_across_hot_key_blocks(
    spark, tmp_path, as_if_large, days
):
    rng = random.Random(1)
    payments = [
        (
            "busy" if n % 20 else "quiet",
            timedelta(
                days=rng.choice(days), microseconds=rng.choice([-1, 0, 0, 0, 0, 1])
            ),
            rng.choice([None, -12.5, 1e9, rng.randrange(10_000) / 100]),
        )
        for n in range(3000)
    ]
    input_dir = write_payments(tmp_path, payments)
    assert_matches_sql(
        card_spending_velocity(spark, input_dir), CARD_SPENDING_VELOCITY, input_dir
    )


def test_delayed_sweep_distributes_ties_and_computes_probe_totals(spark, as_if_large):
    event_time = F.when(F.col("id") % 10 == 0, F.col("id") % 97).otherwise(40)
    events = spark.range(0, 1600, numPartitions=16).select(
        F.lit(None).cast("int").alias("key"),
        event_time.alias("at"),
        F.col("id").alias("value"),
    )
    probes = spark.range(200).select(
        F.lit(None).cast("int").alias("key"), F.col("id").alias("at")
    )
    delays = {"near": 1, "far": 50}

    totals = GroupRangePartitioner(events, ["key"], ["at"]).sweep(
        events, {"value": F.sum}, probes, delays
    )
    rows = totals.select(
        "at", "value", "value_near", "value_far", F.spark_partition_id()
    ).collect()

    event_rows = [(row.at, row.value) for row in events.collect()]

    def sum_up_to(cutoff):
        values = [value for ts, value in event_rows if ts <= cutoff]
        return sum(values) if values else None

    input_rows = event_rows + [(ts, None) for ts in range(200)]
    expected = [
        (ts, value, sum_up_to(ts - 1), sum_up_to(ts - 50)) for ts, value in input_rows
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert max(Counter(row[4] for row in rows).values()) < len(rows) / 2
