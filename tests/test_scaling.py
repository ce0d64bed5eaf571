"""Test code paths for large or skewed tables, and physical plan properties that matter at scale."""

import re
from collections import Counter
from itertools import accumulate

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tallyard.operators.ordering import (
    BLOCK_COLUMN,
    GroupRangePartitioner,
    assign_range_blocks,
    running_total,
    with_global_row_number,
)
from tallyard.operators.ranking import top_k_candidates, top_k_per_group
from tallyard.operators.skew import BROADCAST_LIMIT_KEY, Lookup, salted_join
from tallyard.operators.temporal import count_open_intervals
from tallyard.operators.trends import trend_counts
from tallyard.plans import crosschecks, payments, roadworks
from tallyard.session import setting
from tallyard.sources.datasets import CITIES, ROADWORKS
from tallyard.sources.folders import write_partitioned
from tests.support import assert_matches_sql, assert_same_rows, get_executed_plan
from tests.test_plan_results import EXPECTED_SQL


def make_skewed_df(spark, num_rows=24_000):
    """Return a DataFrame where half the rows have a null key and the rest span 1,000 keys."""
    key = F.when(F.col("id") % 2 == 1, F.col("id") % 2000)
    return spark.range(0, num_rows, numPartitions=16).withColumn("key", key)


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=lambda query: query.__name__)
def test_result_matches_reference_sql_without_broadcast_or_cross_join(
    spark, awkward_dir, as_if_large, query
):
    result_df = query(spark, awkward_dir)
    assert_matches_sql(result_df, EXPECTED_SQL[query], awkward_dir)
    plan = get_executed_plan(result_df)
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoop", "EvalPython")
        if node in plan
    ]


def test_range_blocks_split_duplicate_rows(spark, as_if_large):
    sizes = Counter(
        row[BLOCK_COLUMN]
        for row in assign_range_blocks(
            make_skewed_df(spark).drop("id"), ["key"]
        ).collect()
    )
    assert max(sizes.values()) <= sizes.total() / 4


@pytest.mark.parametrize("order", ["id", "same"])
def test_range_partitioner_splits_only_hot_keys(spark, order):
    df = make_skewed_df(spark).withColumn("same", F.lit(1))
    sizes = Counter(
        GroupRangePartitioner(df, ["key"], [order])
        .apply(df)
        .select("key", BLOCK_COLUMN)
        .collect()
    )
    assert max(sizes.values()) <= sizes.total() / 8
    assert {block for key, block in sizes if key is not None} == {0}


def test_open_intervals_carry_across_hot_key_blocks(spark, as_if_large):
    events_df = spark.range(0, 5000, numPartitions=8).selectExpr(
        "0 AS key", "id % 1000 AS at"
    )
    spans = [
        (0, start, start + length)
        for start, length in [(0, 999), (5, 0), (5, 0), (300, 450)]
    ]
    intervals_df = spark.createDataFrame(spans, "key int, start bigint, end bigint")
    rows = count_open_intervals(
        events_df, intervals_df, ["key"], "at", "start", "end"
    ).collect()
    assert len(rows) == 5000
    assert all(
        count == sum(start <= ts <= end for _, start, end in spans)
        for _, ts, count in rows
    )


@pytest.mark.parametrize(
    "query", [payments.card_amount_trends, crosschecks.spending_during_roadworks]
)
def test_payments_shuffle_once_between_scan_and_window(spark, sample_dir, query):
    plan = get_executed_plan(query(spark, sample_dir))
    plan_above_scan = plan[
        : re.search(r"FileScan parquet \[ts#|FileScan parquet \[txn_id#", plan).start()
    ]
    assert (
        plan_above_scan.rpartition("Window")[2].count("Exchange hashpartitioning") == 1
    )
    assert "rangepartitioning" not in plan


def test_global_row_numbers_are_contiguous_across_blocks(spark, as_if_large):
    rows = (
        with_global_row_number(make_skewed_df(spark), [F.desc("key")])
        .orderBy("list_position")
        .collect()
    )
    assert [row.list_position for row in rows] == list(range(1, 24_001))
    keys = [row.key or 0 for row in rows]
    assert keys == sorted(keys, reverse=True)


def test_running_totals_carry_across_blocks(spark, as_if_large):
    totals = (
        running_total(make_skewed_df(spark), ["key"], ["id"], "id", "total")
        .orderBy("id")
        .collect()
    )
    for key in (None, 1, 1999):
        rows = [row for row in totals if row.key == key]
        assert [row.total for row in rows] == list(accumulate(row.id for row in rows))


def test_results_are_unchanged_by_task_retries(spark, as_if_large):
    def fail_on_first_attempt(batches):
        for batch in batches:
            yield batch
            if (
                TaskContext.get().attemptNumber() == 0
                and TaskContext.get().partitionId() % 5 == 0
            ):
                raise OSError("made to fail by the test")

    baseline_df = make_skewed_df(spark).withColumn("value", F.hash("id") % 7)
    flaky_df = baseline_df.mapInArrow(fail_on_first_attempt, baseline_df.schema)
    for transform in (
        lambda df: with_global_row_number(df, ["key", "id"]),
        lambda df: trend_counts(df, ["key"], ["id"], "value"),
    ):
        assert_same_rows(
            transform(flaky_df).collect(), transform(baseline_df).collect()
        )


def test_top_k_candidates_prune_rows_without_changing_result(spark):
    df = make_skewed_df(spark).withColumn(
        "value", F.when(F.col("key") == 1, 5).otherwise(F.hash("id"))
    )
    candidates_df = top_k_candidates(df, ["key"], "value")
    top_k_dfs = [
        top_k_per_group(input_df, ["key"], "value", tiebreak=["id"])
        for input_df in (candidates_df, df)
    ]
    assert_same_rows(*(top_k_df.collect() for top_k_df in top_k_dfs))
    assert candidates_df.filter("key IS NULL").count() < 10


def test_salted_join_distributes_hot_key_and_preserves_rows(spark, as_if_large):
    facts_df = make_skewed_df(spark)
    lookup_df = (
        facts_df.filter("id < 500")
        .select("key")
        .distinct()
        .withColumn("found", F.lit(True))
    )

    joined = salted_join(facts_df, lookup_df, ["key"], "left")
    joined = joined.withColumn("task", F.spark_partition_id()).collect()

    expected = [
        (row.id, row.key, (row.key or 0) < 500 or None) for row in facts_df.collect()
    ]
    assert_same_rows([row[:3] for row in joined], expected)
    assert len({row.task for row in joined if row.key is None}) >= 3


def test_partitioned_write_splits_only_large_partitions_across_tasks(spark, tmp_path):
    town = F.when(F.col("id") % 1000 == 0, "Small").otherwise("Huge")
    with setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k"):
        write_partitioned(
            make_skewed_df(spark).withColumn("town", town), str(tmp_path / "t"), "town"
        )
    assert len(list(tmp_path.glob("t/town=Huge/*.csv"))) >= 4
    assert len(list(tmp_path.glob("t/town=Small/*.csv"))) == 1


def test_lookup_size_is_measured_in_bytes_not_rows(spark):
    narrow_df = spark.range(10)
    wide_df = narrow_df.withColumn(
        "notes", F.array(F.struct(F.repeat(F.lit("x"), 1000).alias("text")))
    )
    with setting(spark, BROADCAST_LIMIT_KEY, 5000):
        assert Lookup(narrow_df, ["id"]).fits_broadcast
        assert not Lookup(wide_df, ["id"]).fits_broadcast


def test_scan_uses_year_predicate_pushdown_and_column_pruning(spark, sample_dir):
    with setting(spark, "spark.sql.maxMetadataStringLength", 2000):
        plan = get_executed_plan(
            roadworks.longest_roadworks_by_state(spark, sample_dir)
        )
    pushed_filters = plan.split("PushedFilters")[1]
    assert (
        "GreaterThanOrEqual(start_time" in pushed_filters
        and "LessThan(end_time" in pushed_filters
    )
    assert "description" not in plan


def test_top_k_applies_partial_limit_before_shuffle(spark, sample_dir):
    assert "row_number(), 3, Partial" in get_executed_plan(
        payments.top_frauds_by_category(spark, sample_dir)
    )


def test_nearest_city_join_avoids_shuffle_and_python_udfs(spark, sample_dir):
    nearest_df = roadworks.with_nearest_city(
        ROADWORKS.read(spark, sample_dir), CITIES.read(spark, sample_dir)
    )
    plan = get_executed_plan(nearest_df)
    assert "BroadcastHashJoin" in plan
    assert "ShuffleQueryStage" not in plan and "Arrow" not in plan
