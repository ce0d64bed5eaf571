"""Test operator options and edge cases not covered by the end-to-end result tests."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyard.operators import aggregates, joins, ranking, temporal
from tallyard.operators.columns import cast_columns
from tallyard.operators.profile import profile
from tallyard.operators.runs import merge_runs
from tallyard.operators.trends import trend_counts
from tallyard.sources.files import literal_table
from tests.support import assert_same_rows


def test_join_suffixes_column_names_that_differ_only_by_case(spark):
    left_df = literal_table(spark, [("A", 1), (None, 2)], "City string, id int")
    right_df = literal_table(
        spark, [("A", 7), ("A", 8), (None, 9)], "city string, id int"
    )
    joined_df = joins.join_with_suffix(left_df, right_df, {"City": "city"})
    assert joined_df.columns == ["City", "id", "city_r", "id_r"]
    assert sorted(joined_df.collect()) == [("A", 1, "A", 7), ("A", 1, "A", 8)]


def test_null_keys_are_unmatched_on_both_sides(spark):
    left_df = literal_table(spark, [("A",), (None,), (None,)], "ours string")
    right_df = literal_table(spark, [("A",), ("a",), (None,)], "theirs string")
    unmatched_keys = joins.reconcile_keys(
        left_df, right_df, {"ours": "theirs"}
    ).collect()
    assert_same_rows(
        unmatched_keys, [("left", None, 2), ("right", "a", 1), ("right", None, 1)]
    )


def test_rankings_respect_limit(spark):
    df = literal_table(
        spark,
        list(enumerate(["bb", "a", None, "bb", "a", None, "ccc"])),
        "id int, word string",
    )
    assert ranking.rank_by_count(df, ["word"], limit=2).collect() == [
        ("a", 2, 1),
        ("bb", 2, 2),
    ]
    longest_df = ranking.longest_values(df, "word", limit=2, tiebreak=["id"])
    assert longest_df.collect() == [(6, "ccc", 3, 1), (0, "bb", 2, 2)]


def test_trend_counts_for_single_series(spark):
    df = literal_table(
        spark,
        [("k", *row) for row in enumerate([5, 7, None, 7, 3, 9])],
        "key string, at int, v int",
    )
    assert trend_counts(df, ["key"], ["at"], "v").collect() == [
        ("k", 5, 2, 1, 1, "rising")
    ]


def test_profile_computes_selected_statistics_for_decimals(spark):
    df = literal_table(
        spark,
        [(Decimal(text),) for text in ("1.10", "2.20", "4.40", "8.80")],
        "v decimal(5,2)",
    )
    summary_df = profile(df, ["v"], ["value_count", "mean_value", "p50"], exact=True)
    assert_same_rows(summary_df.collect(), [("v", 4, 4.125, 3.3)])


def test_equal_values_have_no_variance_and_no_outliers(spark):
    df = literal_table(
        spark, [(n % 7 // 3, 0.1) for n in range(70)], "team int, v double"
    )
    assert aggregates.one_way_anova(df, ["team"], "v").collect() == [
        (70, 3, 0.0, 0.0, None, None)
    ]
    assert aggregates.group_outliers(df, ["team"], "v", limit=0).isEmpty()


def test_variance_is_numerically_stable_for_large_values(spark):
    df = literal_table(
        spark, [(n // 2, 1e9 + n) for n in range(4)], "team int, v double"
    )
    assert_same_rows(
        aggregates.one_way_anova(df, ["team"], "v").collect(),
        [(4, 2, 4.0, 1.0, 0.8, 8.0)],
    )


def test_exact_age_filter_uses_completed_years(spark):
    df = literal_table(
        spark, [(date(2020, 1, 1), date(1999, 12, 31))], "ts date, dob date"
    )
    assert temporal.filter_under_age(df, "ts", "dob").isEmpty()
    assert temporal.filter_under_age(df, "ts", "dob", exact=True).first().age == 20


def test_time_span_per_group(spark):
    start = datetime(2020, 1, 15)
    end = datetime(2020, 4, 15)
    df = literal_table(
        spark, [("a", end), ("a", start), ("b", None)], "key string, ts timestamp_ntz"
    )
    spans = temporal.time_span(df, "ts", ["key"]).collect()
    assert sorted(spans) == [("a", 2, start, end, 3.0), ("b", 0, None, None, None)]


def test_invalid_casts_return_null(spark):
    df = literal_table(spark, [("12", 7), ("twelve", None)], "text string, number int")
    cast_df = cast_columns(df, {"text": "int", "number": "string"})
    assert cast_df.collect() == [(12, "7"), (None, None)]


def test_late_event_merges_two_runs_only_within_gap(spark):
    gap = timedelta(minutes=30)
    noon = datetime(2020, 1, 1, 12)

    def make_events(*timestamps):
        rows = [("k", ts, ts, 1) for ts in timestamps]
        return literal_table(
            spark,
            rows,
            "key string, first_ts timestamp_ntz, last_ts timestamp_ntz, n long",
        )

    def get_run_sizes(spans_df):
        return [
            row.n
            for row in sorted(
                merge_runs(spans_df, ["key"], gap, {"n": F.sum}).collect()
            )
        ]

    runs_df = merge_runs(
        make_events(noon - gap, noon, noon + 2 * gap), ["key"], gap, {"n": F.sum}
    )
    assert get_run_sizes(runs_df) == [2, 1]
    assert get_run_sizes(runs_df.union(make_events(noon + gap))) == [4]
    assert get_run_sizes(
        runs_df.union(make_events(noon + gap + timedelta(microseconds=1)))
    ) == [2, 2]
    with pytest.raises(ValueError, match="gap"):
        merge_runs(runs_df, ["key"], timedelta(0), {})
