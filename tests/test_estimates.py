"""Test the error bounds and statistical properties of sketches, samples and synthetic data."""

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from statistics import mean, stdev

import pytest
from pyspark.sql import functions as F

from tallyard.jobs.people import synthetic_people
from tallyard.operators.ranking import frequent_values
from tallyard.operators.sampling import stratified_sample
from tallyard.plans import payments, roadworks
from tallyard.sources.datasets import PEOPLE, ROADWORKS, TRANSACTIONS
from tallyard.sources.synthetic import generate_people
from tests.support import read_rows


def assert_quartiles_near(row, values, rank_error):
    values, n = sorted(values), len(values)
    assert row.p25 <= row.p50 <= row.p75
    for estimate, quantile in ((row.p25, 0.25), (row.p50, 0.5), (row.p75, 0.75)):
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        assert min_rank <= max_rank, "the estimate must be a value that occurs"
        assert (
            min_rank - rank_error * n - 1
            <= quantile * n
            <= max_rank + rank_error * n + 1
        )


def test_amount_quartiles_are_within_rank_error(spark, data_dir):
    groups = defaultdict(list)
    for row in read_rows(data_dir, TRANSACTIONS):
        groups[row["state"], row["ts"] and row["ts"].year].append(row["amt"])

    result = payments.approx_amount_quartiles(spark, data_dir).collect()

    assert Counter((row.state, row.txn_year) for row in result) == Counter(
        groups.keys()
    )
    for row in result:
        amounts = [amt for amt in groups[row.state, row.txn_year] if amt is not None]
        assert row.amt_count == len(amounts)
        if amounts:
            assert (row.min_amt, row.max_amt) == (min(amounts), max(amounts))
            assert_quartiles_near(row, amounts, 0.001)
        else:
            assert row[3:] == (None,) * 5


def test_under_21_profile_summarises_years_and_ages(spark, data_dir):
    dated_rows = [
        row for row in read_rows(data_dir, TRANSACTIONS) if row["ts"] and row["dob"]
    ]
    years = [
        (row["ts"].year, row["dob"].year, row["ts"].year - row["dob"].year)
        for row in dated_rows
    ]
    under_21 = [record for record in years if record[2] < 21]

    result = payments.under_21_profile(spark, data_dir).collect()

    assert [row.column_name for row in result] == [
        "transaction_year",
        "birth_year",
        "age",
    ]
    for index, row in enumerate(result):
        values = [record[index] for record in under_21]
        assert row.value_count == len(values)
        if values:
            assert (row.min_value, row.max_value) == (min(values), max(values))
            assert (row.mean_value, row.stddev_value) == pytest.approx(
                (mean(values), stdev(values))
            )
            assert_quartiles_near(row, values, 0.0001)
        else:
            assert row[2:] == (None,) * 7


def test_active_card_estimates_are_within_error_bounds(spark, data_dir):
    groups = defaultdict(list)
    for row in read_rows(data_dir, TRANSACTIONS):
        if row["ts"] and row["cc_number"] is not None:
            groups[row["category"], row["ts"].date().replace(day=1)].append(
                row["cc_number"]
            )

    result = payments.approx_active_cards(spark, data_dir).collect()

    assert len(result) == len(groups)
    n_within_tolerance = 0
    for row in result:
        cards = groups[row.category, row.month_start]
        error = abs(row.approx_cards - len(set(cards)))
        assert row.txn_count == len(cards) and row.approx_cards >= 1
        assert error <= 0.1 * len(set(cards)) + 3
        n_within_tolerance += error <= 0.05 * len(set(cards)) + 1
    assert n_within_tolerance >= 0.95 * len(result)


def assert_frequent(result, counts):
    n = counts.total()
    assert {value for value in counts if counts[value] >= 0.002 * n} <= {
        row[0] for row in result
    }
    for value, estimate, total in result:
        assert total == n
        assert counts[value] >= 0.001 * n
        assert abs(estimate - counts[value]) <= 0.0005 * n


def test_finds_frequent_cities(spark, data_dir):
    female_txns = [
        row for row in read_rows(data_dir, TRANSACTIONS) if row["gender"] == "F"
    ]
    counts = Counter(row["city"] for row in female_txns if row["city"] is not None)
    assert_frequent(payments.approx_frequent_cities(spark, data_dir).collect(), counts)


def test_finds_frequent_values_when_sketch_capacity_is_exceeded(spark):
    value = F.expr(
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 498 = 1 THEN 'just enough' "
        "WHEN id % 1002 = 2 THEN 'too rare' ELSE string(id) END"
    )
    df = spark.range(0, 300_000, numPartitions=6).select(value.alias("value"))
    counts = Counter(df.toArrow()["value"].to_pylist())

    result = frequent_values(df, "value", support=0.002).collect()

    assert {row.value for row in result} == {"hot", "just enough"}
    assert_frequent(result, counts)


def test_state_sample_has_exact_sizes_and_unchanged_rows(spark, data_dir):
    works_by_id = {row["work_id"]: row for row in read_rows(data_dir, ROADWORKS)}
    sizes = Counter(row["state"] for row in works_by_id.values())

    sample = roadworks.roadwork_state_sample(spark, data_dir).collect()

    assert len({row.work_id for row in sample}) == len(sample)
    assert Counter(row.state for row in sample) == {
        s: math.ceil(n / 100) for s, n in sizes.items()
    }
    for row in sample:
        work = works_by_id[row.work_id]
        assert row[1:] == (
            work["state"],
            work["city"],
            work["start_time"],
            sizes[row.state],
        )


def test_stratified_sample_is_uniform_and_deterministic_per_seed(spark):
    # 0.07 * 700 is just above 49 in binary floating point.
    df = spark.range(60_700).withColumn("group", F.when(F.col("id") < 60_000, "large"))

    def sample_ids(input_df, seed):
        return {
            row.id
            for row in stratified_sample(
                input_df, ["group"], "id", 0.07, seed
            ).collect()
        }

    sample = sample_ids(df, 1)
    large_group_ids = [row_id for row_id in sample if row_id < 60_000]
    assert (len(large_group_ids), len(sample) - len(large_group_ids)) == (4200, 49)
    assert abs(mean(large_group_ids) / 60_000 - 0.5) < 1.5 / math.sqrt(
        len(large_group_ids)
    )
    assert sample_ids(df.repartition(5), 1) == sample
    assert len(sample_ids(df, 2) & sample) < 0.15 * len(sample)


def test_synthetic_people_match_source_schema_and_row_count(spark, data_dir):
    synthetic_df = synthetic_people(spark, data_dir)
    assert synthetic_df.dtypes == PEOPLE.read(spark, data_dir).dtypes
    ids = sorted(row.person_id for row in synthetic_df.collect())
    assert ids == list(range(len(read_rows(data_dir, PEOPLE))))


def test_synthetic_people_are_plausible_and_varied(spark):
    people = generate_people(spark, 1000, seed=42).collect()

    for person in people:
        assert all(person[1:])
        assert len(person.name.split()) >= 2
        assert 1900 <= date.fromisoformat(person.birth_date).year <= 2025
        assert len(re.findall("[0-9]", person.phone)) >= 7
    month_counts = Counter(person.birth_date[5:7] for person in people)
    assert len(month_counts) == 12 and all(
        40 <= count <= 130 for count in month_counts.values()
    )
    assert len({person.name for person in people}) >= 500
    assert len({person.city for person in people}) >= 20
    assert len({person[1:] for person in people}) == 1000


def test_synthetic_person_depends_only_on_seed_and_id(spark):
    baseline = generate_people(spark, 50, seed=1).collect()
    assert generate_people(spark, 333, seed=1).collect()[:50] == baseline
    assert not {row[1:] for row in baseline} & {
        row[1:] for row in generate_people(spark, 50, 2).collect()
    }
