"""Streams give the same result when input is shuffled, split into batches and interrupted."""

import random
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from tallyard.jobs import payments_sql
from tallyard.sources.datasets import CITIES, IDENTITIES, ROADWORKS, TRANSACTIONS
from tallyard.sources.manifest import Manifests
from tallyard.sources.stored import AppendTable
from tallyard.streaming import (
    cards,
    identities,
    payments,
    people,
    results_sql,
    roadworks,
)
from tallyard.streaming.feed import Feed, await_all
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_rows,
    write_csv_export,
    write_rows,
)

PAYMENT_STREAMS = {
    payments.land_payments: (payments.landed_payments, results_sql.LANDED_PAYMENTS),
    payments.track_state_years: (
        payments.state_year_table,
        payments_sql.STATE_YEAR_AMOUNTS,
    ),
    payments.track_fraud_rates: (
        payments.fraud_rate_table,
        results_sql.WEEKLY_FRAUD_RATES,
    ),
    payments.track_top_frauds: (payments.top_fraud_table, results_sql.TOP_FRAUDS),
    cards.track_card_trends: (cards.card_trend_table, results_sql.CARD_TRENDS),
}


def split_into_random_batches(data_dir, dataset, count):
    rows = read_rows(data_dir, dataset)
    random.Random(11).shuffle(rows)
    return [rows[start::count] for start in range(count)]


@pytest.fixture
def run_with_stops(awkward_dir, tmp_path, monkeypatch):
    """Feed a job four files. It dies once just before a table change shows and once just after."""
    publish = Manifests.publish

    def die_before(*args):
        raise OSError("stopped before publishing")

    def die_after(*args):
        publish(*args)
        raise OSError("stopped after publishing")

    def run(dataset, start):
        feed = Feed(str(tmp_path / "in"), batch_bytes=1)
        output = str(tmp_path / "out")
        parts = split_into_random_batches(awkward_dir, dataset, 4)
        write_rows(tmp_path / "in" / "0.parquet", dataset, parts[0])
        start(feed, output).awaitTermination()
        for number in (1, 2, 3):
            write_rows(tmp_path / "in" / f"{number}.parquet", dataset, parts[number])
        for fault in (die_before, die_after):
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="stopped"
            ):
                patch.setattr(Manifests, "publish", fault)
                start(feed, output).awaitTermination()
        query = start(feed, output)
        query.awaitTermination()
        assert query.lastProgress["batchId"] == 3
        return output

    return run


@pytest.mark.parametrize("job", PAYMENT_STREAMS, ids=lambda job: job.__name__)
def test_payment_stream_recovers(spark, awkward_dir, run_with_stops, job):
    table, sql = PAYMENT_STREAMS[job]
    output = run_with_stops(TRANSACTIONS, lambda feed, output: job(spark, feed, output))
    assert_matches_sql(table(spark, output).read(), sql, awkward_dir)


@pytest.mark.parametrize(
    "job", [*PAYMENT_STREAMS, cards.track_card_runs], ids=lambda job: job.__name__
)
def test_a_later_file_without_rows_changes_nothing(spark, tmp_path, job):
    def result():
        if job in PAYMENT_STREAMS:
            return PAYMENT_STREAMS[job][0](spark, output).read().collect()
        return cards.read_bursts(spark, output, min_payments=1).collect()

    payment = {
        "txn_id": 1,
        "ts": datetime(2020, 1, 1),
        "cc_number": "c",
        "amt": 5.0,
        "is_fraud": True,
    }
    output, results = str(tmp_path / "out"), []
    for number, rows in enumerate([[payment], []]):
        write_rows(tmp_path / "in" / f"{number}.parquet", TRANSACTIONS, rows)
        job(spark, Feed(str(tmp_path / "in")), output).awaitTermination()
        results.append(sorted(result()))
    assert results[0] == results[1] != []


def test_card_runs_recover(spark, awkward_dir, run_with_stops):
    output = run_with_stops(
        TRANSACTIONS, lambda feed, out: cards.track_card_runs(spark, feed, out)
    )
    assert_matches_sql(
        cards.read_bursts(spark, output), results_sql.CARD_BURSTS, awkward_dir
    )


def test_city_totals_recover(spark, awkward_dir, run_with_stops):
    def start(feed, output):
        return roadworks.track_city_totals(
            spark, feed, CITIES.path(awkward_dir), output
        )

    totals = roadworks.city_total_table(spark, run_with_stops(ROADWORKS, start))
    assert_matches_sql(totals.read(), results_sql.CITY_YEAR_TOTALS, awkward_dir)


def test_screening_resumes_over_csv_files(spark, awkward_dir, tmp_path):
    feed = Feed(str(tmp_path / "in"), "csv")
    output = str(tmp_path / "out")
    for number, rows in enumerate(
        split_into_random_batches(awkward_dir, IDENTITIES, 2)
    ):
        write_csv_export(tmp_path / "in" / f"{number}.csv.gz", IDENTITIES, rows)
        await_all(identities.screen_identities(spark, feed, output))
    await_all(identities.screen_identities(spark, feed, output))

    accepted, set_aside = (
        spark.read.parquet(f"{output}/{name}") for name in ("accepted", "quarantine")
    )
    assert {row.outcome for row in accepted.collect()} == {"accepted"}
    assert "accepted" not in {row.outcome for row in set_aside.collect()}
    outcomes = accepted.union(set_aside).select("identity_id", "outcome")
    assert_matches_sql(outcomes, results_sql.SCREENING_OUTCOMES, awkward_dir)


def test_csv_columns_are_bound_by_header_and_another_header_is_refused(spark, tmp_path):
    # A made-up national ID and a published test card number.
    (tmp_path / "in").mkdir()
    feed = Feed(str(tmp_path / "in"), "csv")
    output = str(tmp_path / "out")
    assert feed.read(spark, IDENTITIES).columns == IDENTITIES.schema.names
    record = "1,44051401359,x,4111111111111111\n"
    (tmp_path / "in" / "a.csv").write_text(
        f"identity_id,NationalID,Remarks,CCNumber\n{record}"
    )
    await_all(identities.screen_identities(spark, feed, output))
    accepted = spark.read.parquet(f"{output}/accepted").collect()
    assert accepted == [(1, "4111111111111111", "44051401359", "accepted")]

    (tmp_path / "in" / "b.csv").write_text(
        f"identity_id,CCNumber,Note,NationalID\n{record}"
    )
    with pytest.raises(StreamingQueryException):
        await_all(identities.screen_identities(spark, feed, output))


def test_payments_in_order_extend_a_trend_without_reading_its_history(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(AppendTable, "read_matching", None)
    output = str(tmp_path / "out")
    for day, amt in enumerate((5.0, 7.0, 6.0), 1):
        payment = {
            "txn_id": day,
            "ts": datetime(2020, 1, day),
            "cc_number": "c",
            "amt": amt,
        }
        write_rows(tmp_path / "in" / f"{day}.parquet", TRANSACTIONS, [payment])
        cards.track_card_trends(
            spark, Feed(str(tmp_path / "in")), output
        ).awaitTermination()
    assert cards.card_trend_table(spark, output).read().collect() == [
        ("c", 3, 1, 1, 0, "tie")
    ]


def test_json_files_are_filed_once_across_restarts(spark, tmp_path):
    # Made-up people, and a file that is cut off on purpose.
    deliveries = [
        {
            1: '{"imie": "Ann", "miasto": "007", "data": "1990-05-17"}',
            2: '{"imie": "Cut',
        },
        {3: '{"imie": "Bo",\n "miasto": "007"}\n', 4: "{}", 5: ""},
    ]
    (tmp_path / "in").mkdir()
    feed = Feed(str(tmp_path / "in"), "json")
    output = tmp_path / "out"
    for delivery in deliveries:
        for number, body in delivery.items():
            (tmp_path / "in" / f"data {number}.json").write_text(body)
        people.file_people_by_city(spark, feed, str(output)).awaitTermination()

    filed = people.read_people_by_city(spark, str(output)).collect()
    assert_same_rows(
        filed, [("1990-05-17", "Ann", "007"), (None, "Bo", "007"), (None, None, None)]
    )
    assert len(list(output.glob("by_city/city=007/*.csv"))) == 2
    set_aside = people.unreadable_files_table(spark, str(output)).read().collect()
    assert sorted(set_aside) == [(2, '{"imie": "Cut'), (5, "")]


def test_top_frauds_can_be_read_while_the_stream_runs(spark, tmp_path):
    def deliver(name, *amounts):
        rows = [{"txn_id": int(amt), "amt": amt, "is_fraud": True} for amt in amounts]
        write_rows(tmp_path / name, TRANSACTIONS, rows)
        (tmp_path / name).rename(tmp_path / "in" / name)
        query.processAllAvailable()
        return [row.amt for row in table.read().orderBy("amt_rank").collect()]

    (tmp_path / "in").mkdir()
    table = payments.top_fraud_table(spark, str(tmp_path / "out"))
    feed = Feed(str(tmp_path / "in"), every="100 milliseconds")
    query = payments.track_top_frauds(spark, feed, str(tmp_path / "out"))
    try:
        assert deliver("a.parquet", 5.0, 7.0) == [7.0, 5.0]
        assert deliver("b.parquet", 7.0, 6.0, 9.0) == [9.0, 7.0, 6.0]
    finally:
        query.stop()
