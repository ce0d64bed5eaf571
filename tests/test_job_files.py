"""End-to-end job tests on real input files, including side outputs and reruns."""

import gzip

import pytest

from tallyard.jobs import (
    deliveries,
    deliveries_sql,
    demographics,
    demographics_sql,
    identities,
    identities_sql,
    payments,
    payments_sql,
    people,
    people_sql,
    roadworks,
    roadworks_sql,
)
from tallyard.plans.demographics_sql import CITIES_WITH_SHARES, CITIES_WITHOUT_SHARES
from tallyard.plans.payments import under_21_profile
from tallyard.plans.payments_sql import (
    CARD_AMOUNT_TRENDS,
    FRAUD_TIME_SPAN,
    TOP_FRAUDS_BY_CATEGORY,
)
from tallyard.sources.datasets import (
    CITIES,
    IDENTITIES,
    PEOPLE,
    PERSON_FILES,
    ROADWORKS,
    STATE_SHARES,
    TRANSACTION_LINES,
    TRANSACTIONS,
)
from tallyard.sources.manifest import Manifests
from tallyard.sources.tree import FileTree
from tests.awkward import HEADER
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_executed_plan,
    read_rows,
    write_csv_export,
    write_rows,
)


@pytest.fixture
def export(awkward_dir, tmp_path):
    def export_dataset(dataset, extension=".csv"):
        path = tmp_path / f"{dataset.name}{extension}"
        return write_csv_export(path, dataset, read_rows(awkward_dir, dataset))

    return export_dataset


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture(scope="module")
def json_folder(awkward_dir, tmp_path_factory):
    json_dir = tmp_path_factory.mktemp("person files")
    for row in read_rows(awkward_dir, PERSON_FILES):
        (json_dir / f"data {row['person_id']}.json").write_bytes(
            (row["body"] or "").encode()
        )
    return str(json_dir)


def inject_publish_failure(monkeypatch, table_name):
    """Make the next commit to the named table fail after its data files are written."""
    original_publish = Manifests.publish

    def failing_publish(store, parent, *args):
        if parent and store.root.endswith(table_name):
            monkeypatch.undo()
            raise OSError("stopped")
        original_publish(store, parent, *args)

    monkeypatch.setattr(Manifests, "publish", failing_publish)


def test_payment_report_from_gzip(spark, awkward_dir, export, output):
    results = payments.report_payments(spark, export(TRANSACTIONS, ".csv.gz"), output)
    assert_matches_sql(results["time_spans"], FRAUD_TIME_SPAN, awkward_dir)
    expected_profile = under_21_profile(spark, awkward_dir).collect()
    assert_same_rows(results["under_21_profile"].collect(), expected_profile)
    # CSV cannot distinguish an empty category from a null one.
    report_filter = "report != 'amount_by_category'"
    sql = f"SELECT * FROM ({payments_sql.PAYMENT_REPORTS}) WHERE {report_filter}"
    assert_matches_sql(results["reports"].filter(report_filter), sql, awkward_dir)


def test_yearly_review_from_gzip(spark, sample_dir, tmp_path, output):
    input_path = write_csv_export(
        tmp_path / "in.csv.gz", TRANSACTIONS, read_rows(sample_dir, TRANSACTIONS)
    )
    payments.review_years(spark, input_path, output)
    for name, sql in {
        "yearly_stats": payments_sql.STATE_YEAR_AMOUNTS,
        "top_frauds": TOP_FRAUDS_BY_CATEGORY,
        "card_trends": CARD_AMOUNT_TRENDS,
    }.items():
        assert_matches_sql(spark.read.parquet(f"{output}/{name}"), sql, sample_dir)


def test_state_groups_from_csv(spark, awkward_dir, export, output):
    results = demographics.count_state_groups(
        spark, export(CITIES), export(STATE_SHARES), output
    )
    assert_matches_sql(
        results["head_counts"], demographics_sql.STATE_GROUP_COUNTS, awkward_dir
    )
    assert_matches_sql(results["cities_with_shares"], CITIES_WITH_SHARES, awkward_dir)
    assert_matches_sql(
        results["cities_without_shares"], CITIES_WITHOUT_SHARES, awkward_dir
    )
    assert [row.state for row in results["shares_without_cities"].collect()] == [
        "EPSILON"
    ]


def test_chart_series_from_csv(spark, awkward_dir, export, output):
    cities = export(CITIES)
    shares = export(STATE_SHARES)
    states = demographics.chart_state_population(spark, cities, f"{output}/states")
    groups = demographics.chart_national_groups(
        spark, cities, shares, f"{output}/groups"
    )
    assert_matches_sql(
        states["series"], demographics_sql.STATE_POPULATION_SERIES, awkward_dir
    )
    assert_matches_sql(
        groups["series"], demographics_sql.NATIONAL_GROUP_SERIES, awkward_dir
    )


def test_roadworks_for_selected_year_from_gzip(spark, awkward_dir, export, output):
    inputs = export(ROADWORKS, ".csv.gz"), export(CITIES)
    named_df = roadworks.match_named_cities(spark, *inputs, output, year=2019)[
        "matched_works"
    ]
    nearest_df = roadworks.match_nearest_cities(spark, *inputs, output)["placed_works"]
    sql = roadworks_sql.WORKS_WITH_NAMED_CITY.replace("2020", "2019")
    assert_matches_sql(named_df.drop(*roadworks.COORDINATE_COLUMNS), sql, awkward_dir)
    cols = ("work_id", *roadworks.COORDINATE_COLUMNS)
    assert (
        named_df.select(*cols)
        .subtract(ROADWORKS.read(spark, awkward_dir).select(*cols))
        .isEmpty()
    )
    assert {"distance_km", "period_days"} < set(nearest_df.columns)
    assert_matches_sql(
        nearest_df.drop("distance_km", "period_days"),
        roadworks_sql.WORKS_WITH_NEAREST_CITY,
        awkward_dir,
    )


def test_identities_from_csv_preserve_zeros_and_line_breaks(
    spark, awkward_dir, export, output
):
    results = identities.validate_identities(spark, export(IDENTITIES), output)
    assert_matches_sql(
        results["flagged"], identities_sql.FLAGGED_IDENTITIES, awkward_dir
    )


def test_validator_self_test_raises_on_misclassified_number(spark, monkeypatch):
    monkeypatch.setattr(
        identities, "KNOWN_NUMBERS", [("not a number", "not a number", True)]
    )
    with pytest.raises(RuntimeError, match="mislabel"):
        identities.self_test_validators(spark)


def test_deliveries_load_from_plain_and_gzip_files(spark, tmp_path, output):
    # Synthetic payments; the second file contains intentionally malformed lines.
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "day 1.csv").write_text(
        f"{HEADER}\n1,,0041,5.00,,,,,,,,\n2,,,6,,,,,,,,\n"
    )
    malformed_csv = f"{HEADER}\r\n1,,,7.5,,,,,,,,\r\n\r\n3,,,$8,,,,,,,,\r\n"
    (tmp_path / "in" / "day 2+.csv.gz").write_bytes(
        gzip.compress(malformed_csv.encode())
    )

    results = deliveries.load_deliveries(spark, str(tmp_path / "in"), output)

    loaded_rows = (
        results["payments"].select("line_id", "txn_id", "cc_number", "amt").collect()
    )
    assert sorted(loaded_rows) == [
        (2, 1, "0041", 5.0),
        (3, 2, None, 6.0),
        (5, 1, None, 7.5),
    ]
    assert sorted(results["quarantine"].collect()) == [
        (6, "day 2+.csv.gz", "", "bad_shape"),
        (7, "day 2+.csv.gz", "3,,,$8,,,,,,,,", "bad_value"),
    ]


def test_delivery_upsert_is_idempotent_after_failure(
    spark, awkward_dir, output, monkeypatch
):
    def run_upsert():
        lines_path = TRANSACTION_LINES.path(awkward_dir)
        seed_path = TRANSACTIONS.path(awkward_dir)
        return deliveries.apply_deliveries(spark, lines_path, output, seed_path)

    quarantine = deliveries.get_quarantine_table(spark, output)
    inject_publish_failure(monkeypatch, "payments")
    with pytest.raises(OSError, match="stopped"):
        run_upsert()
    quarantined_rows = quarantine.read().collect()

    recovered_df = run_upsert()
    rerun_df = run_upsert()

    assert_matches_sql(recovered_df, deliveries_sql.MERGED_PAYMENTS, awkward_dir)
    assert_same_rows(
        rerun_df.drop("outcome").collect(), recovered_df.drop("outcome").collect()
    )
    assert quarantined_rows and sorted(quarantine.read().collect()) == sorted(
        quarantined_rows
    )


def test_replayed_delivery_does_not_overwrite_correction(
    spark, tmp_path, output, as_if_large
):
    for line_id, amount in ((1, 5), (2, 9), (1, 5)):
        line = {
            "line_id": line_id,
            "file_name": "a.csv",
            "line": f"1,,,{amount},,,,,,,,",
        }
        write_rows(tmp_path / f"{line_id}.parquet", TRANSACTION_LINES, [line])
        merged_df = deliveries.apply_deliveries(
            spark, str(tmp_path / f"{line_id}.parquet"), output
        )
    assert merged_df.select("amt", "outcome").collect() == [(9.0, "kept")]
    assert get_executed_plan(merged_df).count("Join") <= 1


def test_new_file_does_not_reorder_deliveries_or_duplicate_quarantined_rows(
    spark, tmp_path, output
):
    def run_upsert(pattern="*.csv", **amounts_by_file):
        for name, amount in amounts_by_file.items():
            (tmp_path / f"{name}.csv").write_text(
                f"1,,,{amount},,,,,,,,\ndamaged on purpose\n"
            )
        return (
            deliveries.apply_deliveries(spark, str(tmp_path / pattern), output)
            .first()
            .amt
        )

    assert run_upsert(day9=9, day10=10) == 10
    assert run_upsert(day1=1) == run_upsert("day9.csv") == 1
    quarantine_df = (
        deliveries.get_quarantine_table(spark, output)
        .read()
        .select("file_name", "line_id")
    )
    assert sorted(quarantine_df.collect()) == [
        ("day1.csv", 2),
        ("day10.csv", 2),
        ("day9.csv", 2),
    ]


def test_birth_dates_and_statistics_from_json_files(
    spark, awkward_dir, json_folder, output
):
    dates_df = people.list_birth_dates(
        spark, json_folder, f"{output}/folders", "South Pamela"
    )
    results = people.summarise_people(spark, json_folder, output)
    assert_matches_sql(dates_df, people_sql.CITY_BIRTH_DATES, awkward_dir)
    assert_matches_sql(
        results["statistics"], people_sql.BIRTH_MONTH_STATISTICS, awkward_dir
    )
    lengths = [
        row.name_length
        for row in results["by_name_length"].orderBy("list_position").collect()
    ]
    assert lengths == sorted(
        lengths, key=lambda length: 1 if length is None else -length
    )


def test_every_json_file_is_loaded_or_quarantined(
    spark, awkward_dir, json_folder, output
):
    results = people.load_person_files(spark, json_folder, output)
    loaded_sql = f"SELECT * EXCLUDE (readable) FROM ({people_sql.LOADED_PERSON_FILES}) WHERE readable"
    quarantine_sql = f"""SELECT person_id, coalesce(body, '') AS body FROM person_files
                    WHERE person_id NOT IN (SELECT person_id FROM ({loaded_sql}))"""
    assert_matches_sql(results["people"], loaded_sql, awkward_dir)
    assert_matches_sql(results["quarantine"], quarantine_sql, awkward_dir)


@pytest.mark.parametrize("renames_before_the_stop", [0, 4])
def test_person_file_upsert_is_idempotent_after_failure(
    spark, awkward_dir, json_folder, output, monkeypatch, renames_before_the_stop
):
    people.store_people(spark, PEOPLE.path(awkward_dir), output)
    original_rename = FileTree.rename
    allowed_renames = iter(range(renames_before_the_stop))

    def failing_rename(tree, source, target):
        if "_pending" in source + target and next(allowed_renames, None) is None:
            raise OSError("stopped")
        original_rename(tree, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(FileTree, "rename", failing_rename)
        people.apply_person_files(spark, json_folder, output)

    # If the failed run left a pending commit, the inserts are attributed to that run.
    ignored_cols = ["outcome"] if renames_before_the_stop else []
    for _ in range(2):
        merged_df = people.apply_person_files(spark, json_folder, output).drop(
            *ignored_cols
        )
        sql = f"SELECT {', '.join(merged_df.columns)} FROM ({people_sql.MERGED_PEOPLE})"
        assert_matches_sql(merged_df, sql, awkward_dir)
        ignored_cols = ["outcome"]
