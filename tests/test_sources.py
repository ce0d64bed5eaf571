"""Tests for file I/O, partitioned CSV datasets and stored tables."""

import random
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tallyard.operators.columns import empty_strings_to_null
from tallyard.sources import files, folders
from tallyard.sources.datasets import IDENTITIES, PEOPLE, ROADWORKS
from tallyard.sources.files import literal_table
from tallyard.sources.manifest import Manifests
from tallyard.sources.stored import AppendTable, KeyedTable
from tallyard.workspace import new_scratch_path, ensure_shared_dir
from tests.support import assert_same_rows

TOWN_SCHEMA = "id bigint, note string, town string"


def test_schema_inference_preserves_string_cols(spark, tmp_path):
    (tmp_path / "a.csv").write_text("code,count,Distance(mi)\n007,007,1.5\n")
    inferred_df = files.read_csv(spark, str(tmp_path / "a.csv"), string_cols=["code"])
    assert inferred_df.dtypes == [
        ("code", "string"),
        ("count", "int"),
        ("Distance(mi)", "double"),
    ]
    assert inferred_df.collect() == [("007", 7, 1.5)]


def test_gzip_csv_round_trip(spark, awkward_dir, tmp_path):
    roadworks_df = ROADWORKS.read(spark, awkward_dir)
    files.write_csv(roadworks_df, str(tmp_path / "out"))
    assert list(tmp_path.glob("out/*.csv.gz"))
    actual_df = files.read_csv(spark, str(tmp_path / "out"), ROADWORKS.schema)
    assert_same_rows(actual_df.collect(), empty_strings_to_null(roadworks_df).collect())


def test_write_json_respects_records_per_file(spark, awkward_dir, tmp_path):
    people_df = PEOPLE.read(spark, awkward_dir)
    files.write_json(people_df, str(tmp_path / "out"), records_per_file=7)
    assert (
        max(file.read_bytes().count(b"\n") for file in tmp_path.glob("out/*.json")) == 7
    )
    actual_df = files.read_json(spark, str(tmp_path / "out")).select(*people_df.columns)
    assert_same_rows(actual_df.collect(), people_df.collect())


def test_read_export_maps_columns_by_header(spark, tmp_path):
    # The ID and card numbers are synthetic.
    (tmp_path / "a.csv").write_text(
        "Given.Name,nationalid,CCNumber\nAnn,0123,0456\nBo,,7\n"
    )
    rows = files.read_export(spark, str(tmp_path / "a.csv"), IDENTITIES).collect()
    assert sorted(rows) == [(0, "0456", "0123"), (1, "7", None)]


def test_read_export_rejects_missing_column(spark, tmp_path):
    (tmp_path / "a.csv").write_text("identity_id,CCNumber\n1,2\n")
    with pytest.raises(ValueError, match="national_id"):
        files.read_export(spark, str(tmp_path / "a.csv"), IDENTITIES)


@pytest.mark.parametrize(
    "second_file",
    [
        "identity_id,national_id,cc_number\n1,2,3\n",
        "identity_id,cc_number,national_id\nfirst,2,3\n",
        "identity_id,cc_number,national_id\n1,2\n",
    ],
    ids=["columns swapped", "not a number", "field missing"],
)
def test_read_export_fails_on_malformed_file(spark, tmp_path, second_file):
    (tmp_path / "a.csv").write_text("identity_id,cc_number,national_id\n1,2,3\n")
    (tmp_path / "b.csv").write_text(second_file)
    with pytest.raises((PySparkException, Py4JJavaError)):
        files.read_export(spark, str(tmp_path), IDENTITIES)


def test_outputs_are_never_overwritten(spark, tmp_path):
    files.write_outputs(str(tmp_path), {"numbers": spark.range(3)})
    with pytest.raises(FileExistsError):
        files.write_outputs(str(tmp_path), {"numbers": spark.range(5)})


def test_write_outputs_can_be_retried_after_partial_failure(spark, tmp_path):
    failing_df = spark.range(3).selectExpr("1 / (id - 1) AS ratio")
    with pytest.raises((PySparkException, Py4JJavaError)):
        files.write_outputs(
            str(tmp_path), {"first": spark.range(3), "second": failing_df}
        )
    outputs = files.write_outputs(
        str(tmp_path), {"first": spark.range(2), "second": spark.range(4)}
    )
    assert [df.count() for df in outputs.values()] == [2, 4]


def test_long_partition_values_stay_in_path_after_upsert_and_append(spark, tmp_path):
    path = str(tmp_path / "t")
    towns = ["T" * 73, "T" * 300, "T" * 301, "é*/ " * 90]
    rows = [(n, "x", town) for n, town in enumerate(towns * 2)]
    df = literal_table(spark, rows, TOWN_SCHEMA)
    folders.write_partitioned(df, path, "town")
    rows[1] = (1, "moved", towns[3])
    folders.upsert_partitioned(
        literal_table(spark, rows[1:2], TOWN_SCHEMA), path, "town", "id"
    )
    rows.append((8, "added", towns[1]))
    for _ in range(2):
        folders.append_partitioned(
            literal_table(spark, rows[8:], TOWN_SCHEMA), path, "town", 0
        )

    assert (
        sorted(folders.read_partitioned(spark, path, df.schema, "town").collect())
        == rows
    )
    lines = [
        line
        for f in tmp_path.glob("t/town=*/**/*.csv")
        for line in f.read_text().split()
    ]
    assert sorted(lines) == [f'"{n}","{note}"' for n, note, _ in rows]
    assert (
        len(list(tmp_path.glob("t/town=*"))) == 4
        and (tmp_path / f"t/town={towns[0]}").is_dir()
    )
    assert spark.read.csv(path).count() == len(rows)


def test_upsert_partitioned_rejects_too_many_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(folders, "MAX_FOLDERS", 2)
    df = literal_table(spark, [(n, "x", str(n)) for n in range(3)], TOWN_SCHEMA)
    with pytest.raises(ValueError, match="at most 2 folders"):
        folders.upsert_partitioned(df, str(tmp_path / "t"), "town", "id")


def test_partitioned_csv_round_trips_random_strings(spark, tmp_path):
    rng = random.Random(5)
    alphabet = "\"',\\ \t\r\n#%=/:~{}[]*?.+_-\0\ufeff\u2028aZ0é\U00020bb7"

    def random_string():
        return "".join(rng.choices(alphabet, k=rng.randrange(1, 6)))

    towns = [random_string() for _ in range(60)]
    rows = [(random_string(), random_string(), rng.choice(towns)) for _ in range(3000)]
    df = literal_table(spark, rows, "first string, second string, town string")
    folders.write_partitioned(df, str(tmp_path / "t"), "town")
    assert all(
        partition_dir.name.isascii() for partition_dir in tmp_path.glob("t/town=*")
    )
    assert_same_rows(
        folders.read_partitioned(
            spark, str(tmp_path / "t"), df.schema, "town"
        ).collect(),
        rows,
    )


def test_write_partitioned_overwrites_only_with_replace(spark, tmp_path):
    path = str(tmp_path / "t")
    old_df, new_df = (
        literal_table(spark, [row], TOWN_SCHEMA)
        for row in [(1, "old", "A"), (2, "new", "B")]
    )
    folders.write_partitioned(old_df, path, "town")
    with pytest.raises(FileExistsError):
        folders.write_partitioned(new_df, path, "town")
    folders.write_partitioned(new_df, path, "town", replace=True)

    assert folders.read_partitioned(spark, path, new_df.schema, "town").collect() == [
        (2, "new", "B")
    ]
    assert [file.read_text() for file in tmp_path.glob("t/town=B/*.csv")] == [
        '"2","new"\n'
    ]


def test_partition_values_scans_only_requested_partition(spark, tmp_path):
    long_name = "L" * 300
    rows = [
        (1, "b", "A/1"),
        (2, None, "A/1"),
        (3, "a", "A/1"),
        (4, "z", "B"),
        (5, "y", long_name),
    ]
    df = literal_table(spark, rows, TOWN_SCHEMA)
    folders.write_partitioned(df, str(tmp_path / "t"), "town")
    # Corrupt an unrelated partition so that scanning it would raise a checksum error.
    next(tmp_path.glob("t/town=B/*.csv")).write_text("damaged on purpose")

    def read_notes(town):
        path = str(tmp_path / "t")
        notes_df = folders.partition_values(
            spark, path, df.schema, "town", town, "note"
        )
        return sorted(notes_df.collect())

    assert read_notes("A/1") == [(1, "a"), (2, "b"), (3, None)]
    assert read_notes(long_name) == [(1, "y")]
    assert read_notes("Absent") == []


def test_reads_partitions_from_native_spark_writer(spark, tmp_path):
    path = str(tmp_path / "t")
    df = literal_table(spark, [(1, "b", "007"), (2, "a", "7")], TOWN_SCHEMA)
    df.write.partitionBy("town").csv(path)
    assert_same_rows(
        folders.read_partitioned(spark, path, df.schema, "town").collect(), df.collect()
    )
    notes_df = folders.partition_values(spark, path, df.schema, "town", "007", "note")
    assert notes_df.collect() == [(1, "b")]


def test_upsert_partitioned_rewrites_only_affected_partitions(spark, tmp_path):
    path = str(tmp_path / "t")
    initial_df = literal_table(
        spark, [(1, "x", "Left"), (2, "x", "Joined"), (3, "x", "Quiet")], TOWN_SCHEMA
    )
    folders.write_partitioned(initial_df, path, "town")
    unaffected_files = list(tmp_path.glob("t/town=Quiet/*"))

    folders.upsert_partitioned(
        literal_table(spark, [(1, "y", "Joined")], TOWN_SCHEMA), path, "town", "id"
    )

    rows = folders.read_partitioned(spark, path, initial_df.schema, "town").collect()
    assert sorted(rows) == [(1, "y", "Joined"), (2, "x", "Joined"), (3, "x", "Quiet")]
    assert sorted(spark.read.csv(path, TOWN_SCHEMA).collect()) == sorted(rows)
    assert list(tmp_path.glob("t/town=Quiet/*")) == unaffected_files


@pytest.mark.parametrize("ids", [(1, 1), (2, None)], ids=["repeated", "missing"])
def test_upsert_partitioned_rejects_duplicate_or_null_keys(spark, tmp_path, ids):
    df = literal_table(spark, [(row_id, "x", "A") for row_id in ids], TOWN_SCHEMA)
    folders.write_partitioned(df.limit(1), str(tmp_path / "t"), "town")
    with pytest.raises(ValueError, match="id of its own"):
        folders.upsert_partitioned(df, str(tmp_path / "t"), "town", "id")


@pytest.mark.parametrize("first_rows", [0, 20_000], ids=["small start", "large start"])
def test_keyed_table_matches_dict_model_across_upserts_and_compaction(
    spark, tmp_path, first_rows
):
    rng = random.Random(2)
    keys = [None, *range(7)]
    schema = "key int, value int"
    table = KeyedTable(spark, str(tmp_path), ["key"], 3)
    manifests = Manifests(spark, str(tmp_path))
    expected = {key: -key for key in range(first_rows)}
    table.replace(literal_table(spark, list(expected.items()), schema))
    base_folder = manifests.latest().folders[0]

    for batch_id in range(9):
        deleted_keys, rows = rng.sample(keys, 3), [
            (key, batch_id) for key in rng.sample(keys, 3)
        ]
        deletes_df = literal_table(spark, [(key,) for key in deleted_keys], "key int")
        table.upsert(literal_table(spark, rows, schema), batch_id, deletes_df)
        expected = {
            key: value for key, value in expected.items() if key not in deleted_keys
        } | dict(rows)
        assert_same_rows(table.read().collect(), expected.items())
        assert len(manifests.latest().folders) <= 3

    assert (manifests.latest().folders[0] == base_folder) == bool(first_rows)


def test_replayed_batch_is_skipped_after_compaction(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), max_folders=2)
    table.append(spark.range(50_000), batch_id=0)
    snapshot_df = table.read()
    for batch_id in (1, 2, 2, 1):
        table.append(spark.range(3), batch_id)
    assert (snapshot_df.count(), table.read().count()) == (50_000, 50_006)
    assert len(Manifests(spark, str(tmp_path)).latest().folders) == 2


def test_stored_table_rejects_schema_mismatch_and_concurrent_writer(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(spark.range(1))
    with pytest.raises(ValueError, match="holds"):
        table.append(spark.range(1).toDF("other"))
    with pytest.raises(RuntimeError, match="another writer"):
        Manifests(spark, str(tmp_path)).publish(None, spark.range(1).schema, [])


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
