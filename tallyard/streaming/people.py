"""Streaming job that writes incoming person records to CSV, partitioned by city."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyard.functions.parsing import parse_as
from tallyard.sources.datasets import BIRTHS_BY_CITY, PERSON_FILES
from tallyard.sources.folders import append_partitioned, read_partitioned
from tallyard.sources.person_files import (
    lines_to_person_records,
    person_id_from_filename,
    parse_people,
)
from tallyard.sources.stored import AppendTable
from tallyard.streaming.feed import Feed, read_batch_file_paths
from tallyard.workspace import checkpoint_df, new_scratch_path


def read_people_by_city(spark: SparkSession, output: str) -> DataFrame:
    """Read the records that ``file_people_by_city`` has written so far."""
    return read_partitioned(spark, f"{output}/by_city", BIRTHS_BY_CITY, "city")


def unreadable_files_table(spark: SparkSession, output: str) -> AppendTable:
    """Return the quarantine table of ``file_people_by_city``, with ``(person_id, body)`` rows."""
    return AppendTable(spark, f"{output}/quarantine")


def file_people_by_city(
    spark: SparkSession, feed: Feed, output: str, json_lines: bool = False
) -> StreamingQuery:
    """Append each incoming person's birth date and name to their city's partition in ``by_city``.

    The feed is single-record 'json' files, a JSON Lines export if ``json_lines`` is set, or
    'parquet' containing the raw file text. Malformed and empty records go to ``quarantine``.
    Each batch is written to both outputs exactly once.
    """
    is_whole_text = feed.file_format == "json" and not json_lines
    if is_whole_text:
        path = F.col("_metadata.file_path").alias("path")
        texts = feed.reader(spark).text(feed.location, wholetext=True)
        raw_records = texts.select(
            person_id_from_filename(path), F.col("value").alias("body"), path
        )
    elif feed.file_format == "json":
        raw_records = lines_to_person_records(feed.reader(spark).text(feed.location))
    else:
        raw_records = feed.read(spark, PERSON_FILES)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        body_if_malformed = F.when(~F.col("readable"), F.col("body"))
        parsed = checkpoint_df(
            parse_people(batch_df).withColumn("body", body_if_malformed)
        )
        people = parsed.filter("readable").select(*BIRTHS_BY_CITY.names)
        malformed = parsed.filter("NOT readable").select(*PERSON_FILES.schema.names)
        if is_whole_text:
            # Spark includes zero-byte files in a batch, but reads no rows from them.
            batch_files = read_batch_file_paths(batch_df.sparkSession, output, batch_id)
            empty_files = batch_files.join(parsed, "path", "left_anti")
            malformed = malformed.union(
                empty_files.select(person_id_from_filename(F.col("path")), F.lit(""))
            )
        append_partitioned(people, f"{output}/by_city", "city", batch_id)
        unreadable_files_table(batch_df.sparkSession, output).append(
            malformed, batch_id
        )

    return feed.for_each_batch(raw_records, output, write_batch)


def stream_people_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``file_people_by_city`` over the person files table and aggregate the output by city."""
    output = new_scratch_path(spark, "people-by-city")
    file_people_by_city(
        spark, Feed.of_table(PERSON_FILES, data_dir), output
    ).awaitTermination()
    birth_date = parse_as("birth_date", "date")
    return (
        read_people_by_city(spark, output)
        .groupBy("city")
        .agg(
            F.count("*").alias("people_count"),
            F.min(birth_date).alias("first_birth"),
            F.max(birth_date).alias("last_birth"),
        )
    )
