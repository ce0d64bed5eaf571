"""End-to-end pipeline that writes person exports and ingests them in batch and streaming mode."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.jobs.people import apply_person_files, export_people, invent_people
from tallyard.operators.aggregates import group_counts
from tallyard.operators.skew import Lookup
from tallyard.sources.datasets import PEOPLE
from tallyard.streaming.feed import Feed
from tallyard.streaming.people import file_people_by_city, read_people_by_city
from tallyard.workspace import new_scratch_path


def generate_and_store_people(
    spark: SparkSession,
    source: str,
    output: str,
    count: int,
    seed: int = 42,
    records_per_file: int = 10_000,
) -> DataFrame:
    """Export existing and ``count`` synthetic people, then ingest the files by batch and stream.

    Each ``source`` value, 'exported' and 'invented', gets a directory under ``output`` with its
    JSON ``files``, a ``table`` partitioned by city and the ``streamed`` output. Returns the union
    of both tables. ``filed_count`` is the number of records the stream wrote for the row's city,
    which should match the batch table.
    """
    export_people(spark, source, f"{output}/exported/files", records_per_file)
    invent_people(spark, count, f"{output}/invented/files", seed, records_per_file)

    def ingest(name: str) -> DataFrame:
        json_path = f"{output}/{name}/files"
        sink_path = f"{output}/{name}/streamed"
        batch_df = apply_person_files(
            spark, json_path, f"{output}/{name}/table", json_lines=True
        )
        feed = Feed(json_path, "json")
        file_people_by_city(spark, feed, sink_path, json_lines=True).awaitTermination()
        counts_df = group_counts(
            read_people_by_city(spark, sink_path), ["city"], "filed_count"
        )
        joined_df = Lookup(counts_df, ["city"]).attach(batch_df, "left")
        return joined_df.select(
            F.lit(name).alias("source"), *PEOPLE.schema.names, "filed_count"
        )

    return ingest("exported").union(ingest("invented")).fillna(0, "filed_count")


def people_generate_and_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``generate_and_store_people`` on the people table, with as many synthetic rows."""
    count = PEOPLE.read(spark, data_dir).count()
    output = new_scratch_path(spark, "people-chain")
    return generate_and_store_people(spark, PEOPLE.path(data_dir), output, count)
