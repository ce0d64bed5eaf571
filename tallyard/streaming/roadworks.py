"""Streaming job that incrementally aggregates yearly road-work totals by nearest city."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyard.functions.numbers import total_km
from tallyard.operators.nearest import SiteIndex
from tallyard.plans.roadworks import CITY_LATLNG_COLUMNS, WORK_LATLNG_COLUMNS
from tallyard.sources.datasets import CITIES, ROADWORKS
from tallyard.sources.files import read_export
from tallyard.sources.stored import KeyedTable
from tallyard.streaming.feed import Feed
from tallyard.workspace import checkpoint_df, new_scratch_path


def city_total_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the output table of ``track_city_totals``."""
    return KeyedTable(spark, f"{output}/city_totals", ["city_id", "start_year"])


def track_city_totals(
    spark: SparkSession, feed: Feed, cities: str, output: str
) -> StreamingQuery:
    """Assign each incoming report to its nearest city and add it to that city's yearly totals.

    Cities are read and indexed once, at startup. Reports without valid start coordinates are
    counted under a null ``city_id``.
    """
    city_index = SiteIndex(
        read_export(spark, cities, CITIES), "city_id", CITY_LATLNG_COLUMNS
    )
    roadworks = feed.read(spark, ROADWORKS).select(
        *WORK_LATLNG_COLUMNS, "distance_mi", F.year("start_time").alias("start_year")
    )

    def upsert_totals(batch_df: DataFrame, batch_id: int) -> None:
        table = city_total_table(batch_df.sparkSession, output)
        totals = (
            city_index.assign(batch_df, WORK_LATLNG_COLUMNS)
            .groupBy(*table.keys)
            .agg(
                F.count("*").alias("work_count"),
                total_km("distance_mi").alias("total_km"),
            )
        )
        if table.exists():
            totals = checkpoint_df(totals)
            existing_totals = table.read_matching(totals.select(*table.keys))
            totals = (
                totals.unionByName(existing_totals)
                .groupBy(*table.keys)
                .agg(*(F.sum(name).alias(name) for name in ("work_count", "total_km")))
            )
        table.upsert(totals, batch_id)

    return feed.for_each_batch(roadworks, output, upsert_totals)


def stream_roadwork_city_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``track_city_totals`` over the road-works table and return the final totals."""
    output = new_scratch_path(spark, "city-totals")
    feed = Feed.of_table(ROADWORKS, data_dir)
    track_city_totals(spark, feed, CITIES.path(data_dir), output).awaitTermination()
    return city_total_table(spark, output).read()
