"""File source, trigger and batch size configuration for streaming jobs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from tallyard.sources.datasets import Dataset
from tallyard.sources.files import load_csv_columns, read_csv_header, cast_to_schema
from tallyard.sources.stored import KeyedTable


@dataclass(frozen=True)
class Feed:
    """A streaming source directory of 'parquet', 'csv' or 'json' files.

    ``every`` is the trigger interval, such as '1 minute', at which to poll for new files. If unset,
    the job processes the available files and stops. Micro-batches are limited to ``batch_bytes``,
    or to a single file if that file is larger.
    """

    location: str
    file_format: str = "parquet"
    every: str | None = None
    batch_bytes: int = 64 << 30

    @classmethod
    def of_table(cls, dataset: Dataset, data_dir: str) -> "Feed":
        """Create a feed from a Parquet table. Braces form a glob, which can also match one file."""
        folder, _, name = dataset.path(data_dir).rpartition("/")
        return cls(f"{folder}/{{{name}}}")

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a stream reader limited to ``batch_bytes`` per trigger."""
        return spark.readStream.option("maxBytesPerTrigger", self.batch_bytes)

    def read(self, spark: SparkSession, dataset: Dataset) -> DataFrame:
        """Read the files as a streaming DataFrame with the dataset's schema.

        CSV columns are resolved by header, as in batch jobs. The expected header comes from files
        present at startup, falling back to the dataset's default. A mismatch fails the stream.
        """
        reader = self.reader(spark)
        if self.file_format != "csv":
            return reader.load(
                self.location, self.file_format, dataset.schema, mode="FAILFAST"
            )
        headers = read_csv_header(spark, self.location) or dataset.export_header()
        return cast_to_schema(
            load_csv_columns(reader, self.location, headers, dataset), dataset
        )

    def for_each_batch(
        self,
        stream: DataFrame,
        output: str,
        process_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Call ``process_batch`` on each micro-batch in update mode. A restart may replay one."""
        writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
        return self._start(writer, f"{output}/checkpoint")

    def upsert_into(
        self, aggregate: DataFrame, output: str, table: KeyedTable
    ) -> StreamingQuery:
        """Sync ``table`` with a streaming aggregate by upserting each batch's changed groups.

        Replayed batches are rewritten rather than skipped: the totals are the same, and Spark
        commits its state only when the batch is consumed.
        """
        return self.for_each_batch(
            aggregate, output, lambda batch, _: table.upsert(batch)
        )

    def append_to(
        self, file_sink: DataStreamWriter, output: str, name: str
    ) -> StreamingQuery:
        """Start a file sink that writes to ``output/name``."""
        return self._start(
            file_sink.option("path", f"{output}/{name}"), f"{output}/checkpoint/{name}"
        )

    def _start(self, writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
        trigger_options = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", checkpoint)
            .trigger(**trigger_options)
            .start()
        )


def read_batch_file_paths(spark: SparkSession, output: str, batch_id: int) -> DataFrame:
    """Read the ``path`` of every file in a ``for_each_batch`` micro-batch from the checkpoint."""
    checkpoint = f"{output}/checkpoint"
    offsets = spark.read.json(f"{checkpoint}/offsets/{batch_id}", "logOffset bigint")
    (offset,) = offsets.dropna().first()
    log_glob = f"{checkpoint}/sources/0/{{{offset},{offset}.compact}}"
    files = spark.read.json(log_glob, "path string, batchId bigint").filter(
        F.col("batchId") == offset
    )
    # File scans report URIs that have no host with one slash instead of three.
    return files.select(F.replace("path", F.lit(":///"), F.lit(":/")).alias("path"))


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()
