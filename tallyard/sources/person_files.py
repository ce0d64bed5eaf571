"""Read and write person records as JSON: single-record source files and JSON Lines exports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallyard.functions.parsing import parse_json_object, json_type
from tallyard.operators.columns import with_non_inlined_column
from tallyard.operators.skew import ensure_parallelism
from tallyard.session import shuffle_partitions
from tallyard.sources.datasets import PEOPLE, PERSON_FILES
from tallyard.sources.files import is_parquet, read_json, write_json
from tallyard.workspace import checkpoint_df

# Maps each column name to its Polish key in the source JSON.
JSON_KEYS = {
    "name": "imie",
    "address": "adres",
    "birth_date": "data",
    "phone": "nr_telefonu",
    "city": "miasto",
}


def read_person_files(
    spark: SparkSession, path: str, json_lines: bool = False, with_empty: bool = False
) -> DataFrame:
    """Read single-record files as ``(person_id, body)``, taking the ID from each filename.

    Zero-byte files produce a row only if ``with_empty`` is set, which is slower. With
    ``json_lines``, each line is a record containing its own ``person_id``, as in an export. A path
    ending in ``.parquet`` must already have the output schema.
    """
    if is_parquet(path):
        return ensure_parallelism(spark.read.schema(PERSON_FILES.schema).parquet(path))
    if json_lines:
        return lines_to_person_records(spark.read.text(path))
    if with_empty:
        # All DataFrame readers skip zero-byte files, but Hadoop's whole-file reader includes them.
        files_rdd = spark.sparkContext.wholeTextFiles(path, shuffle_partitions(spark))
        files = spark.createDataFrame(files_rdd, "file_path string, value string")
    else:
        files = spark.read.text(path, wholetext=True).select(
            "_metadata.file_path", "value"
        )
    return files.select(
        person_id_from_filename(F.col("file_path")), F.col("value").alias("body")
    )


def lines_to_person_records(lines: DataFrame) -> DataFrame:
    """Convert a batch or streaming DataFrame of exported JSON lines to ``(person_id, body)``."""
    person_id = F.get_json_object("value", "$.person_id").try_cast("bigint")
    return lines.select(person_id, "value").toDF(*PERSON_FILES.schema.names)


def person_id_from_filename(url: Column) -> Column:
    """Extract the last number in a single-record file's name as ``person_id``."""
    sanitised_url = F.regexp_replace(url, "%[0-9A-F]{2}", "_")
    last_number = F.regexp_extract(sanitised_url, r"([0-9]+)[^0-9/]*\z", 1)
    return last_number.try_cast("bigint").alias("person_id")


def parse_people(files: DataFrame) -> DataFrame:
    """Add ``readable`` (whether ``body`` is one JSON object) and the ``JSON_KEYS`` as strings."""
    fields = F.col("_members")
    return with_non_inlined_column(files, "_members", parse_json_object("body")).select(
        *files.columns,
        fields.isNotNull().alias("readable"),
        *(fields[key].alias(name) for name, key in JSON_KEYS.items()),
    )


def parse_valid_people(files: DataFrame) -> DataFrame:
    """Parse files into the people table's columns, dropping malformed records."""
    return parse_people(files).filter("readable").select(*PEOPLE.schema.names)


def discover_fields(files: DataFrame) -> DataFrame:
    """Compute ``file_count`` and ``file_share`` per top-level ``field_name`` and ``json_type``."""
    fields = (
        with_non_inlined_column(files, "members", parse_json_object("body", "variant"))
        .filter(F.col("members").isNotNull())
        .select(F.posexplode_outer("members").alias("place", "field_name", "value"))
    )
    # Each object has exactly one row at position 0 (null if empty), so this also counts objects.
    counts = checkpoint_df(
        fields.groupBy("field_name", json_type("value").alias("json_type")).agg(
            F.count("*").alias("file_count"),
            F.count_if(F.zeroifnull("place") == 0).alias("objects"),
        )
    )
    object_count = counts.agg(F.sum("objects")).scalar()
    return counts.filter(F.col("field_name").isNotNull()).select(
        "field_name",
        "json_type",
        "file_count",
        (F.col("file_count") / object_count).alias("file_share"),
    )


def write_people_json(
    people: DataFrame, path: str, records_per_file: int | None = None
) -> None:
    """Export people as JSON Lines with the source keys, capping files at ``records_per_file``."""
    write_json(people.withColumnsRenamed(JSON_KEYS), path, records_per_file)


def read_people_json(spark: SparkSession, path: str) -> DataFrame:
    """Read an export written by ``write_people_json``."""
    schema = StructType(
        [StructField(JSON_KEYS.get(f.name, f.name), f.dataType) for f in PEOPLE.schema]
    )
    return read_json(spark, path, schema).toDF(*PEOPLE.schema.names)
