"""Derive WAT-style metadata records and WET-style plain-text records from web archives.

Each response produces a ``metadata`` record and, if it contains text, a ``conversion`` record. Both
reference it in ``WARC-Refers-To``. Archives are parsed in the task that reads them, with no shuffle.
"""

import json
import uuid
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyard.llm import warc
from tallyard.llm.frames import (
    CHUNK_BYTES,
    limit_arrow_batch_size,
    rows_of,
    to_utf8_bytes,
)
from tallyard.llm.markup import parse_page

_ROW_BYTES = 500
# Every record header contains this field, so no chunk is much longer than a record. The last chunk
# of a truncated file also ends mid-record, which makes the truncation detectable.
_RECORD_DELIMITER = b"Content-Length"
_HTML_TYPES = ("text/html", "application/xhtml+xml")
_DERIVED_SCHEMA = """
    path string, offset bigint, warc_type string, record_id string, refers_to string,
    target_uri string, source_block_digest string, source_payload_digest string,
    source_intact boolean, block_digest string, header string, content string, problem string"""


def read_archives(spark: SparkSession, location: str) -> DataFrame:
    """Read each file as ``(path, content)``. Files must be under 2 GB if ``content`` is used."""
    files_df = spark.read.format("binaryFile").load(location)
    return files_df.select(F.col("_metadata.file_path").alias("path"), "content")


def derive_from_files(
    spark: SparkSession, location: str, tolerate_broken: bool = False
) -> DataFrame:
    """Like ``derive_records``, but read the files at ``location`` and stream any ``.gz`` files.

    Spark's text reader decompresses a ``.gz`` file incrementally and emits it in chunks, so it can
    be any size. The file is never split across tasks, so record boundaries always come from the
    declared length, never from bytes that look like a header. Other files are loaded in full.

    A read error fails the task so that Spark retries it, and a ``.gz`` file that stays unreadable
    fails the query. With ``tolerate_broken``, any read error, even a transient one, skips the rest
    of that file instead: the last record started produces a ``problem`` row, and a file that fails
    within its first header produces no rows.
    """
    is_gzip = F.col("_metadata.file_name").endswith(".gz")
    reader = spark.read.options(
        lineSep=_RECORD_DELIMITER.decode(), ignoreCorruptFiles=tolerate_broken
    )
    chunks_df = (
        reader.text(location)
        .where(is_gzip)
        .select("_metadata.file_path", to_utf8_bytes("value"))
    )
    return _derive_from_archives(
        read_archives(spark, location).where(~is_gzip).union(chunks_df),
        _reassemble_archives,
    )


def derive_records(
    archives: DataFrame, path_col: str = "path", content_col: str = "content"
) -> DataFrame:
    """Return one row per record derived from the responses in uncompressed or gzip archives.

    ``header`` and ``content`` form the new record. A metadata record's content is JSON with the
    source's WARC and HTTP headers, digests, title and links, plus the id of its conversion record.
    A conversion record's content is all visible text. ``path`` and ``offset`` locate the source.
    Declared digests are preserved and missing ones are computed; ``source_intact`` reports whether
    the declared digests are valid. Ids are derived deterministically from the source, so a rerun
    or a duplicate row produces the same records.

    Other record types and null or empty archives are skipped. A response without an id is
    referenced by its block digest. Corrupt data produces a row with only ``path``, ``offset`` and
    ``problem``. Other input columns are ignored. Records are never truncated, and empty input
    returns no rows.
    """
    archives_df = archives.select(
        F.col(path_col).cast("string"), to_utf8_bytes(content_col).alias("archive")
    )
    return _derive_from_archives(archives_df, rows_of)


def write_records(
    records: DataFrame,
    location: str,
    compression: str = "gzip",
    records_per_file: int = 20_000,
) -> None:
    """Write the rows that have a ``header`` and ``content`` to a new directory of WARC files."""
    serialized_df = records.where(F.col("header").isNotNull()).select(
        F.concat("header", "content")
    )
    writer = serialized_df.write.option("maxRecordsPerFile", records_per_file)
    writer.text(location, compression=compression, lineSep=warc.RECORD_END)


def _reassemble_archives(batches):
    for path, rows in groupby(rows_of(batches), lambda row: row[0]):
        yield path, (
            _RECORD_DELIMITER + chunk if i else chunk
            for i, (_, chunk) in enumerate(rows)
        )


def _derive_from_archives(df, iter_archives):
    limit_arrow_batch_size(df.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(_DERIVED_SCHEMA))

    def derive_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path, archive in iter_archives(batches):
            for record in warc.parse_records(archive):
                rows += [
                    dict(row, path=path, offset=record.offset)
                    for row in _build_derived_records(record)
                ]
                buffered_bytes += len(record.block) + _ROW_BYTES
                if buffered_bytes >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return df.mapInArrow(derive_partition, _DERIVED_SCHEMA)


def _build_derived_records(record):
    if record.problem:
        return [{"problem": record.problem}]
    warc_headers = record.headers.by_name()
    if warc_headers.get("warc-type", "").lower() != "response":
        return []
    response = warc.parse_response(record.block)
    source = _get_source_columns(warc_headers, record.block, response)
    text, page = _extract_visible_text(response)

    def build_record(warc_type, content_type, content):
        block = content.encode()
        uuid_name = f"{source['refers_to']} {source['source_block_digest']} {warc_type}"
        record_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, uuid_name).urn}>"
        digest = warc.compute_digest(block)
        header = warc.format_header(
            {
                "WARC-Type": warc_type,
                "WARC-Record-ID": record_id,
                "WARC-Date": warc_headers.get("warc-date"),
                "WARC-Target-URI": source["target_uri"],
                "WARC-Refers-To": source["refers_to"],
                "WARC-Block-Digest": digest,
                "Content-Type": content_type,
                "Content-Length": len(block),
            }
        )
        record_columns = {
            "warc_type": warc_type,
            "record_id": record_id,
            "block_digest": digest,
        }
        return {**source, **record_columns, "header": header, "content": content}

    conversions = (
        []
        if text is None
        else [build_record("conversion", "text/plain; charset=utf-8", text)]
    )
    metadata = {
        "warc_headers": record.headers,
        "http_status": response.status,
        "http_headers": response.headers,
        "block_digest": source["source_block_digest"],
        "payload_digest": source["source_payload_digest"],
        "payload_bytes": len(response.payload),
        "title": page and page.title,
        "links": page.links if page else [],
        "conversion_id": conversions[0]["record_id"] if conversions else None,
    }
    return [
        build_record("metadata", "application/json", json.dumps(metadata)),
        *conversions,
    ]


def _get_source_columns(warc_headers, block, response):
    block_digest = warc_headers.get("warc-block-digest")
    payload_digest = warc_headers.get("warc-payload-digest")
    # Crawlers differ on whether they hash the payload before or after decoding HTTP chunking.
    digest_checks = {
        warc.verify_digest(block_digest, block),
        warc.verify_digest(payload_digest, response.payload)
        or warc.verify_digest(payload_digest, response.as_sent),
    }
    return {
        "refers_to": warc_headers.get("warc-record-id")
        or f"<urn:{warc.compute_digest(block)}>",
        "target_uri": warc_headers.get("warc-target-uri"),
        "source_block_digest": block_digest or warc.compute_digest(block),
        "source_payload_digest": payload_digest
        or warc.compute_digest(response.payload),
        "source_intact": min(digest_checks - {None}, default=None),
    }


def _extract_visible_text(response):
    """Return a response's text (None unless HTML or plain text) and its parsed page, if any."""
    content_type = response.headers.by_name().get("content-type", "")
    media_type = content_type.partition(";")[0].strip().lower()
    text = (
        warc.decode_text(response)
        if media_type in (*_HTML_TYPES, "text/plain")
        else None
    )
    if text is None or media_type not in _HTML_TYPES:
        return text, None
    page = parse_page(text)
    return "\n".join(page.blocks), page
