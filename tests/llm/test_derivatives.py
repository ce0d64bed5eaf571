"""Tests for derived WARC records, using synthetic captures and a write/read round trip."""

import base64
import gzip
import hashlib
import json
import random

import pytest

from tallyard.llm.derivatives import (
    derive_from_files,
    derive_records,
    read_archives,
    write_records,
)
from tallyard.llm.warc import decode_text, parse_records, parse_response
from tallyard.sources.files import literal_table

HTML = "<title>Café</title><nav><a href='/?a&amp;b'>Home</a><script>x</script><p>Déjà  vu".encode()


def sha1_digest(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def make_http_response(body, *headers):
    return "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body


def make_warc_record(name, block, *headers, kind="response"):
    fields = [f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:x:{name}>", *headers]
    fields += [
        f"WARC-Target-URI: http://example.com/{name}",
        "WARC-Date: 2020-02-03T04:05:06Z",
    ]
    header_text = "\r\n".join(
        ["WARC/1.0", *fields, f"Content-Length: {len(block)}", "", ""]
    )
    return header_text.encode() + block + b"\r\n\r\n"


PAGE = make_http_response(
    HTML, "Content-Type: text/html", "Set-Cookie: a=1", "Set-Cookie: b=2"
)
RECORDS = [
    make_warc_record("info", b"software: test", kind="warcinfo"),
    make_warc_record(
        "page",
        PAGE,
        f"WARC-Payload-Digest: {sha1_digest(HTML)}",
        "X-Note: folded\r\n  line",
    ),
    make_warc_record(
        "image",
        make_http_response(b"\x89PNG\r\n\r\nWARC/1.0\r\n", "Content-Type: image/png"),
    ),
    make_warc_record(
        "plain",
        make_http_response(b"as\r\n\r\nis", "Content-Type: text/plain"),
        "WARC-Block-Digest: sha1:AA",
    ),
]


def test_derived_records_round_trip_and_reference_source_records(spark, tmp_path):
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, RECORDS)))
    derived_df = derive_records(read_archives(spark, str(tmp_path / "crawl.warc.gz")))
    rows = {(row.refers_to[7:-1], row.warc_type): row for row in derived_df.collect()}
    assert {key: row.source_intact for key, row in rows.items()} == {
        ("page", "metadata"): True,
        ("page", "conversion"): True,
        ("image", "metadata"): None,
        ("plain", "metadata"): False,
        ("plain", "conversion"): False,
    }
    conversion = rows["page", "conversion"]
    metadata = json.loads(rows["page", "metadata"].content)
    assert (conversion.content, conversion.offset) == ("Home\nDéjà vu", len(RECORDS[0]))
    assert rows["plain", "conversion"].content == "as\r\n\r\nis"
    assert rows["plain", "conversion"].source_block_digest == "sha1:AA"
    assert (metadata["block_digest"], metadata["payload_digest"]) == (
        sha1_digest(PAGE),
        sha1_digest(HTML),
    )
    assert (metadata["title"], metadata["links"]) == ("Café", ["/?a&b"])
    assert metadata["conversion_id"] == conversion.record_id
    assert metadata["http_headers"][1:] == [
        ["Set-Cookie", "a=1"],
        ["Set-Cookie", "b=2"],
    ]
    assert ["X-Note", "folded line"] in metadata["warc_headers"]

    write_records(derived_df, str(tmp_path / "out"))
    written_records = [
        r
        for file in tmp_path.glob("out/part*")
        for r in parse_records(file.read_bytes())
    ]
    rows_by_id = {row.record_id: row for row in rows.values()}
    assert len(written_records) == len(rows_by_id) == 5
    for _, headers, block, error in written_records:
        fields = headers.by_name()
        row = rows_by_id[fields["warc-record-id"]]
        assert (error, block.decode()) == (None, row.content)
        assert fields["warc-block-digest"] == sha1_digest(block)
        assert fields["warc-refers-to"] == row.refers_to
        assert fields["warc-target-uri"] == row.target_uri
        assert fields["warc-date"] == "2020-02-03T04:05:06Z"


def test_handles_edge_case_and_corrupt_archives(spark):
    # These archives are intentionally corrupted.
    large_record = make_warc_record(
        "long", make_http_response(b"<p>" + b"word " * 10**6, "Content-Type: text/html")
    )
    archives = {
        "null": (None, []),
        "empty": (b"", []),
        "noise": (b"junk\nmore\n" + RECORDS[2], ["not a record", "metadata"]),
        "short": (RECORDS[2] + RECORDS[1][:-20], ["metadata", "cut off"]),
        "unsized": (
            b"WARC/1.0\r\nA: b\r\n\r\nbody\r\n" + RECORDS[2],
            ["no length", "metadata"],
        ),
        "zip": (
            gzip.compress(RECORDS[2]) + gzip.compress(large_record)[:99],
            ["metadata", "broken gzip"],
        ),
        "unnamed": (RECORDS[2].replace(b"WARC-Record-ID", b"X"), ["metadata"]),
        "dns": (make_warc_record("dns", b"example.com. A 192.0.2.1"), ["metadata"]),
        None: (large_record * 2, ["metadata", "conversion"] * 2),
    }
    rows = [(path, content, 7) for path, (content, _) in archives.items()]
    derived_rows = derive_records(
        literal_table(spark, rows, "path string, content binary, header int")
    ).collect()
    for path, (_, expected) in archives.items():
        assert [
            row.problem or row.warc_type for row in derived_rows if row.path == path
        ] == expected
    first, duplicate = (
        row
        for row in derived_rows
        if row.path is None and row.warc_type == "conversion"
    )
    assert len(first.content) == 5 * 10**6 - 1 and first.header == duplicate.header


def noise_record(number):
    return make_warc_record(
        number,
        make_http_response(
            random.Random(number).randbytes(300_000), "Content-Length: 300000"
        ),
    )


def test_streaming_read_matches_whole_file_read(spark, tmp_path):
    nested_record = make_warc_record(
        "nested",
        make_http_response(b"".join(RECORDS), "Content-Type: application/warc"),
    )
    records = [*RECORDS, nested_record, *map(noise_record, range(30))]
    (tmp_path / "by record.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "in one.warc.gz").write_bytes(gzip.compress(nested_record * 2))
    (tmp_path / "misnamed.warc").write_bytes(gzip.compress(nested_record))
    (tmp_path / "plain.warc").write_bytes(nested_record)
    (tmp_path / "empty.warc.gz").write_bytes(gzip.compress(b""))

    streamed_rows = derive_from_files(spark, str(tmp_path)).collect()

    assert len(streamed_rows) == 40 and not any(row.problem for row in streamed_rows)
    assert set(streamed_rows) == set(
        derive_records(read_archives(spark, str(tmp_path))).collect()
    )


@pytest.mark.parametrize("size", [40, 1000, 200_000])
def test_read_error_fails_query_instead_of_silently_truncating(spark, tmp_path, size):
    # This archive is intentionally truncated.
    first, second = (gzip.compress(noise_record(number)) for number in range(2))
    (tmp_path / "cut.gz").write_bytes(first + second[:size])

    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        derive_from_files(spark, str(tmp_path)).collect()


def test_tolerant_streaming_read_keeps_records_before_truncation(spark, tmp_path):
    # These archives are intentionally truncated.
    gzip_members = [gzip.compress(noise_record(number)) for number in range(4)]
    for size in (40, 1000, 200_000):
        (tmp_path / f"{size}.gz").write_bytes(
            b"".join(gzip_members[:3]) + gzip_members[3][:size]
        )

    derived_rows = derive_from_files(
        spark, str(tmp_path), tolerate_broken=True
    ).collect()

    for size, intact_count in ((40, 2), (1000, 3), (200_000, 3)):
        error_flags = [
            bool(row.problem)
            for row in derived_rows
            if row.path.endswith(f"/{size}.gz")
        ]
        assert error_flags == [False] * intact_count + [True]


@pytest.mark.parametrize(
    ("block", "text"),
    [
        (
            make_http_response(
                b"2\r\nab\r\n1;x\r\nc\r\n0\r\n\r\n", "Transfer-Encoding: chunked"
            ),
            "abc",
        ),
        (
            make_http_response(b"not in chunks", "Transfer-Encoding: chunked"),
            "not in chunks",
        ),
        (
            make_http_response(
                gzip.compress(b"abc", mtime=0), "Content-Encoding: gzip"
            ),
            "abc",
        ),
        (make_http_response(b"\xff\xff", "Content-Encoding: br"), None),
        (
            make_http_response(b"\xe9", "Content-Type: text/html; charset=ISO-8859-1"),
            "é",
        ),
        (make_http_response(b"<meta charset=cp1252>\x80"), "<meta charset=cp1252>€"),
        (
            make_http_response(b"a\xff", "Content-Type: text/html; charset=unheard-of"),
            "a�",
        ),
    ],
)
def test_payloads_are_decoded(block, text):
    assert decode_text(parse_response(block)) == text
