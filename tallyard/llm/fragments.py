"""Co-locate identical windows of a corpus without shuffling every window.

A window's minimiser is the minimum hash of the short n-grams it contains, so identical windows have
the same minimiser. Consecutive windows that share a minimiser form a *fragment* (a super-k-mer),
which is bucketed by that minimiser. Every window belongs to exactly one fragment, and the fragments
total about three times the size of the text. An operator then processes each bucket independently.

Two kinds of bucket skew are mitigated:

- Duplicate fragments are pre-aggregated into a count before the shuffle. Spans found in a fragment
  are then joined back to its occurrences, in a join that adaptive query execution can split.
- A common phrase can be the minimiser of very many distinct fragments. A skew detection pass finds
  the oversized buckets, and their windows use progressively longer n-grams, up to the whole window.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyard.llm import arrays
from tallyard.llm.frames import (
    CHUNK_BYTES,
    KEY_COLUMNS,
    iter_chunks,
    flat_map_texts,
    rows_of,
)
from tallyard.llm.words import slices
from tallyard.session import setting
from tallyard.workspace import stage_to_parquet

BUCKET_BYTES = 4 << 20
# A bucket is skewed if it exceeds this multiple of its target size.
SKEW_FACTOR = 4
# A skew bitmap has one bit per bucket, so this caps each bitmap sent to tasks at 16 MB.
MAX_BUCKETS = 1 << 27

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_EXPANSION_FACTOR = 3
_BUFFER_BYTES = 24 << 20
_OCCURRENCE_SCHEMA = "id_hash bigint, text_hash bigint, origin int, fragment binary, bucket int, size int"
_PACKED_BUCKET_SCHEMA = (
    "bucket int, tags array<int>, copies array<int>, sizes array<int>, packed binary"
)


class Symbols(NamedTuple):
    """Texts as concatenated unsigned integers, with a function that decodes ranges to bytes."""

    values: np.ndarray
    bounds: np.ndarray
    spell: Callable[[np.ndarray, np.ndarray], Iterable[bytes]]


SymbolReader = Callable[[Sequence[bytes]], Symbols]
SpanFinder = Callable[[list[bytes], np.ndarray], dict[str, Sequence]]


def find_window_spans(
    texts_df: DataFrame,
    read_symbols: SymbolReader,
    width: int,
    find_spans: SpanFinder,
    extra_fields: Sequence[str] = (),
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Find spans in each text's fragments and return them as ``(*KEY_COLUMNS, start, end, ...)``.

    ``texts_df`` must have ``text`` and the ``KEY_COLUMNS``. ``find_spans(fragments, counts)``
    receives distinct fragments and their corpus-wide counts; fragments that share a window are
    always passed together. It returns the columns ``fragment`` (an index into ``fragments``),
    ``start`` and ``end`` relative to that fragment, and ``extra_fields``. Fragments that cannot
    contain a repeat may be skipped.
    """
    texts_df = texts_df.select("text", *KEY_COLUMNS)
    cutter = _fit_fragmenter(texts_df, read_symbols, width, bucket_bytes)
    schema = ", ".join(["fragment binary", "start int", "end int", *extra_fields])
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fragments, counts in _iter_candidate_batches(batches):
            spans = find_spans(fragments, np.array(counts))
            spans["fragment"] = _hash_fragments(fragments).take(spans["fragment"])
            yield pa.RecordBatch.from_pydict(spans, arrow_schema)

    packed_df = texts_df.select("text").mapInArrow(
        partial(_aggregate_partition, cutter), _PACKED_BUCKET_SCHEMA
    )
    with setting(texts_df.sparkSession, _SHUFFLE_CLEANUP_CONF, True):
        spans_df = stage_to_parquet(
            packed_df.groupBy("bucket").applyInArrow(process_bucket, schema)
        )
    start, end = (
        (F.col("origin") + F.col(col_name)).alias(col_name)
        for col_name in ("start", "end")
    )
    joined_df = _get_fragment_occurrences(texts_df, cutter).join(spans_df, "fragment")
    return joined_df.select(*KEY_COLUMNS, start, end, *spans_df.columns[3:])


def with_spans(df: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Add ``edges``, a flat array of the start and end offsets of each document's spans."""
    edges = F.flatten(F.collect_set(F.array("start", "end")))
    return df.join(
        spans_df.groupBy(*KEY_COLUMNS).agg(edges.alias("edges")),
        list(KEY_COLUMNS),
        "left",
    )


def split_runs(
    edges: list[int] | None, doc_length: int
) -> tuple[list[dict], list[slice]]:
    """Return the merged spans covered by a document's ``edges``, and the uncovered slices."""
    if not edges:
        return [], [slice(0, doc_length)]
    starts, ends = (
        offsets.tolist() for offsets in arrays.merge_spans(edges[::2], edges[1::2])
    )
    removed_spans = [{"start": start, "end": end} for start, end in zip(starts, ends)]
    return removed_spans, list(map(slice, [0, *ends], [*starts, doc_length]))


def fragment_spans(bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> dict:
    """Merge spans over concatenated fragments and return them in ``SpanFinder`` output format."""
    # Leave a one-position gap between fragments so that spans do not merge across their boundaries.
    shift = np.searchsorted(bounds, starts, "right") - 1
    starts, ends = arrays.merge_spans(starts + shift, ends + shift)
    offsets = bounds + np.arange(len(bounds))
    fragment_idx = np.searchsorted(offsets, starts, "right") - 1
    return {
        "fragment": fragment_idx,
        "start": starts - offsets[fragment_idx],
        "end": ends - offsets[fragment_idx],
    }


class _FragmentBatch(NamedTuple):
    text: np.ndarray
    origin: np.ndarray
    bucket: np.ndarray
    # 30 more bits of the minimiser, plus a low bit that is set if it recurs within the fragment.
    tag: np.ndarray
    content: list[bytes]


@dataclass(frozen=True)
class _Fragmenter:
    """Splits texts into fragments. ``crowded`` holds one skewed-bucket bitmap per detection pass."""

    read: SymbolReader
    width: int
    buckets: int
    crowded: tuple[np.ndarray, ...] = ()

    def gram_lengths(self) -> list[int]:
        return sorted({max(self.width * sixths // 6, 1) for sixths in (1, 3, 5, 6)})

    def cut(self, texts: Sequence[bytes]) -> _FragmentBatch:
        symbols = self.read(texts)
        minimisers, is_prefix = self._minimisers(symbols.values)
        text_idx, starts, num_windows = self._runs(minimisers, symbols.bounds)
        # A run continues past a window that starts with its minimiser only if that n-gram recurs.
        prefix_positions = np.flatnonzero(is_prefix)
        has_repeat = np.searchsorted(
            prefix_positions, starts + num_windows - 1
        ) > np.searchsorted(prefix_positions, starts)
        return _FragmentBatch(
            text_idx,
            starts - symbols.bounds[text_idx],
            self._bucket(minimisers[starts]),
            (arrays.mix_hash64(minimisers[starts]) >> 34).astype(np.int32) << 1
            | has_repeat,
            list(symbols.spell(starts, starts + num_windows + self.width - 1)),
        )

    def _bucket(self, minimisers):
        return (arrays.mix_hash64(minimisers) % self.buckets).astype(np.int32)

    def _minimisers(self, values, level=0):
        """Return each window's minimiser and whether the window starts with that n-gram."""
        gram_length = self.gram_lengths()[level]
        gram_hashes = arrays.rolling_hashes(values, gram_length)
        minimisers = arrays.rolling_minima(gram_hashes, self.width - gram_length + 1)
        level_result = minimisers, gram_hashes[: len(minimisers)] == minimisers
        if level == len(self.crowded):
            return level_result
        starts = arrays.run_starts(minimisers)
        bucket = self._bucket(minimisers[starts])
        is_skewed = self.crowded[level][bucket >> 3] >> (bucket & 7) & 1 == 1
        if not is_skewed.any():
            return level_result
        needs_rehash = np.repeat(is_skewed, np.diff(starts, append=len(minimisers)))
        return [
            np.where(needs_rehash, *pair)
            for pair in zip(self._minimisers(values, level + 1), level_result)
        ]

    def _runs(self, minimisers, bounds):
        """Return the text index, first window position and window count of each fragment."""
        stops = np.maximum(bounds[1:] - self.width + 1, bounds[:-1])
        split_points = np.unique(
            np.concatenate([arrays.run_starts(minimisers), bounds, stops])
        )
        text_idx = np.searchsorted(bounds, split_points[:-1], "right") - 1
        # Periodic text keeps the same minimiser indefinitely, so split runs every ``width`` windows.
        fragments_per_run = np.where(
            split_points[:-1] < stops[text_idx],
            -(-np.diff(split_points) // self.width),
            0,
        )
        run_idx = np.repeat(np.arange(len(fragments_per_run)), fragments_per_run)
        starts = split_points[run_idx] + self.width * arrays.concat_ranges(
            np.zeros_like(fragments_per_run), fragments_per_run
        )
        return (
            text_idx[run_idx],
            starts,
            np.minimum(split_points[run_idx + 1] - starts, self.width),
        )


def _fit_fragmenter(texts_df, read_symbols, width, bucket_bytes):
    """Choose the number of buckets, then increase the n-gram length until no bucket is skewed."""
    text_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    cutter = _Fragmenter(
        read_symbols,
        width,
        min(_EXPANSION_FACTOR * text_bytes // bucket_bytes + 1, MAX_BUCKETS),
    )
    estimated_bytes = F.approx_count_distinct("fragment", 0.1) * F.avg("size")
    for _ in cutter.gram_lengths()[1:]:
        bucket_sizes_df = (
            _get_fragment_occurrences(texts_df, cutter)
            .groupBy("bucket")
            .agg(estimated_bytes.alias("load"))
        )
        bitmap = _build_bitmap(
            bucket_sizes_df.where(F.col("load") > SKEW_FACTOR * bucket_bytes),
            cutter.buckets,
        )
        if not bitmap.any():
            break
        cutter = replace(cutter, crowded=(*cutter.crowded, bitmap))
    return cutter


def _build_bitmap(buckets_df, num_buckets):
    one_based_bucket = F.col("bucket") + 1
    pages_df = buckets_df.groupBy(F.bitmap_bucket_number(one_based_bucket)).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(one_based_bucket))
    )
    bitmap = np.zeros(num_buckets // 8 + 1, np.uint8)
    for page, bits in pages_df.collect():
        page_view = bitmap[(page - 1) * len(bits) : page * len(bits)]
        page_view[:] = np.frombuffer(bits, np.uint8)[: len(page_view)]
    return bitmap


def _get_fragment_occurrences(texts_df, cutter):
    """Return one narrow row per fragment occurrence, with a 128-bit digest in place of its content."""

    def locate_fragments(texts, *keys):
        fragments = cutter.cut(texts)
        return {
            **{
                name: np.array(key, np.int64)[fragments.text]
                for name, key in zip(KEY_COLUMNS, keys)
            },
            "origin": fragments.origin,
            "fragment": _hash_fragments(fragments.content),
            "bucket": fragments.bucket,
            "size": list(map(len, fragments.content)),
        }

    return flat_map_texts(texts_df, locate_fragments, _OCCURRENCE_SCHEMA)


def _hash_fragments(fragments):
    return pa.array(list(map(xxhash.xxh3_128_digest, fragments)), pa.binary())


def _aggregate_partition(cutter, batches):
    """Count a partition's fragments, flushing the counts whenever the buffer is full."""
    fragment_counts, buffered_bytes = Counter(), 0
    for batch in batches:
        for (texts,) in iter_chunks(batch.columns):
            fragments = cutter.cut(texts)
            fragment_counts.update(
                zip(
                    fragments.bucket.tolist(), fragments.tag.tolist(), fragments.content
                )
            )
            buffered_bytes += sum(map(len, fragments.content))
            if buffered_bytes >= _BUFFER_BYTES:
                yield _pack_buckets(fragment_counts)
                fragment_counts, buffered_bytes = Counter(), 0
    if fragment_counts:
        yield _pack_buckets(fragment_counts)


def _pack_buckets(fragment_counts):
    """Return one row per bucket, with its fragments concatenated and compressed."""
    by_bucket = defaultdict(list)
    for (bucket, tag, content), count in fragment_counts.items():
        by_bucket[bucket].append((tag, count, content))
    compress = zstandard.ZstdCompressor(level=1).compress
    tags, count, contents = zip(*(zip(*entries) for entries in by_bucket.values()))
    int_list_type = pa.list_(pa.int32())
    return pa.record_batch(
        {
            "bucket": pa.array(list(by_bucket), pa.int32()),
            "tags": pa.array(tags, int_list_type),
            "copies": pa.array(count, int_list_type),
            "sizes": pa.array(
                [list(map(len, content)) for content in contents], int_list_type
            ),
            "packed": [compress(b"".join(content)) for content in contents],
        }
    )


def _iter_candidate_batches(packed_batches):
    """Yield a bucket's fragments whose minimiser occurs more than once, with their counts.

    Fragments that share a minimiser are never split across batches.
    """
    fragment_counts = defaultdict(int)
    minimiser_counts = defaultdict(int)
    for _, tags, counts, sizes, packed in rows_of(packed_batches):
        bounds = arrays.sizes_to_offsets(sizes)
        contents = slices(zstandard.decompress(packed), bounds[:-1], bounds[1:])
        for tag, copies, content in zip(tags, counts, contents):
            fragment_counts[tag >> 1, content] += copies
            minimiser_counts[tag >> 1] += copies + (tag & 1)

    candidate_keys = sorted(
        key for key in fragment_counts if minimiser_counts[key[0]] > 1
    )
    fragments, copies, buffered_bytes = [], [], 0
    for _, keys in groupby(candidate_keys, lambda key: key[0]):
        for key in keys:
            fragments.append(key[1])
            copies.append(fragment_counts[key])
            buffered_bytes += len(key[1])
        if buffered_bytes >= CHUNK_BYTES:
            yield fragments, copies
            fragments, copies, buffered_bytes = [], [], 0
    if fragments:
        yield fragments, copies
