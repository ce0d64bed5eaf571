"""Detect documents that overlap with a benchmark so they can be excluded from training data.

Every task receives the benchmark's windows as a ``WindowMatcher``, so the corpus is not shuffled.
The benchmark's size is computed first. If it is too large for one matcher, it is searched one shard
at a time. Matchers are built in parallel and written to shared storage for the search tasks.
"""

import pickle
from collections import defaultdict
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.llm import arrays
from tallyard.llm.frames import (
    KEY_COLUMNS,
    nest_columns,
    document_key,
    expand_struct,
    make_text_udf,
    broadcast_with_class,
    unnest_columns,
    to_utf8_bytes,
)
from tallyard.llm.words import ALPHANUMERIC, TokenizedTexts
from tallyard.llm.wu_manber import WindowMatcher
from tallyard.workspace import new_scratch_path, stage_to_parquet

# A matcher is about ten times the size of the items it indexes.
SHARD_BYTES = 8 << 20

_RESULT_SCHEMA = """
    n_words bigint, n_hit bigint, hits array<struct<start: int, end: int>>, item_ids array<string>,
    contaminated boolean"""


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    share_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Flag the words in each document that match a window of an ``(item_id, text)`` benchmark.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window
    is ``window_words`` consecutive words of an item, or the whole item if it is shorter. Adds
    ``n_words``, ``n_hit``, ``hits`` (half-open word ranges), ``item_ids`` (distinct matched ids,
    sorted as strings) and ``contaminated``.

    Null texts have no words and never match. An item with a null id can match, but is omitted from
    ``item_ids``. Duplicate items count once, and duplicate documents each get a result. Existing
    columns with the same names as the result columns are replaced. The shard size, ``share_bytes``,
    does not affect the result. Texts are never truncated, and empty input returns no rows.
    """
    return unnest_columns(
        *_build_contamination_search(
            documents, benchmark, window_words, id_col, text_col, share_bytes
        )
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows not flagged by ``find_contamination``, with their original columns."""
    nested_df, result_col = _build_contamination_search(
        documents, benchmark, window_words, id_col, text_col, SHARD_BYTES
    )
    return nested_df.filter(~result_col["contaminated"]).select("row.*")


def _build_contamination_search(
    documents, benchmark, window_words, id_col, text_col, share_bytes
):
    """Return the nested documents and a column that searches the last shard and merges all hits."""
    nested_df = nest_columns(documents, text_col, *document_key(id_col, text_col))
    items_df = benchmark.select(
        F.col("item_id").cast("string"), to_utf8_bytes("text").alias("text")
    ).distinct()
    item_bytes = F.octet_length("text") + F.coalesce(
        F.octet_length("item_id"), F.lit(0)
    )
    num_shards = (items_df.agg(F.sum(item_bytes)).first()[0] or 0) // share_bytes + 1
    *earlier_indexes, last_index = _build_shard_indexes(
        items_df, num_shards, window_words
    )

    def search(index, earlier):
        return make_text_udf(partial(_search_shard, index), _RESULT_SCHEMA)(
            "text", earlier
        )

    earlier = F.array().cast("array<int>")
    match_dfs = [
        stage_to_parquet(
            nested_df.select(
                *KEY_COLUMNS, expand_struct(search(index, earlier))
            ).filter("contaminated")
        )
        for index in earlier_indexes
    ]
    if match_dfs:
        matches_agg = F.collect_set(F.struct("hits", "item_ids")).alias("earlier")
        doc_matches_df = (
            reduce(DataFrame.union, match_dfs).groupBy(*KEY_COLUMNS).agg(matches_agg)
        )
        nested_df, earlier = nested_df.join(
            doc_matches_df, list(KEY_COLUMNS), "left"
        ), F.col("earlier")
    return nested_df, search(last_index, earlier)


def _build_shard_indexes(items_df, num_shards, window_words):
    """Return one handle per non-empty shard, whose ``value`` is ``(matcher, item_ids)``."""

    def build_index(shard: pa.Table) -> pa.Table:
        matcher = WindowMatcher(shard["text"].to_pylist(), window_words)
        index = cloudpickle.dumps((matcher, shard["item_id"].to_pylist()))
        return pa.table({"share": shard["share"][:1], "index": [index]})

    spark = items_df.sparkSession
    schema = "share bigint, index binary"
    index_dir = new_scratch_path(spark, "matchers")
    sharded_df = items_df.withColumn(
        "share", F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards))
    )
    indexes_df = (
        sharded_df.repartition(num_shards, "share")
        .groupBy("share")
        .applyInArrow(build_index, schema)
    )
    indexes_df.write.partitionBy("share").parquet(index_dir)
    files = sorted(spark.read.schema(schema).parquet(index_dir).inputFiles())
    if not files:
        return [broadcast_with_class(spark, (WindowMatcher([], window_words), []))]
    return [
        (
            _FileBackedIndex(file)
            if _arrow_reads(file)
            else _broadcast_index_file(spark, file)
        )
        for file in files
    ]


class _FileBackedIndex:
    """A shard index that is lazily loaded from its Parquet file, once per task."""

    def __init__(self, file):
        self.file = file

    @cached_property
    def value(self):
        with pq.ParquetFile(self.file) as parquet_file:
            return pickle.loads(
                parquet_file.read(use_threads=False)["index"][0].as_buffer()
            )


def _arrow_reads(file):
    try:
        pq.ParquetFile(file).close()
    except (OSError, pa.ArrowException):
        return False
    return True


def _broadcast_index_file(spark, file):
    """Load and broadcast a prebuilt index from a filesystem that only Spark can read."""
    return broadcast_with_class(
        spark, pickle.loads(spark.read.parquet(file).first()["index"])
    )


def _search_shard(index, texts, earlier):
    matcher, item_ids = index.value
    words = TokenizedTexts(texts, ALPHANUMERIC)
    spans_by_doc = defaultdict(set)
    items_by_doc = defaultdict(set)
    for doc_idx, length, starts, item_indices in matcher.search(words):
        spans_by_doc[doc_idx].update(
            (start, start + length) for start in starts.tolist()
        )
        items_by_doc[doc_idx].update(
            item_ids[item_idx] for item_idx in item_indices.tolist()
        )
    for doc_idx, results in enumerate(earlier):
        for result in results or ():
            spans_by_doc[doc_idx].update(
                (hit["start"], hit["end"]) for hit in result["hits"]
            )
            items_by_doc[doc_idx].update(result["item_ids"])

    hits = [[] for _ in texts]
    n_hit = np.zeros(len(texts), np.int64)
    for doc_idx, spans in spans_by_doc.items():
        starts, ends = arrays.merge_spans(*zip(*spans))
        hits[doc_idx] = list(zip(starts.tolist(), ends.tolist()))
        n_hit[doc_idx] = (ends - starts).sum()
    return {
        "n_words": words.counts(),
        "n_hit": n_hit,
        "hits": hits,
        "item_ids": [
            sorted(items_by_doc[doc_idx] - {None}) for doc_idx in range(len(texts))
        ],
        "contaminated": n_hit > 0,
    }
