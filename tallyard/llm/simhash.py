"""Near-duplicate document detection using SimHash fingerprints of word shingles.

Fingerprints are deduplicated before the similarity search, so a group of exact duplicates costs no
more than one document. ``pigeonring`` links the distinct fingerprints.
"""

from functools import partial
from itertools import pairwise, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.llm import arrays
from tallyard.llm.frames import KEY_COLUMNS, document_key, make_text_udf, to_utf8_bytes
from tallyard.llm.pigeonring import FINGERPRINT_BITS, link_fingerprints
from tallyard.llm.words import LOWER_CASE, TokenizedTexts
from tallyard.operators.components import connected_components
from tallyard.operators.skew import Lookup
from tallyard.workspace import stage_to_parquet

SHINGLE_SEED = 42


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` (64 bits stored as a bigint) and ``component_id``.

    Words are split on ASCII whitespace, with A-Z lowercased. A fingerprint bit is set if it is set
    in the XXH64 hash of more than half the shingles, so a tie gives 0. A text with fewer than
    ``shingle_words`` words forms one shingle. Null and blank texts have fingerprint zero and are
    clustered like any other.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the
    lowest id in the connected component. It is null only if every id in the component is null.
    Duplicate rows each get a result, and other columns are ignored. Texts are never truncated, and
    empty input returns no rows.
    """
    clustered_df = _cluster_documents(
        documents, shingle_words, max_distance, id_col, text_col
    )
    return clustered_df.select(
        F.col("member.id").alias(id_col),
        "fingerprint",
        F.col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per ``near_duplicates`` cluster, preserving all columns.

    The row with the lowest id is kept, nulls last. Ties are broken by row content, so the result
    does not depend on row order. Identical rows are also deduplicated.
    """
    clustered_df = _cluster_documents(
        documents, shingle_words, max_distance, id_col, text_col
    )
    is_leader = F.bool_or(F.col("member") == F.col("leader")).alias("leads")
    by_key = clustered_df.groupBy(*(f"member.{name}" for name in KEY_COLUMNS))
    key_counts_df = by_key.agg(is_leader, F.count("*").alias("n"))
    # Only non-leaders and duplicate keys need to be joined back to the documents.
    duplicate_lookup = Lookup(
        key_counts_df.filter(~F.col("leads") | (F.col("n") > 1)).drop("n"), KEY_COLUMNS
    )
    keyed_df = documents.select(
        F.struct("*").alias("row"), *document_key(id_col, text_col)
    )
    keyed_df = duplicate_lookup.attach(keyed_df, "left")
    result_df = keyed_df.filter(F.isnull("leads")).select("row")
    if not duplicate_lookup.table.filter("leads").isEmpty():
        tiebreaker = F.to_json(
            F.col("row").withField(text_col, F.col("row")[text_col].isNull())
        )
        deduplicated_df = (
            keyed_df.filter("leads")
            .groupBy(*KEY_COLUMNS)
            .agg(F.min_by("row", tiebreaker).alias("row"))
        )
        result_df = result_df.union(deduplicated_df.select("row"))
    return result_df.select("row.*")


def _cluster_documents(documents, shingle_words, max_distance, id_col, text_col):
    """Return ``(fingerprint, member, leader)`` per row; a leader is its cluster's lowest member."""
    simhash_udf = make_text_udf(
        partial(_compute_fingerprints, width=shingle_words), "fingerprint bigint"
    )
    member = F.struct(
        F.isnull(id_col).alias("unnamed"),
        F.col(id_col).alias("id"),
        *document_key(id_col, text_col),
    )
    fingerprint = simhash_udf(to_utf8_bytes(text_col))["fingerprint"]
    fingerprints_df = stage_to_parquet(
        documents.select(fingerprint.alias("fingerprint"), member.alias("member"))
    )
    distinct_df = stage_to_parquet(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min("member").alias("least"), F.count("*").alias("n")
        )
    )

    components_df = connected_components(link_fingerprints(distinct_df, max_distance))
    duplicates_df = stage_to_parquet(
        distinct_df.join(components_df, F.col("fingerprint") == F.col("node"), "left")
        .filter(F.col("component").isNotNull() | (F.col("n") > 1))
        .select(
            "fingerprint",
            "least",
            F.coalesce("component", "fingerprint").alias("component"),
        )
    )
    leaders_df = duplicates_df.groupBy("component").agg(F.min("least").alias("leader"))
    fingerprint_leaders_df = (
        Lookup(leaders_df, ["component"])
        .attach(duplicates_df)
        .select("fingerprint", "leader")
    )
    clustered_df = Lookup(fingerprint_leaders_df, ["fingerprint"]).attach(
        fingerprints_df, "left"
    )
    return clustered_df.withColumn("leader", F.coalesce("leader", "member"))


def _compute_fingerprints(texts, width):
    words = TokenizedTexts(texts, LOWER_CASE)
    n_words = words.counts()
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    starts = arrays.concat_ranges(words.bounds[:-1], n_shingles)
    shingles = words.phrases(
        starts, starts + np.repeat(np.minimum(n_words, width), n_shingles)
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64
    )
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, FINGERPRINT_BITS)
    bit_counts = [
        bits[start:end].sum(axis=0, dtype=np.uint32)
        for start, end in pairwise(arrays.sizes_to_offsets(n_shingles))
    ]
    majority = 2 * np.reshape(bit_counts, (-1, FINGERPRINT_BITS)) > n_shingles[:, None]
    return {"fingerprint": np.packbits(majority).view(np.int64)}
