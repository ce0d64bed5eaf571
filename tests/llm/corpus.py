"""Small test corpora. All text here is synthetic."""

import random
import re

import pyarrow.parquet as pq

from tallyard.sources.files import literal_table

_SYLLABLES = ("ka", "lo", "mi", "ner", "pu", "rés", "sa", "ti", "vo", "ßu", "ña", "do")

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r "),
    (9004, "one"),
    (9005, "Two joined words\x00 \U0001f600"),
    (9005, "another text under the same id"),
    (9006, "a repeated row"),
    (9006, "a repeated row"),
    (None, "a row without an id"),
    (None, None),
]

CONFLICTING_COLUMN_NAMES = (
    """row id key id_hash text_hash edges start end length offset salt number n_words
    Kept spans fingerprint member leader earlier host wrapper categories ids piece contaminated
    redacted_text quality_score removed a.b""".split()
)


def generate_text(seed, n_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(text, seed, n_edits=1):
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = generate_text(rng.random(), 1)
    return " ".join(words)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def make_documents_df(spark, rows, n_partitions=3):
    return literal_table(spark, rows, "doc_id bigint, text string").repartition(
        n_partitions
    )


def sample_rows(data_dir, table="documents", columns=("doc_id", "text")):
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]
