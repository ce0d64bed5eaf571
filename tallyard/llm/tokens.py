"""Tokenize documents and split the token ids into pieces that each fit a training sequence."""

import json
import os
import re
from array import array
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyard.llm import arrays
from tallyard.llm.frames import (
    BATCH_BYTES,
    make_text_udf,
    broadcast_with_class,
    to_utf8_bytes,
)
from tallyard.llm.words import dictionary_encode_slices, slices

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_BYTES = 4

_CACHE_BYTES = 32 << 20
_ENCODE_BATCH_SIZE = 2000
_PIECES_SCHEMA = "pieces array<struct<start: bigint, ids: binary>>"
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


def token_pieces(
    documents: DataFrame,
    capacity: int = 2048,
    tokenizer_file: str | None = None,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each row, append ``end_id`` and return ``(id, piece, start, length, ids)`` per piece.

    Only documents longer than ``capacity`` tokens are split. The first piece holds the remainder
    and the others are full. ``ids`` holds little-endian unsigned 32-bit integers.
    ``tokenizer_file`` is a ``tokenizers`` JSON file that is only needed on the driver; it defaults
    to ``DEFAULT_TOKENIZER`` in the directory set by the ``TOKENIZER_DIR`` environment variable.

    Null or empty text produces one piece containing only ``end_id``. Rows with null or duplicate
    ids are tokenized normally, and other columns are ignored. Texts are never truncated, and empty
    input returns no rows.
    """
    tokenizer_path = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    encoder = broadcast_with_class(
        documents.sparkSession, CachingEncoder(tokenizer_path.read_text("utf-8"))
    )
    tokenize_udf = make_text_udf(
        partial(_tokenize_and_split, encoder, capacity, end_id),
        _PIECES_SCHEMA,
        2 * BATCH_BYTES,
    )
    pieces = F.posexplode(tokenize_udf(to_utf8_bytes(text_col))["pieces"]).alias(
        "piece", "cut"
    )
    length = (F.octet_length("cut.ids") / ID_BYTES).cast("bigint").alias("length")
    return documents.select(id_col, pieces).select(
        id_col, "piece", "cut.start", length, "cut.ids"
    )


class CachingEncoder:
    """A tokenizer wrapper that caches token ids per word.

    Byte-level BPE never merges across the start of whitespace, or between a letter and a following
    full stop or comma. Splitting texts at these points and encoding each distinct part once gives
    the same ids several times faster. Other tokenizer types receive unsplit texts.
    """

    def __init__(self, tokenizer_json: str):
        self.definition = tokenizer_json
        self.cuts_words = _splits_at_words(json.loads(tokenizer_json))
        self.tokenizer = None
        self.parts = self.ids = pa.array([], pa.large_binary())

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Return each text's token ids, without special tokens, packed as in ``token_pieces``."""
        data = b"".join(texts)
        bounds = arrays.sizes_to_offsets(list(map(len, texts)))
        is_split_point = np.zeros(len(data) + 1, bool)
        if self.cuts_words:
            is_split_point[_find_safe_split_points(np.frombuffer(data, np.uint8))] = (
                True
            )
        is_split_point[bounds] = True
        split_points = np.flatnonzero(is_split_point)
        parts = dictionary_encode_slices(data, split_points)
        encoded_parts = self._look_up(parts.dictionary)
        _, offsets, ids = encoded_parts.take(parts.indices).buffers()
        text_offsets = np.frombuffer(offsets, np.int64)[
            np.searchsorted(split_points, bounds)
        ]
        return list(slices(ids.to_pybytes(), text_offsets[:-1], text_offsets[1:]))

    def _look_up(self, parts):
        if self.parts.nbytes + self.ids.nbytes > _CACHE_BYTES:
            # Evict the newer half of the cache: the earliest entries tend to be the most frequent.
            self.parts, self.ids = (
                cached[: len(cached) // 2] for cached in (self.parts, self.ids)
            )
        cache_indices = (
            pc.index_in(parts, self.parts)
            .fill_null(-1)
            .to_numpy(zero_copy_only=False, writable=True)
        )
        misses = parts.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.parts) + np.arange(len(misses))
        batches = (
            misses[start : start + _ENCODE_BATCH_SIZE]
            for start in range(0, len(misses), _ENCODE_BATCH_SIZE)
        )
        self.ids = pa.concat_arrays([self.ids, *map(self._tokenise, batches)])
        self.parts = pa.concat_arrays([self.parts, misses])
        return self.ids.take(cache_indices)

    def _tokenise(self, parts):
        if self.tokenizer is None:
            # Disable tokenizer parallelism by default, as Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self.tokenizer = Tokenizer.from_str(self.definition)
            self.tokenizer.no_truncation()
            self.tokenizer.no_padding()
        texts = [
            part.decode(errors="replace")
            for part in parts.to_numpy(zero_copy_only=False)
        ]
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array(
            [array("I", encoding.ids).tobytes() for encoding in encodings],
            pa.large_binary(),
        )


def _splits_at_words(config):
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"] or token["rstrip"] or re.search(r"[\s.,]", token["content"])
            for token in config["added_tokens"]
        )
    )


def _find_safe_split_points(byte_values):
    space_positions = (
        np.flatnonzero((byte_values[2:] == ord(" ")) | (byte_values[2:] == ord("\n")))
        + 2
    )
    prev_bytes = byte_values[space_positions - 1]
    is_safe = prev_bytes > ord(" ")
    non_ascii = np.flatnonzero(prev_bytes > 127)
    is_safe[non_ascii] = ~np.isin(
        byte_values[space_positions[non_ascii] - 2], _UNICODE_SPACE_BYTES
    )
    punct_positions = (
        np.flatnonzero((byte_values[1:] == ord(".")) | (byte_values[1:] == ord(",")))
        + 1
    )
    after_letter = (byte_values[punct_positions - 1] >= ord("a")) & (
        byte_values[punct_positions - 1] <= ord("z")
    )
    return np.concatenate([space_positions[is_safe], punct_positions[after_letter]])


def _tokenize_and_split(encoder, capacity, end_id, texts):
    eos_bytes = end_id.to_bytes(ID_BYTES, "little")
    return {
        "pieces": [
            list(_pieces(ids + eos_bytes, capacity))
            for ids in encoder.value.encode(texts)
        ]
    }


def _pieces(ids, capacity):
    n_tokens = len(ids) // ID_BYTES
    for stop in range((n_tokens - 1) % capacity + 1, n_tokens + 1, capacity):
        start = max(stop - capacity, 0)
        yield start, ids[start * ID_BYTES : stop * ID_BYTES]
