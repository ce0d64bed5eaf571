"""Tokenize batches of UTF-8 texts without allocating a Python object per word."""

import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash

from tallyard.llm.arrays import sizes_to_offsets, mix_hash64, segment_ids

_SPACE = ord(" ")
_WHITE_SPACE = string.whitespace.encode()
_NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Translation tables that map delimiter bytes to spaces. ``lower`` only affects A-Z.
CASE_SENSITIVE = bytes.maketrans(_WHITE_SPACE, b" " * len(_WHITE_SPACE))
LOWER_CASE = CASE_SENSITIVE.lower()
ALPHANUMERIC = bytes.maketrans(_NOT_ALPHANUMERIC, b" " * len(_NOT_ALPHANUMERIC)).lower()


class TokenizedTexts:
    """A batch of tokenized texts stored in one buffer, with a single space after each word.

    Word ``i`` starts at byte ``offsets[i]`` of ``data``. Text ``t`` starts at word ``bounds[t]``.
    """

    def __init__(
        self, texts: Sequence[bytes], translation_table: bytes = CASE_SENSITIVE
    ):
        raw = np.frombuffer(
            b" ".join([*texts, b""]).translate(translation_table), np.uint8
        )
        is_word_byte = raw != _SPACE
        is_terminator = np.roll(is_word_byte, 1) & ~is_word_byte
        packed = raw[is_word_byte | is_terminator]
        self.data = packed.tobytes()
        self.offsets = np.concatenate([[0], np.flatnonzero(packed == _SPACE) + 1])
        text_starts = sizes_to_offsets([len(text) + 1 for text in texts])
        self.bounds = np.searchsorted(np.flatnonzero(is_terminator), text_starts)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Yield the words in each half-open range, joined by single spaces."""
        byte_starts = self.offsets[starts]
        return slices(
            self.data, byte_starts, np.maximum(self.offsets[ends] - 1, byte_starts)
        )

    def code_points(self) -> np.ndarray:
        """Return the length of each word in code points."""
        continuation_offsets = np.flatnonzero(
            np.frombuffer(self.data, np.uint8) & 0xC0 == 0x80
        )
        word_indices = np.searchsorted(self.offsets, continuation_offsets, "right") - 1
        return (
            np.diff(self.offsets) - 1 - np.bincount(word_indices, minlength=len(self))
        )

    def ids(self) -> np.ndarray:
        """Return each word's dictionary ID. IDs are only comparable within this batch."""
        return dictionary_encode_slices(self.data, self.offsets).indices.to_numpy()

    def hashes_by_text(self) -> np.ndarray:
        """Return a 64-bit hash per word, shared only by identical words in the same text."""
        return mix_hash64(segment_ids(self.bounds) << 32 | self.ids())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word that is stable across batches."""
        encoded = dictionary_encode_slices(self.data, self.offsets)
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        return hashes[encoded.indices.to_numpy()]


def slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
    """Yield ``data[start:end]`` for each pair of offsets."""
    return (data[start:end] for start, end in zip(starts.tolist(), ends.tolist()))


def dictionary_encode_slices(data: bytes, offsets: np.ndarray) -> pa.DictionaryArray:
    """Dictionary-encode the slices of ``data`` between consecutive ``offsets``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ).dictionary_encode()
