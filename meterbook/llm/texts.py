"""Flat byte buffers for blocks of texts, with words represented as arrays of byte offsets."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from meterbook.llm.arrays import combine_hashes, offsets_to_segment_ids

# Approximate amount of text a task processes at a time. Bounds memory usage and is CPU cache friendly.
BLOCK_BYTES = 2**20

_LEADING_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")


@dataclass(frozen=True)
class TextBuffer:
    """Concatenated UTF-8 texts, where text ``i`` is ``raw[offsets[i]:offsets[i + 1]]``."""

    raw: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | list) -> TextBuffer:
        """Build a buffer from an Arrow array or a list, treating nulls as empty texts."""
        column = pa.array(column, pa.large_binary()).fill_null(b"")
        if not len(column):
            return cls(b"", np.zeros(1, np.int64))
        _, offset_buffer, data = column.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        return cls(data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        offsets = self.offsets.tolist()
        return (self.raw[start:end] for start, end in zip(offsets, offsets[1:]))

    def lowered(self) -> TextBuffer:
        """Return a copy with ASCII letters lowercased."""
        return TextBuffer(self.raw.lower(), self.offsets)

    def mask(self, byte_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that match a :func:`byte_class` table."""
        return np.frombuffer(self.raw.translate(byte_table), bool)

    def count(self, byte_table: bytes) -> np.ndarray:
        """Count the bytes in each text that match a :func:`byte_class` table."""
        return np.diff(
            np.searchsorted(np.flatnonzero(self.mask(byte_table)), self.offsets)
        )

    def split(self, byte_table: bytes = NOT_SPACE) -> Words:
        """Split each text into maximal runs of bytes that match a :func:`byte_class` table."""
        in_word = self.mask(byte_table)
        is_start, is_end = in_word.copy(), in_word.copy()
        is_start[1:] &= ~in_word[:-1]
        is_end[:-1] &= ~in_word[1:]
        boundaries = self.offsets[(self.offsets > 0) & (self.offsets < len(in_word))]
        is_start[boundaries], is_end[boundaries - 1] = (
            in_word[boundaries],
            in_word[boundaries - 1],
        )
        return self.words_at(np.flatnonzero(is_start), np.flatnonzero(is_end) + 1)

    def words_at(self, starts: np.ndarray, ends: np.ndarray) -> Words:
        """Build :class:`Words` from sorted, non-overlapping byte ranges."""
        return Words(self.raw, starts, ends, np.searchsorted(starts, self.offsets))


@dataclass(frozen=True)
class Words:
    """Word byte ranges in ``raw``. Words ``offsets[i]:offsets[i + 1]`` belong to text ``i``."""

    raw: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return offsets_to_segment_ids(self.offsets)

    def encode(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning a collision-free code per word and the vocabulary."""
        bounds = np.zeros(2 * len(self.starts) + 1, np.int64)
        bounds[1::2], bounds[2::2] = self.starts, self.ends
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(self.raw)]
        gaps_and_words = pa.Array.from_buffers(
            pa.large_binary(), len(bounds) - 1, buffers
        )
        encoded = gaps_and_words.take(
            np.arange(1, len(gaps_and_words), 2)
        ).dictionary_encode()
        return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary

    def hashed(self) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`encode`, but return the vocabulary as 64-bit hashes that are stable across blocks."""
        codes, vocabulary = self.encode()
        words = vocabulary.to_numpy(zero_copy_only=False)
        return codes, np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )

    def fingerprints(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, stable across blocks. Faster than :meth:`hashed`.

        Words of up to 16 bytes are read as two integers: their first and last eight bytes.
        """
        lengths = (self.ends - self.starts).astype(np.uint64)
        windows = np.ndarray(len(self.raw), "<u8", self.raw + bytes(8), strides=(1,))
        prefixes = windows[self.starts] & _LEADING_BYTE_MASKS.take(
            np.minimum(lengths, 8).view(np.int64)
        )
        hashes = combine_hashes(combine_hashes(lengths, prefixes), lengths)
        over_8_bytes = np.flatnonzero(lengths > 8)
        hashes[over_8_bytes] = combine_hashes(
            combine_hashes(hashes[over_8_bytes], windows[self.ends[over_8_bytes] - 8]),
            lengths[over_8_bytes],
        )
        over_16_bytes = over_8_bytes[lengths[over_8_bytes] > 16]
        spans = map(
            slice,
            self.starts[over_16_bytes].tolist(),
            self.ends[over_16_bytes].tolist(),
        )
        hashes[over_16_bytes] = np.fromiter(
            (xxhash.xxh3_64_intdigest(self.raw[span]) for span in spans), np.uint64
        )
        return hashes


def blocks(
    column: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[slice, TextBuffer]]:
    """Split a column into blocks of whole texts, yielding each block's row slice and buffer.

    A block exceeds ``block_bytes`` only if it contains a single text.
    """
    sizes = pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64) + 1
    ends, start = np.cumsum(sizes), 0
    while start < len(column):
        stop = max(
            start + 1,
            int(
                np.searchsorted(ends, ends[start] - sizes[start] + block_bytes, "right")
            ),
        )
        yield slice(start, stop), TextBuffer.of(column[start:stop])
        start = stop
