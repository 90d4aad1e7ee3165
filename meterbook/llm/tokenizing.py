"""Byte-level BPE tokenization that runs the tokenizer once per distinct word instead of once per occurrence."""

from __future__ import annotations

import itertools
import json
import os
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from meterbook.llm.arrays import expand_ranges, lengths_to_offsets
from meterbook.llm.texts import TextBuffer, byte_class

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_ASCII_SPACE = byte_class(rb"[\x20\x09-\x0D]")
_ASCII_LETTER = byte_class(rb"[A-Za-z]")
_CLOSING_MARK = byte_class(rb'[.,;:!?)"]')

# Covers the lead byte of every UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = rb"\x00-\x20\xC2\xE1-\xE3"

_WORDS_PER_CALL = 256

# Each cached word takes over 100 bytes on top of its token ids, so these limits cap the cache at a few tens of MB.
_MAX_CACHED_WORDS = 140_000
_MAX_CACHED_IDS = 1_000_000


def read_tokenizer(path: str | None = None) -> str:
    """Read and validate a byte-level BPE tokenizer's JSON. Defaults to ``$TOKENIZER_DIR/byte_bpe_50k.json``.

    The JSON is read once and shipped with the tasks, so executors do not need the file.
    """
    tokenizer_json = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_supported = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    if not is_supported or any(
        config.get(name) for name in ("normalizer", "truncation", "padding")
    ):
        raise ValueError(
            "A byte-level BPE tokenizer that leaves its input as it is is needed."
        )
    return tokenizer_json


class CachingEncoder:
    """Encoder that caches token ids for up to ``max_words`` words. Output matches tokenizing whole texts.

    The tokenizer never merges across the boundary before a single whitespace character followed by
    non-whitespace, or between a letter and punctuation. Texts can therefore be split at these
    boundaries and the words encoded independently.
    """

    def __init__(self, tokenizer_json: str, max_words: int = _MAX_CACHED_WORDS) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        added_tokens = {
            token_id: token.content.encode()
            for token_id, token in self._tokenizer.get_added_tokens_decoder().items()
        }
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._token_bytes[list(added_tokens)] = list(map(len, added_tokens.values()))
        added_lead_bytes = b"".join(
            b"\\x%02x" % content[0] for content in added_tokens.values()
        )
        self._starts_word = byte_class(
            b"[^" + _WHITESPACE_LEAD_BYTES + added_lead_bytes + b"]"
        )
        # Added tokens are matched whole, so never split on whitespace or punctuation that appears in one.
        added_token_bytes = b"".join(added_tokens.values())
        self._parts_words = bytes(
            is_space and value not in added_token_bytes
            for value, is_space in enumerate(_ASCII_SPACE)
        )
        self._ends_word = bytes(
            is_punct and value not in added_token_bytes
            for value, is_punct in enumerate(_CLOSING_MARK)
        )
        self._max_words = max_words
        self._places: dict[bytes, int] = {}
        self._ids = np.zeros(0, np.uint32)
        self._offsets = np.zeros(1, np.int64)

    def _trim(self) -> None:
        """Evict the newest entries until the cache fits its limits, since frequent words tend to be seen first."""
        capacity = min(
            self._max_words,
            int(np.searchsorted(self._offsets, _MAX_CACHED_IDS, "right")) - 1,
        )
        for _ in range(len(self._places) - capacity):
            self._places.popitem()
        self._ids, self._offsets = (
            self._ids[: self._offsets[capacity]],
            self._offsets[: capacity + 1],
        )

    def _learn(self, words: list[bytes]) -> None:
        """Encode and cache new words. Words that start at a safe boundary are batched for speed."""
        batchable, unbatchable = [], []
        for word in words:
            starts_at_boundary = (
                len(word) > 1
                and self._parts_words[word[0]]
                and self._starts_word[word[1]]
            )
            (batchable if starts_at_boundary else unbatchable).append(word)
        chunks = [
            b"".join(group) for group in itertools.batched(batchable, _WORDS_PER_CALL)
        ] + unbatchable
        encodings = (
            self._tokenizer.encode_batch_fast(
                [chunk.decode()], add_special_tokens=False
            )[0]
            for chunk in chunks
        )
        ids = np.fromiter(
            itertools.chain.from_iterable(encoding.ids for encoding in encodings),
            np.uint32,
        )
        words = batchable + unbatchable
        ends = (
            np.searchsorted(
                np.cumsum(self._token_bytes[ids]), np.cumsum(list(map(len, words)))
            )
            + 1
        )
        self._places.update(zip(words, itertools.count(len(self._places))))
        self._ids, self._offsets = np.append(self._ids, ids), np.append(
            self._offsets, ends + len(self._ids)
        )

    def encode(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        is_boundary = np.ones(len(texts.raw) + 1, bool)
        is_boundary[:-1] = (
            texts.mask(self._parts_words)
            & np.append(texts.mask(self._starts_word), False)[1:]
        )
        is_boundary[texts.offsets[texts.offsets > 0] - 1] = False
        is_boundary[1:-1] |= (
            texts.mask(_ASCII_LETTER)[:-1] & texts.mask(self._ends_word)[1:]
        )
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = texts.words_at(boundaries[:-1], boundaries[1:])
        codes, vocabulary = words.encode()
        distinct_words = vocabulary.to_numpy(zero_copy_only=False)
        self._trim()
        cache_indices = np.fromiter(
            map(self._places.get, distinct_words, itertools.repeat(-1)),
            np.int64,
            len(distinct_words),
        )
        cache_misses = distinct_words[cache_indices < 0].tolist()
        self._learn(cache_misses)
        cache_indices[cache_indices < 0] = list(map(self._places.get, cache_misses))
        starts = self._offsets[cache_indices]
        lengths = (self._offsets[cache_indices + 1] - starts)[codes]
        return (
            self._ids[expand_ranges(starts[codes], lengths)],
            lengths_to_offsets(lengths)[words.offsets],
        )

    def encode_with_offsets(
        self, texts: TextBuffer
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Like :meth:`encode`, but also return each token's start and end byte offsets in the buffer."""
        ids, text_offsets = self.encode(texts)
        byte_offsets = lengths_to_offsets(self._token_bytes[ids])
        return ids, text_offsets, np.stack([byte_offsets[:-1], byte_offsets[1:]]).T
