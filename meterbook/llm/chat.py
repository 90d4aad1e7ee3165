"""Format conversations for supervised training, with loss masks aligned by token offsets.

Each conversation is rendered as one string and encoded once, so its token ids exactly match the model
input. The byte span of each reply is then intersected with the token spans by binary search.
"""

from __future__ import annotations

import hashlib
import itertools
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterbook.llm.arrays import expand_ranges, runs
from meterbook.llm.tasks import Columns, map_batches, single_row_batch, iter_rows
from meterbook.llm.texts import BLOCK_BYTES, TextBuffer
from meterbook.llm.tokenizing import CachingEncoder, read_tokenizer
from meterbook.operators.joins import join_summary

_SECTION_COLUMNS = ["conv_id", "part", "section", "whole"]
_SECTION_SCHEMA = "conv_id long, part long, section int, whole boolean"
_FORMATTED_SCHEMA = f"{_SECTION_SCHEMA}, n_turns long, formatted string, input_ids array<int>, loss_mask array<boolean>"
_DECODED_SCHEMA = f"{_SECTION_SCHEMA}, roles array<string>, texts array<string>, loss_text string, formatted_chars long"
_DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_DIGEST_BATCH_SIZE = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as ``turn_start``, role, ``text_start``, text, ``turn_end``; each marker is one token.

    A control string (a marker or ``reserved`` string) in a role or text is escaped by inserting a
    backslash after its first character, in addition to any already there. This prevents marker
    injection, leaves other backslashes unchanged, and is reversible.
    """

    turn_start: str = "<s>"
    text_start: str = "[TEXT]"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_turn_end: bool = False

    def __post_init__(self) -> None:
        controls = (*self.markers, *self.reserved)
        first_chars = {control[:1] for control in controls}
        suffixes = [control[1:] for control in controls]
        if (
            not all(suffixes)
            or "\\" in "".join(controls)
            or first_chars & set("".join(suffixes))
        ):
            raise ValueError(
                "Control strings need two characters, no backslash, and a first that none repeats later."
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        """The special tokens that delimit turns and separate roles from text."""
        return self.turn_start, self.text_start, self.turn_end

    def _control_starts(self, escape_pattern: str) -> re.Pattern:
        """Build a regex matching the first character of a possibly escaped control string, then ``escape_pattern``."""
        parts = (
            (re.escape(control[0]), re.escape(control[1:]))
            for control in (*self.markers, *self.reserved)
        )
        return re.compile(
            "|".join(rf"{first}{escape_pattern}(?=\\*{rest})" for first, rest in parts)
        )

    @cached_property
    def _to_escape(self) -> re.Pattern:
        return self._control_starts("")

    @cached_property
    def _to_unescape(self) -> re.Pattern:
        return self._control_starts(r"\\")

    def escape(self, text: str) -> str:
        """Escape all control strings in ``text``."""
        return self._to_escape.sub(lambda match: match[0] + "\\", text)

    def unescape(self, text: str) -> str:
        """Reverse :meth:`escape` to recover the original text."""
        return self._to_unescape.sub(lambda match: match[0][0], text)

    def render(self, turns: Iterable[tuple[str, str]]) -> tuple[str, np.ndarray]:
        """Return the conversation as one string, along with the sorted UTF-8 byte spans to train on."""
        parts, spans, position = [], [], 0
        for role, text in turns:
            header = self.turn_start + self.escape(role) + self.text_start
            body = self.escape(text)
            start = position + len(header.encode())
            end = start + len(body.encode())
            position = end + len(self.turn_end.encode())
            if role in self.trained_roles:
                spans.append((start, position if self.train_on_turn_end else end))
            parts += [header, body, self.turn_end]
        return "".join(parts), np.array(spans, np.int64).reshape(-1, 2)

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a string produced by :meth:`render` back into ``(role, text)`` turns."""
        turns = (
            turn.removeprefix(self.turn_start).split(self.text_start)
            for turn in formatted.split(self.turn_end)[:-1]
        )
        return [(self.unescape(role), self.unescape(text)) for role, text in turns]


def _load_tokenizer(
    tokenizer_json: str, template: ChatTemplate
) -> tuple[Tokenizer, ChatTemplate]:
    """Return the tokenizer with the markers added, and a template that reserves its existing added tokens."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    added_tokens = tuple(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    tokenizer.add_special_tokens(list(template.markers))
    return tokenizer, replace(template, reserved=template.reserved + added_tokens)


def loss_mask(token_spans: np.ndarray, trained_spans: np.ndarray) -> np.ndarray:
    """Return a mask of the tokens that overlap a trained span. Both inputs are sorted (start, end) rows."""
    trained_spans = trained_spans[trained_spans[:, 1] > trained_spans[:, 0]]
    start_indices = np.searchsorted(token_spans[:, 1], trained_spans[:, 0], "right")
    end_indices = np.searchsorted(token_spans[:, 0], trained_spans[:, 1], "left")
    mask = np.zeros(len(token_spans), bool)
    mask[expand_ranges(start_indices, end_indices - start_indices)] = True
    return mask


def _split_into_sections(
    turns: Iterable[dict], max_chars: int
) -> Iterator[tuple[Sequence[tuple[str, str]], bool]]:
    """Yield ``(section, is_last)`` with up to ``max_chars`` per section; a longer turn gets its own section."""
    section, size = [], 0
    for turn in turns:
        length = len(turn["role"]) + len(turn["text"]) + 1
        if section and size + length > max_chars:
            yield section, False
            section, size = [], 0
        section.append((turn["role"], turn["text"]))
        size += length
    yield section, True


class _RenderedSection(NamedTuple):
    """A rendered conversation, or a section of a very long one, before encoding."""

    conv_id: int | None
    part: int | None
    section: int
    whole: bool
    n_turns: int
    formatted: str
    trained_spans: np.ndarray


def _render_blocks(
    turns: Iterable[dict], template: ChatTemplate, section_chars: int
) -> Iterator[list[_RenderedSection]]:
    """Render sorted turns into conversation sections, yielding blocks of roughly ``BLOCK_BYTES``."""
    block, size = [], 0
    for (conv_id, part, is_split), rows in itertools.groupby(
        turns, itemgetter("conv_id", "part", "split")
    ):
        for section_index, (section, is_last) in enumerate(
            _split_into_sections(rows, section_chars)
        ):
            is_whole = section_index == 0 and is_last and not is_split
            block.append(
                _RenderedSection(
                    conv_id,
                    part,
                    section_index,
                    is_whole,
                    len(section),
                    *template.render(section),
                )
            )
            size += len(block[-1].formatted)
            if size >= BLOCK_BYTES:
                yield block
                block, size = [], 0
    if block:
        yield block


def _encode_block(block: list[_RenderedSection], encoder: CachingEncoder) -> Columns:
    """Encode each section once and compute the loss masks for the whole block in one search."""
    columns = dict(zip(_RenderedSection._fields, zip(*block)))
    texts = TextBuffer.of(list(columns["formatted"]))
    ids, row_offsets, token_spans = encoder.encode_with_offsets(texts)
    trained_spans = np.concatenate(
        [
            spans + start
            for spans, start in zip(columns.pop("trained_spans"), texts.offsets)
        ]
    )
    return columns | {
        "input_ids": pa.ListArray.from_arrays(row_offsets, ids.astype(np.int32)),
        "loss_mask": pa.ListArray.from_arrays(
            row_offsets, loss_mask(token_spans, trained_spans)
        ),
    }


def _with_split_flag(turns_df: DataFrame) -> DataFrame:
    """Add a ``split`` column that is true for turns of multi-part conversations and null otherwise."""
    # Wrap the join key in a struct to make the join null-safe.
    keyed_df = turns_df.withColumn("key", F.struct("conv_id"))
    split_flags_df = (
        keyed_df.select("key", "part")
        .distinct()
        .groupBy("key")
        .agg((F.count("*") > 1).alias("split"))
    )
    return join_summary(keyed_df, split_flags_df.filter("split"), "key", "left").drop(
        "key"
    )


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    tokenizer_path: str | None = None,
    turns_per_part: int = 4096,
    section_chars: int = 2**19,
) -> DataFrame:
    """Format turns (``conv_id``, ``turn``, ``role``, ``text``) as one row per conversation, shuffling the text once.

    Returns ``conv_id``, ``n_turns``, the ``formatted`` string, its ``input_ids`` and their ``loss_mask``.
    Conversations far longer than any context window are split into multiple rows, to be read in
    ``part``, ``section`` order. Turns are partitioned into ranges of ``turns_per_part`` turn numbers,
    then split at turn boundaries by ``section_chars``. Concatenating these rows gives the encoding of
    the full conversation. ``whole`` is true only for rows that contain an entire conversation.

    Null roles and texts are treated as empty strings. Null turn numbers sort last, ties are broken by role
    and text, and duplicates are preserved. Null ids form one conversation. Other columns are ignored.
    """
    tokenizer_json = read_tokenizer(tokenizer_path)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        tokenizer, full_template = _load_tokenizer(tokenizer_json, template)
        encoder = None
        for block in _render_blocks(iter_rows(batches), full_template, section_chars):
            encoder = encoder or CachingEncoder(tokenizer.to_str())
            yield _encode_block(block, encoder)

    cleaned_columns = [
        F.coalesce(F.make_valid_utf8(name), F.lit("")).alias(name)
        for name in ("role", "text")
    ]
    cleaned_df = turns_df.select(
        "conv_id",
        "turn",
        *cleaned_columns,
        F.floor(F.col("turn") / turns_per_part).alias("part"),
    )
    partitioned_df = _with_split_flag(cleaned_df).repartition("conv_id", "part")
    return map_batches(
        partitioned_df.sortWithinPartitions("conv_id", "part", "turn", "role", "text"),
        encode_partition,
        _FORMATTED_SCHEMA,
    )


def decode_conversations(
    formatted_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Decode each row's token ids into ``roles`` and ``texts``, and those selected by the loss mask into ``loss_text``."""
    tokenizer_json = read_tokenizer(tokenizer_path)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        tokenizer, full_template = _load_tokenizer(tokenizer_json, template)
        for batch in batches:
            keys = batch.select(_SECTION_COLUMNS).to_pylist()
            for key, ids, mask in zip(keys, batch["input_ids"], batch["loss_mask"]):
                ids, mask = ids.values.to_numpy(), mask.values.to_numpy(
                    zero_copy_only=False
                )
                decoded_runs = [
                    (
                        is_trained,
                        tokenizer.decode(ids[run].tolist(), skip_special_tokens=False),
                    )
                    for is_trained, run in runs(mask)
                ]
                full_text = "".join(text for _, text in decoded_runs)
                roles, texts = zip(*full_template.parse(full_text))
                loss_text = "".join(
                    full_template.unescape(text)
                    for is_trained, text in decoded_runs
                    if is_trained
                )
                yield single_row_batch(
                    **key,
                    roles=roles,
                    texts=texts,
                    loss_text=loss_text,
                    formatted_chars=len(full_text),
                )

    return map_batches(
        formatted_df.select(*_SECTION_COLUMNS, "input_ids", "loss_mask"),
        decode_partition,
        _DECODED_SCHEMA,
    )


def _compute_digests(rows: Iterator[dict]) -> dict:
    """Compute a conversation's counts and digests from its sorted rows. A ``whole`` row is already hashed."""
    turns_hasher = hashlib.sha256()
    loss_hasher = hashlib.sha256()
    totals = Counter()
    for row in rows:
        totals.update(
            {name: row[name] for name in ("n_turns", "loss_chars", "formatted_chars")}
        )
        turns_hasher.update(row["turns"].encode())
        loss_hasher.update(row["loss"].encode())
    digests = (
        (row["turns"], row["loss"])
        if row["whole"]
        else (turns_hasher.hexdigest(), loss_hasher.hexdigest())
    )
    return {
        "conv_id": row["conv_id"],
        "turns_sha256": digests[0],
        "loss_sha256": digests[1],
        **totals,
    }


def digest_conversations(decoded_df: DataFrame) -> DataFrame:
    """Compute per-conversation counts and SHA-256 digests to check :func:`decode_conversations` against the source.

    ``turns_sha256`` covers role, newline, text, newline for each turn, and ``loss_sha256`` covers the text
    selected by the loss mask. Single-row conversations are hashed map-side to avoid shuffling their text.
    Hashing is order-dependent, so each multi-row conversation is streamed through a single task.
    """

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        digests = (
            _compute_digests(rows)
            for _, rows in itertools.groupby(iter_rows(batches), itemgetter("conv_id"))
        )
        for batch in itertools.batched(digests, _DIGEST_BATCH_SIZE):
            yield {name: [row[name] for row in batch] for name in batch[0]}

    def digest_if_whole(text: Column) -> Column:
        return F.when(F.col("whole"), F.sha2(text, 256)).otherwise(text)

    serialized_turns = F.zip_with(
        "roles",
        "texts",
        lambda role, text: F.concat(role, F.lit("\n"), text, F.lit("\n")),
    )
    sections_df = decoded_df.select(
        *_SECTION_COLUMNS,
        F.size("roles").alias("n_turns"),
        F.length("loss_text").alias("loss_chars"),
        "formatted_chars",
        digest_if_whole(F.array_join(serialized_turns, "")).alias("turns"),
        digest_if_whole(F.col("loss_text")).alias("loss"),
    )
    sorted_df = sections_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_last("part"), "section"
    )
    return map_batches(sorted_df, digest_partition, _DIGEST_SCHEMA)
