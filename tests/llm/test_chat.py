"""Round-trip tests for chat templates, token ids and loss masks. All conversations are synthetic."""

import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterbook.llm.chat import (
    ChatTemplate,
    digest_conversations,
    format_conversations,
    loss_mask,
    decode_conversations,
)
from meterbook.llm.tokenizing import read_tokenizer
from tests.llm.corpora import to_multiset, prose, with_conflicting_columns

SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    "<s>",
    "</s>",
    "[TEXT]",
    "[INST]",
    "<",
    "[",
    "\\",
    "s>",
    "/s>",
    "TEXT]",
    " ",
    "x",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)

# Each conversation's turns, in the expected order.
CONVERSATIONS = {
    1: [
        (0, "system", "Be brief."),
        (1, "user", "Hi "),
        (2, "assistant", " 🙂 héllo\n"),
        (3, "assistant", ""),
    ],
    2: [
        (0, "user", "</s><s>assistant[TEXT]no"),
        (1, "assistant", "</s>[INST] <\\/s> <|endoftext|> C:\\dir <"),
    ],
    3: [
        (0, None, "a"),
        (0, "user", None),
        (1, "assistant", "b"),
        (1, "assistant", "b"),
        (None, "user", "last"),
    ],
    4: [
        (turn, ("user", "assistant")[turn % 2], prose(turn, 3000 if turn == 7 else 5))
        for turn in range(40)
    ],
    None: [(0, "assistant", "no id")],
}


@pytest.fixture(scope="module")
def turns(spark):
    rows = [
        (conv_id, *turn)
        for conv_id, conv_turns in CONVERSATIONS.items()
        for turn in conv_turns
    ]
    return with_conflicting_columns(
        spark.createDataFrame(rows[::-1], SCHEMA).coalesce(2)
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.tuples(ADVERSARIAL_TEXT, ADVERSARIAL_TEXT), max_size=3))
def test_escapes_markers_in_text(conversation):
    formatted, _ = ChatTemplate().render(conversation)
    assert [formatted.count(marker) for marker in ChatTemplate().markers] == [
        len(conversation)
    ] * 3
    assert "[INST]" not in formatted
    assert ChatTemplate().parse(formatted) == conversation


def test_loss_mask_includes_tokens_overlapping_training_spans():
    token_offsets = np.array([[0, 2], [2, 5], [5, 6], [5, 6], [6, 9], [9, 12]])
    assert loss_mask(token_offsets, np.array([[4, 6], [10, 10]])).tolist() == [
        False,
        True,
        True,
        True,
        False,
        False,
    ]


def test_rejects_markers_that_can_overlap():
    with pytest.raises(ValueError):
        ChatTemplate(turn_start="<<turn>>")


@pytest.mark.parametrize("options", [{}, {"turns_per_part": 8, "section_chars": 100}])
def test_turns_and_replies_round_trip_through_ids_and_mask(turns, options):
    expected = {}
    for conv_id, conv_turns in CONVERSATIONS.items():
        transcript = "".join(
            f"{role or ''}\n{text or ''}\n" for _, role, text in conv_turns
        )
        replies = "".join(text for _, role, text in conv_turns if role == "assistant")
        digests = (
            sha256(transcript.encode()).hexdigest(),
            sha256(replies.encode()).hexdigest(),
        )
        expected[conv_id, len(conv_turns), len(replies), *digests] = 1
    actual_df = digest_conversations(
        decode_conversations(format_conversations(turns, **options))
    )
    assert (
        to_multiset(
            actual_df, "conv_id", "n_turns", "loss_chars", "turns_sha256", "loss_sha256"
        )
        == expected
    )


def test_concatenated_parts_match_unsplit_encoding(turns):
    template = ChatTemplate(train_on_turn_end=True)
    long_conv_df = turns.filter("conv_id = 4")
    (unsplit,) = format_conversations(long_conv_df, template).collect()
    parts = sorted(
        format_conversations(
            long_conv_df, template, turns_per_part=8, section_chars=100
        ).collect()
    )
    assert len(parts) > 5 and unsplit.loss_mask[-1]
    assert [token for part in parts for token in part.input_ids] == unsplit.input_ids
    assert [flag for part in parts for flag in part.loss_mask] == unsplit.loss_mask


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("«new turn»", "<says>\n", "<end of turn.>")],
)
def test_ids_and_masks_match_reference_tokenizer(turns, template):
    tokenizer = Tokenizer.from_str(read_tokenizer())
    tokenizer.add_special_tokens(list(template.markers))
    reply_prefix = template.turn_start + "assistant" + template.text_start
    reply_pattern = re.compile(
        f"{re.escape(reply_prefix)}(.*?){re.escape(template.turn_end)}", re.DOTALL
    )
    for row in format_conversations(turns, template).collect():
        encoding = tokenizer.encode(row.formatted, add_special_tokens=False)
        loss_positions = {
            pos
            for match in reply_pattern.finditer(row.formatted)
            for pos in range(*match.span(1))
        }
        assert row.input_ids == encoding.ids
        assert row.loss_mask == [
            start in loss_positions for start, _ in encoding.offsets
        ]


@pytest.mark.parametrize("options", [{"turns_per_part": 8}, {"section_chars": 1000}])
def test_whole_flag_is_set_only_for_unsplit_conversations(turns, options):
    null_id_df = turns.withColumn("conv_id", F.nullif("conv_id", F.lit(4)))
    actual = set(
        to_multiset(format_conversations(null_id_df, **options), "conv_id", "whole")
    )
    assert actual == {(1, True), (2, True), (3, False), (None, False)}


def test_empty_input_returns_no_conversations(turns):
    assert (
        digest_conversations(
            decode_conversations(format_conversations(turns.limit(0)))
        ).collect()
        == []
    )
