"""Document quality filtering: fixed length and repetition rules, plus a classifier trained on text statistics."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from meterbook.llm.arrays import segment_sums
from meterbook.llm.boosted_trees import Forest, fit_forest
from meterbook.llm.sampling import sample_labelled_docs
from meterbook.llm.tasks import Columns, apply_text_udf, expand_struct
from meterbook.llm.texts import TextBuffer, Words, byte_class

_SYMBOLS = byte_class(rb"[#*$%&|<>]")
_CAPITALS = byte_class(rb"[A-Z]")
_DIGITS = byte_class(rb"[0-9]")
_EXCLAMATIONS = byte_class(rb"!")
_SENTENCE_TERMINATORS = byte_class(rb"[.?]")
_NOT_NEWLINE = byte_class(rb"[^\n]")
_SPACE_OR_CONTINUATION = byte_class(rb"[\x20\x09-\x0D\x80-\xBF]")

# Feature name -> (numerator, denominator, monotone constraint on the score).
_RATIO_FEATURES = {
    "symbols_per_word": ("n_symbols", "n_words", -1),
    "repeated_word_share": ("n_repeat_words", "n_words", -1),
    "duplicate_line_share": ("n_dup_lines", "n_lines", -1),
    "capital_share": ("n_capitals", "word_chars", -1),
    "exclamations_per_word": ("n_exclamations", "n_words", -1),
    "digit_share": ("n_digits", "word_chars", -1),
    "distinct_word_share": ("n_distinct_words", "n_words", 1),
    "mean_word_length": ("word_chars", "n_words", 0),
    "stops_per_word": ("n_stops", "n_words", 0),
    "lines_per_word": ("n_lines", "n_words", 0),
}
MONOTONE_CONSTRAINTS = np.array(
    [direction for _, _, direction in _RATIO_FEATURES.values()]
)

_OUTPUT_STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_RESULT_SCHEMA = (
    ", ".join(f"{name} long" for name in _OUTPUT_STATISTICS)
    + ", base_failed boolean, kept boolean, score double"
)


def _encode_words_per_text(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Encode each (text, word) pair as an integer. Return the codes and a mask of their first occurrences."""
    codes, vocabulary = words.encode()
    codes = pd.factorize(words.owners() * len(vocabulary) + codes)[0]
    return codes, np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


def _in_repeated_window(codes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a trigram that occurs more than once in the same text."""
    bigrams = pd.factorize(codes[:-2] * len(codes) + codes[1:-1])[0]
    starts = np.flatnonzero(
        (np.bincount(bigrams)[bigrams] > 1) & (text_indices[:-2] == text_indices[2:])
    )
    starts = starts[
        pd.Index(bigrams[starts] * len(codes) + codes[starts + 2]).duplicated(
            keep=False
        )
    ]
    covered = np.zeros(len(codes), bool)
    covered[starts] = covered[starts + 1] = covered[starts + 2] = True
    return covered


def compute_text_statistics(texts: TextBuffer) -> dict[str, np.ndarray]:
    """Compute the per-text counts used by the quality rules. Lines without words are ignored."""
    words = texts.split()
    lines = texts.split(_NOT_NEWLINE)
    codes, is_new_word = _encode_words_per_text(words)
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    return {
        "n_words": words.counts(),
        "word_chars": np.diff(texts.offsets) - texts.count(_SPACE_OR_CONTINUATION),
        "n_symbols": texts.count(_SYMBOLS),
        "n_dup_lines": segment_sums(
            has_word & ~_encode_words_per_text(lines)[1], lines.offsets
        ),
        "n_repeat_words": segment_sums(
            _in_repeated_window(codes, words.owners()), words.offsets
        ),
        "n_distinct_words": segment_sums(is_new_word, words.offsets),
        "n_lines": segment_sums(has_word, lines.offsets),
        "n_capitals": texts.count(_CAPITALS),
        "n_digits": texts.count(_DIGITS),
        "n_exclamations": texts.count(_EXCLAMATIONS),
        "n_stops": texts.count(_SENTENCE_TERMINATORS),
    }


def _build_features(counts: dict[str, np.ndarray]) -> np.ndarray:
    return np.column_stack(
        [
            counts[numerator] / np.maximum(counts[denominator], 1)
            for numerator, denominator, _ in _RATIO_FEATURES.values()
        ]
    )


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_rows: int = 20_000,
    sample_bytes: int = 64 * 2**20,
) -> Forest:
    """Fit boosted trees on the documents that ``labels`` (``doc_id``, ``label``) marks as good (1) or bad (0).

    Training uses a random sample of at most ``sample_rows`` labels and ``sample_bytes`` of untruncated
    texts. Regardless of the labels, monotone constraints ensure that more symbols, repetition, capitals,
    digits or exclamation marks never raise a score, and higher lexical diversity never lowers it. Rows with
    a null id or label are ignored, and duplicate rows count once. With no training data, every text scores 0.5.
    """
    features = apply_text_udf(
        lambda texts: {
            "ratios": _build_features(compute_text_statistics(texts)).tolist()
        },
        "ratios array<double>",
    )
    sample_df = sample_labelled_docs(docs, labels, sample_rows, sample_bytes)
    table = (
        sample_df.select("doc_id", "label", features["ratios"].alias("ratios"))
        .toArrow()
        .sort_by("doc_id")
    )
    feature_matrix = (
        table["ratios"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(_RATIO_FEATURES))
    )
    return fit_forest(feature_matrix, table["label"].to_numpy(), MONOTONE_CONSTRAINTS)


def apply_quality_rules(
    docs: DataFrame,
    forest: Forest,
    *,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_score: float = 0.5,
) -> DataFrame:
    """Add text statistics, a quality score and filter flags to every row of ``docs``, without a shuffle.

    Words are split on ASCII whitespace. These columns are added, replacing any with the same name:

    - ``n_words`` and ``word_chars``: the number of words and of code points in them;
    - ``n_symbols``: the number of characters from ``#*$%&|<>``;
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: the number of words in trigrams that occur more than once;
    - ``base_failed``: the text has fewer than ``min_words`` words, or over ``max_repeat_percent`` are repeated;
    - ``score``: the predicted probability that the text is good;
    - ``kept``: the text passes the fixed rules and scores at least ``min_score``.

    A null or empty text has no words and fails. Rows are scored independently, so duplicates and null ids
    are preserved.
    """

    def score_texts(texts: TextBuffer) -> Columns:
        counts = compute_text_statistics(texts)
        word_counts = counts["n_words"]
        scores = forest.probabilities(_build_features(counts))
        failed = (word_counts < min_words) | (
            100 * counts["n_repeat_words"] > max_repeat_percent * word_counts
        )
        quality_columns = {
            "base_failed": failed,
            "kept": ~failed & (scores >= min_score),
            "score": scores,
        }
        return {name: counts[name] for name in _OUTPUT_STATISTICS} | quality_columns

    return expand_struct(docs, apply_text_udf(score_texts, _RESULT_SCHEMA))
