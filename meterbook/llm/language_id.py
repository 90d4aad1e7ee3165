"""Language identification using cross-entropy under per-language character n-gram models.

Text is normalised to lowercase letters, with a single space between words. The predicted language
is the one with the lowest cross-entropy. Its margin over the runner-up and its excess over that
language's baseline are calibrated into a confidence score; low-confidence predictions are rejected.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import astuple, dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.llm import kneser_ney
from meterbook.llm.arrays import combine_hashes, lengths_to_offsets, segment_sums
from meterbook.llm.logistic import fit_logistic, sigmoid
from meterbook.llm.sampling import sample_within_budget, lot, text_cost
from meterbook.llm.tasks import (
    Columns,
    map_batches,
    map_groups,
    single_row_batch,
    serialize_arrays,
    apply_text_udf,
    unpack,
    expand_struct,
)
from meterbook.llm.texts import TextBuffer, blocks
from meterbook.session import run_concurrently

UNDETERMINED = "und"

_SPACE = ord(" ")
_CODE_POINT_BITS = 21
_WINDOWS_AT_ONCE = 2**21
_CALIBRATION_FRACTION = 0.2

# Prior calibration weights for the intercept, excess cross-entropy and margin.
_PRIOR_WEIGHTS = np.array([2.0, -2.0, 0.5])


def _to_normalized_code_points(
    texts: TextBuffer, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return normalised code points and text offsets, left-padding each text with ``order - 1`` spaces.

    A text with no letters contains only the padding.
    """
    lowered = [text.decode().lower() + " " for text in texts]
    code_points = np.frombuffer("".join(lowered).encode("utf-32-le"), np.uint32)
    translation_table = np.full(int(code_points.max()) + 1, _SPACE, np.uint32)
    word_chars = [
        point
        for point in pd.unique(code_points).tolist()
        if unicodedata.category(chr(point))[0] in "LM"
    ]
    translation_table[word_chars] = word_chars
    code_points = translation_table.take(code_points)
    keep_mask = code_points != _SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    lengths = [len(text) for text in lowered]
    keep_mask &= np.repeat([any(map(str.isalpha, text)) for text in lowered], lengths)
    offsets = lengths_to_offsets(segment_sums(keep_mask, lengths_to_offsets(lengths)))
    padded = np.insert(
        code_points[keep_mask], np.repeat(offsets[:-1], order - 1), _SPACE
    )
    return padded, offsets + (order - 1) * np.arange(len(offsets))


def _distinct_windows(
    code_points: np.ndarray, order: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the start offset, distinct n-grams and per-window n-gram ids for each chunk of sliding windows."""
    for start in range(0, len(code_points) - order + 1, _WINDOWS_AT_ONCE):
        windows = sliding_window_view(code_points, order)[
            start : start + _WINDOWS_AT_ONCE
        ]
        keys = windows[:, 0].astype(np.uint64)
        for column in windows.T[1:3]:
            keys <<= np.uint64(_CODE_POINT_BITS)
            keys |= column
        for column in windows.T[3:]:
            keys = combine_hashes(keys, column)
        ngram_ids, unique_keys = pd.factorize(keys, size_hint=2**15)
        window_indices = np.empty(len(unique_keys), np.int64)
        window_indices[ngram_ids] = np.arange(len(ngram_ids))
        yield start, windows[window_indices], ngram_ids


def _window_ranges(
    offsets: np.ndarray, order: int, start: int, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the chunk-relative start and end indices of the windows contained in each text."""
    return np.clip(offsets[:-1] - start, 0, size), np.clip(
        offsets[1:] - (order - 1) - start, 0, size
    )


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language n-gram models and baseline cross-entropies, plus the calibration weights."""

    order: int
    languages: list[str]
    models: list[list[kneser_ney.NgramLevel]]
    usual_bits: np.ndarray
    weights: np.ndarray

    def cross_entropies(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Return bits per character for each text and language, and each text's normalised length."""
        code_points, offsets = _to_normalized_code_points(texts, self.order)
        bits = np.zeros((len(self.languages), len(texts)))
        for start, ngrams, ngram_ids in _distinct_windows(code_points, self.order):
            starts, ends = _window_ranges(offsets, self.order, start, len(ngram_ids))
            bounds = np.column_stack([starts, ends]).ravel()
            ngram_ids = np.append(ngram_ids, 0)
            for totals, surprisals in zip(
                bits, kneser_ney.compute_surprisals(self.models, ngrams)
            ):
                totals += np.add.reduceat(surprisals.take(ngram_ids), bounds)[::2] * (
                    ends > starts
                )
        lengths = np.diff(offsets) - (self.order - 1)
        return (bits / np.maximum(lengths, 1)).T, lengths

    def evidence(
        self, entropies: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted language index and calibration features for each text."""
        predictions = entropies.argmin(axis=1)
        ranked = np.sort(
            np.column_stack([entropies, np.full(len(entropies), np.inf)]), axis=1
        )
        margin = np.nan_to_num(ranked[:, 1] - ranked[:, 0], posinf=0.0)
        excess = np.maximum(ranked[:, 0] - self.usual_bits[predictions], 0.0)
        return predictions, np.column_stack(
            [np.ones(len(predictions)), excess, np.log1p(margin * lengths)]
        )


def _count_ngrams(batches: Iterator[pa.RecordBatch], order: int) -> Iterator[Columns]:
    for batch in batches:
        for language in batch["lang"].unique():
            for _, texts in blocks(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                code_points, offsets = _to_normalized_code_points(texts, order)
                for start, ngrams, ngram_ids in _distinct_windows(code_points, order):
                    ranges = zip(*_window_ranges(offsets, order, start, len(ngram_ids)))
                    counts = np.bincount(
                        np.concatenate([ngram_ids[lo:hi] for lo, hi in ranges])
                    )
                    if len(observed := np.flatnonzero(counts)):
                        yield single_row_batch(
                            lang=language.as_py(),
                            counts=serialize_arrays(
                                ngrams[observed].ravel(), counts[observed]
                            ),
                        )


def _estimate_model(rows: Iterator[dict], order: int) -> Iterator[Columns]:
    rows = list(rows)
    ngrams, counts = map(np.concatenate, zip(*(unpack(row["counts"]) for row in rows)))
    levels = kneser_ney.estimate_levels(ngrams.reshape(-1, order), counts)
    yield single_row_batch(
        lang=rows[0]["lang"],
        levels=[serialize_arrays(*astuple(level)) for level in levels],
    )


def _fit_uncalibrated(sample: DataFrame, order: int) -> LanguageIdentifier:
    counts = map_batches(
        sample,
        lambda batches: _count_ngrams(batches, order),
        "lang string, counts binary",
    )
    models = map_groups(
        counts.repartition("lang"),
        ["lang"],
        lambda group: _estimate_model(group, order),
        "lang string, levels array<binary>",
    )
    rows = sorted(models.collect(), key=lambda row: row.lang)
    levels = [
        [kneser_ney.NgramLevel(*unpack(level)) for level in row.levels] for row in rows
    ]
    return LanguageIdentifier(
        order,
        [row.lang for row in rows],
        levels,
        np.full(len(rows), np.inf),
        _PRIOR_WEIGHTS,
    )


def _fit_calibration(
    identifier: LanguageIdentifier, holdout_df: DataFrame
) -> tuple[dict[str, float], np.ndarray]:
    """Return each language's median cross-entropy and the calibration weights, both from held-out texts.

    Each text is used twice: once as is, and once with its true language masked out to simulate
    a prediction for a language that is missing from the training data.
    """

    def compute_entropies(texts: TextBuffer) -> Columns:
        entropies, lengths = identifier.cross_entropies(texts)
        return {"entropies": entropies.tolist(), "length": lengths}

    known_lang_df = holdout_df.where(F.col("lang").isin(identifier.languages))
    scored_df = expand_struct(
        known_lang_df,
        apply_text_udf(compute_entropies, "entropies array<double>, length long"),
    ).where("length > 0")
    rows = sorted(scored_df.select("lang", "length", "entropies").collect())
    if not rows:
        return {}, _PRIOR_WEIGHTS
    languages, lengths, entropies = map(np.array, zip(*rows))
    labels = np.searchsorted(identifier.languages, languages)
    is_true_lang = np.arange(len(identifier.languages)) == labels[:, None]
    baselines = pd.Series(entropies[is_true_lang]).groupby(languages).median().to_dict()
    identifier = replace(
        identifier,
        usual_bits=np.array(
            [baselines.get(lang, np.inf) for lang in identifier.languages]
        ),
    )
    variants = [entropies, np.where(is_true_lang, np.inf, entropies)][
        : len(identifier.languages)
    ]
    predictions, features = map(
        np.concatenate,
        zip(*(identifier.evidence(variant, lengths) for variant in variants)),
    )
    return baselines, fit_logistic(
        features,
        predictions == np.tile(labels, len(variants)),
        _PRIOR_WEIGHTS,
        ridge=1.0,
    )


def fit_language_identifier(
    docs: DataFrame, *, order: int = 4, sample_bytes: int = 8 * 2**20
) -> LanguageIdentifier:
    """Fit a character ``order``-gram model for each ``lang`` in ``docs``.

    Training uses a random sample of whole texts, with a total budget of ``sample_bytes`` split evenly
    across languages. This also bounds the size of the models, which are sent to every task. Rows
    with no language or no letters are ignored, and duplicate rows count once.
    """
    valid_df = docs.select("doc_id", "lang", "text").where(
        F.col("text").rlike(r"\p{L}")
    )
    sample = sample_within_budget(valid_df, text_cost(), sample_bytes, by=F.col("lang"))
    sample = sample.select("lang", F.make_valid_utf8("text").alias("text"))
    is_holdout = lot("text") < _CALIBRATION_FRACTION
    full_model, train_split_model = run_concurrently(
        docs.sparkSession,
        lambda df: _fit_uncalibrated(df, order),
        [sample, sample.where(~is_holdout)],
    )
    baselines, weights = _fit_calibration(train_split_model, sample.where(is_holdout))
    return replace(
        full_model,
        usual_bits=np.array(
            [baselines.get(lang, np.inf) for lang in full_model.languages]
        ),
        weights=weights,
    )


def identify_language(
    docs: DataFrame, identifier: LanguageIdentifier, *, min_score: float = 0.5
) -> DataFrame:
    """Predict the language of each row of ``docs`` from its full text, without a shuffle.

    Adds or overwrites ``lang_pred``, ``cross_entropy`` (bits per character), ``score`` (the probability
    that the prediction is correct) and ``rejected`` (score below ``min_score``). Ties go to the language
    that sorts first. Null texts and texts with no letters get ``und`` with score 0, as do all texts if
    the identifier has no languages. Duplicate rows and null ids are preserved.
    """

    def predict(texts: TextBuffer) -> Columns:
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        bits = np.full(len(texts), np.nan)
        if identifier.languages:
            entropies, lengths = identifier.cross_entropies(texts)
            has_letters = lengths > 0
            predictions, features = identifier.evidence(
                entropies[has_letters], lengths[has_letters]
            )
            languages[has_letters] = np.array(identifier.languages, object)[predictions]
            scores[has_letters], bits[has_letters] = sigmoid(
                features @ identifier.weights
            ), entropies[has_letters].min(axis=1)
        entropy = pa.array(bits, mask=np.isnan(bits))
        return {
            "lang_pred": languages,
            "score": scores,
            "rejected": scores < min_score,
            "cross_entropy": entropy,
        }

    return expand_struct(
        docs,
        apply_text_udf(
            predict,
            "lang_pred string, score double, rejected boolean, cross_entropy double",
        ),
    )
