"""Classify text quality by comparing compressed sizes under two Zstandard dictionaries.

One dictionary is trained on good text and one on bad. The difference in compressed size, normalized
by text length, is calibrated into a probability on held-out examples. Calibration also uses the
overall compression ratio, because highly repetitive text compresses well with either dictionary and
would otherwise get an ambiguous score.

Within a frame, the text's own history quickly displaces the dictionary. To weight all parts of a text
equally, short chunks are compressed independently against each dictionary and their sizes are summed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import DataFrame

from meterbook.llm.logistic import fit_logistic, sigmoid
from meterbook.llm.sampling import sample_labelled_docs, lot
from meterbook.llm.tasks import apply_text_udf, expand_struct
from meterbook.llm.texts import TextBuffer

COMPRESSION_LEVEL = 3
CALIBRATION_FOLDS = 3
CHUNK_BYTES = 4 * 2**10

# Added to every length so that saving a byte or two on a very short text has little effect.
_SMOOTHING_BYTES = 64

# Prior weights for the intercept, relative savings, compression ratio and inverse length.
_PRIOR_WEIGHTS = np.array([0.0, 0.5, 0.0, 0.0])


@dataclass(frozen=True)
class CompressionClassifier:
    """Holds the (bad, good) compression dictionaries and the logistic calibration weights."""

    dictionaries: tuple[bytes, bytes]
    weights: np.ndarray

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability that each text is good."""
        return sigmoid(_extract_features(self.dictionaries, texts) @ self.weights)


def _train_dictionary(texts: Sequence[bytes], dictionary_bytes: int) -> bytes:
    try:
        return zstandard.train_dictionary(
            dictionary_bytes, list(texts), k=256, d=8, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Too few examples to select segments from; fall back to a raw-content dictionary.
        return b"\n".join(texts)[-dictionary_bytes:]


def _train_class_dictionaries(
    texts: np.ndarray, labels: np.ndarray, dictionary_bytes: int
) -> tuple[bytes, bytes]:
    return _train_dictionary(texts[labels == 0], dictionary_bytes), _train_dictionary(
        texts[labels == 1], dictionary_bytes
    )


def _split_into_chunks(text: bytes) -> Iterator[bytes]:
    """Split text into evenly sized chunks of at most ``CHUNK_BYTES``. Empty text yields one chunk."""
    num_chunks = max(1, math.ceil(len(text) / CHUNK_BYTES))
    return (
        text[len(text) * i // num_chunks : len(text) * (i + 1) // num_chunks]
        for i in range(num_chunks)
    )


def _compressed_sizes(dictionary: bytes, texts: Sequence[bytes]) -> np.ndarray:
    compressor = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_content_size=False,
        write_dict_id=False,
    )
    return np.array(
        [
            sum(len(compressor.compress(chunk)) for chunk in _split_into_chunks(text))
            for text in texts
        ],
        float,
    )


def _extract_features(
    dictionaries: tuple[bytes, bytes], texts: Sequence[bytes]
) -> np.ndarray:
    bad_dict_sizes, good_dict_sizes = (
        _compressed_sizes(dictionary, texts) for dictionary in dictionaries
    )
    lengths = np.array([len(text) for text in texts], float) + _SMOOTHING_BYTES
    # Dampen large savings from clear-cut examples so the fit focuses on borderline ones.
    savings = np.arcsinh(100 * (bad_dict_sizes - good_dict_sizes) / lengths)
    log_ratio = np.log((good_dict_sizes + _SMOOTHING_BYTES / 2) / lengths)
    return np.column_stack(
        [np.ones(len(texts)), savings, log_ratio, _SMOOTHING_BYTES / lengths]
    )


def fit_compression_classifier(
    docs_df: DataFrame,
    labels_df: DataFrame,
    *,
    sample_rows: int = 5000,
    sample_bytes: int = 16 * 2**20,
    dictionary_bytes: int = 64 * 2**10,
) -> CompressionClassifier:
    """Fit a classifier on documents labelled good (1) or bad (0) in ``labels_df`` (``doc_id``, ``label``).

    Training uses a random sample of at most ``sample_rows`` labels and ``sample_bytes`` of
    untruncated text. Null ids and null labels are ignored, and rows are deduplicated. With no
    training examples, every text scores 0.5.
    """
    sample_df = sample_labelled_docs(docs_df, labels_df, sample_rows, sample_bytes)
    table = (
        sample_df.select("text", "label", lot("text").alias("lot"))
        .toArrow()
        .sort_by([("lot", "ascending")])
    )
    texts = np.array(list(TextBuffer.of(table["text"].combine_chunks())), object)
    targets = table["label"].to_numpy()
    # Duplicate texts share a fold, so held-out text never leaks into dictionary training.
    folds = (table["lot"].to_numpy() * CALIBRATION_FOLDS).astype(int)
    features = np.zeros((len(texts), len(_PRIOR_WEIGHTS)))
    for fold in range(CALIBRATION_FOLDS):
        held_out = folds == fold
        features[held_out] = _extract_features(
            _train_class_dictionaries(
                texts[~held_out], targets[~held_out], dictionary_bytes
            ),
            texts[held_out],
        )
    weights = fit_logistic(features, targets, _PRIOR_WEIGHTS, ridge=0.01)
    return CompressionClassifier(
        _train_class_dictionaries(texts, targets, dictionary_bytes), weights
    )


def score_quality(docs_df: DataFrame, classifier: CompressionClassifier) -> DataFrame:
    """Add a ``score`` column with the probability that each document's full text is good, without a shuffle.

    Null text is scored as empty text, for which neither dictionary saves any bytes. Rows are scored
    independently, so duplicates and null ids are preserved. An existing ``score`` column is replaced.
    """
    return expand_struct(
        docs_df,
        apply_text_udf(
            lambda texts: {"score": classifier.probabilities(list(texts))},
            "score double",
        ),
    )
