"""Language identification using error-correcting output codes (ECOC).

Each language has a codeword of +1 and -1 values. Each bit has its own binary classifier: naive Bayes over hashed byte
n-grams, trained to separate the languages coded +1 from those coded -1. A text is assigned the codeword with the
lowest loss against the classifier margins, where each bit's loss is weighted by that classifier's training accuracy
on that language (Escalera, Pujol and Radeva, 2008). This makes predictions robust to a few wrong or unreliable bits.

Training makes two passes over the labelled texts and emits only aggregated counts. Prediction is a single pass with
no shuffle. The model has ``NUM_FEATURES`` weights per bit, regardless of corpus size.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwright.llm.batches import (
    bounded_slices,
    python_values,
    ship_library,
    with_arrow_columns,
)
from chartwright.llm.documents import sanitise_text

UNDETERMINED = "und"
FEATURE_BITS = 17
NUM_FEATURES = 1 << FEATURE_BITS
MAX_NGRAM_LENGTH = 4
MAX_LANGUAGES = 256
SMOOTHING = 0.01
NUM_CANDIDATE_CODES = 200
FEATURE_BATCH_SIZE = 1 << 16

_LETTER = regex.compile(r"\p{L}")
_NON_LETTERS_TO_SPACES = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else 0x20 for byte in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """ECOC classifier. ``code`` and ``reliability`` have shape (languages, bits); ``weights`` is (features, bits)."""

    languages: tuple[str, ...]
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def margins(self, text: str) -> np.ndarray:
        """Return each classifier's margin, divided by sqrt(feature count) because noise in a sum grows at that rate."""
        features = ngram_features(text)
        total = np.zeros(self.code.shape[1])
        for start in range(0, len(features), FEATURE_BATCH_SIZE):
            weights = self.weights.take(
                features[start : start + FEATURE_BATCH_SIZE], axis=0
            )
            total += np.ones(len(weights), np.float32) @ weights
        return total / math.sqrt(len(features))

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Return per-language probabilities as a softmax over the negated weighted codeword losses."""
        losses = (self.reliability * np.logaddexp(0, -self.code * margins)).sum(axis=1)
        exp_scores = np.exp(losses.min() - losses)
        return exp_scores / exp_scores.sum()


def fit(labelled_docs: DataFrame) -> LanguageModel:
    """Train on rows with a non-null ``lang`` and at least one letter in ``text``. The training set may be empty.

    Duplicate rows are counted each time. More than ``MAX_LANGUAGES`` distinct labels raises ``ValueError``, since it
    suggests the wrong column was supplied.
    """
    examples = labelled_docs.select(
        F.col("lang").cast("string"), sanitise_text().alias("text")
    )
    examples = examples.filter(
        F.isnotnull("lang") & F.col("text").rlike(_LETTER.pattern)
    )
    languages = tuple(
        sorted(
            row.lang
            for row in examples.select("lang").distinct().take(MAX_LANGUAGES + 1)
        )
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values.")
    code = build_output_code(len(languages))
    if len(languages) < 2:
        return LanguageModel(
            languages,
            code,
            np.zeros((NUM_FEATURES, 0), np.float32),
            np.ones(code.shape),
        )

    counts = _count_by_language(examples, languages, NUM_FEATURES, ngram_features)
    model = LanguageModel(
        languages, code, _bit_weights(counts, code), np.ones(code.shape)
    )
    broadcast_model = labelled_docs.sparkSession.sparkContext.broadcast(model)
    n_bits = code.shape[1]

    def predict_sign_indices(text: str) -> np.ndarray:
        return np.arange(n_bits) + n_bits * (broadcast_model.value.margins(text) > 0)

    n_negative, n_positive = np.hsplit(
        _count_by_language(examples, languages, 2 * n_bits, predict_sign_indices), 2
    )
    accuracy = (np.where(code > 0, n_positive, n_negative) + 1) / (
        n_positive + n_negative + 2
    )
    return replace(model, reliability=accuracy / accuracy.sum(axis=1, keepdims=True))


def predict_language(
    docs: DataFrame, model: LanguageModel, min_score_gap: float = 0.2
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` from 0 to 1, the ``runner_up`` language and an ``ambiguous`` flag.

    A prediction is ambiguous if the top two scores differ by less than ``min_score_gap``. Ties go to the language that
    sorts first. If the text is null or has no letters, or the model has no languages, the prediction is ``und`` with
    score 0 and no runner-up, and is flagged as ambiguous.

    Texts are never truncated. All rows are preserved, including duplicates, and empty input returns an empty result.
    Other columns pass through unchanged unless their names collide with the output columns.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(text: str) -> tuple:
        local_model = broadcast_model.value
        if not local_model.languages or not _LETTER.search(text):
            return UNDETERMINED, 0.0, None, True
        probabilities = local_model.decode(local_model.margins(text)).tolist()
        ranked = sorted(
            [*zip(probabilities, local_model.languages), (0.0, None)],
            key=lambda entry: -entry[0],
        )
        (score, language), (second_score, runner_up) = ranked[:2]
        return language, score, runner_up, score - second_score < min_score_gap

    schema = "lang_pred string, score double, runner_up string, ambiguous boolean"
    return with_arrow_columns(
        docs,
        [sanitise_text()],
        schema,
        lambda texts: list(zip(*map(predict, python_values(texts)))),
    )


def ngram_features(text: str) -> np.ndarray:
    """Hash all byte n-grams of length 2 to ``MAX_NGRAM_LENGTH`` in the lowercased, single-space-delimited words."""
    normalised = b" %b " % b" ".join(
        text.lower().encode().translate(_NON_LETTERS_TO_SPACES).split()
    )
    content = np.frombuffer(normalised, np.uint8).astype(np.uint32)
    ngrams = [content]
    for offset in range(1, MAX_NGRAM_LENGTH):
        ngrams.append(ngrams[-1][:-1] << 8 | content[offset:])
    return np.concatenate(ngrams[1:]) * np.uint32(0x9E3779B1) >> 32 - FEATURE_BITS


def build_output_code(n_languages: int) -> np.ndarray:
    """Build a +1/-1 code matrix: exhaustive for up to five languages, otherwise the best-separated random candidate."""
    if n_languages < 2:
        return np.zeros((n_languages, 0))
    if n_languages <= 5:
        splits = np.arange(1, 1 << n_languages - 1)
        return (splits >> np.arange(n_languages)[:, None] & 1) * 2.0 - 1
    rng = np.random.default_rng(0)
    n_bits = math.ceil(10 * math.log2(n_languages))
    balanced_code = np.tile(np.arange(n_languages)[:, None] % 2 * 2.0 - 1, n_bits)
    candidates = [
        rng.permuted(balanced_code, axis=0) for _ in range(NUM_CANDIDATE_CODES)
    ]
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max(),
    )


def _bit_weights(counts: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Compute each bit's weights as the log ratio of n-gram frequencies in its positive and negative classes.

    Weights are centred on the midpoint between the closest languages of the two classes. Languages are weighted
    equally within a class, regardless of document count.
    """
    frequencies = counts / counts.sum(axis=1, keepdims=True)
    background = SMOOTHING * (frequencies.mean(axis=0) + 1 / NUM_FEATURES)
    positive, negative = (mask / mask.sum(axis=0) for mask in (code > 0, code < 0))
    weights = np.log(frequencies.T @ positive + background[:, None]) - np.log(
        frequencies.T @ negative + background[:, None]
    )
    mean_scores = frequencies @ weights
    boundary_scores = np.where(code > 0, mean_scores, np.inf).min(axis=0), np.where(
        code < 0, mean_scores, -np.inf
    ).max(axis=0)
    return (weights - sum(boundary_scores) / 2).astype(np.float32)


def _count_by_language(
    examples: DataFrame,
    languages: tuple[str, ...],
    n_bins: int,
    get_bin_indices: Callable[[str], np.ndarray],
) -> np.ndarray:
    """Build a per-language histogram of ``get_bin_indices(text)``, pre-aggregating counts within each partition."""
    ship_library(examples.sparkSession)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(n_bins, np.int64))
        for batch in batches:
            for chunk in bounded_slices(batch["text"]):
                for language, text in zip(*map(python_values, batch[chunk].columns)):
                    np.add.at(totals[language], get_bin_indices(text), 1)
        for language, counts in totals.items():
            nonzero_bins = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "cell": languages.index(language) * n_bins + nonzero_bins,
                    "count": counts[nonzero_bins],
                }
            )

    cell_counts = (
        examples.mapInArrow(count_partition, "cell long, count long")
        .groupBy("cell")
        .agg(F.sum("count"))
        .toArrow()
    )
    histogram = np.zeros(len(languages) * n_bins)
    histogram[cell_counts[0].to_numpy()] = cell_counts[1].to_numpy()
    return histogram.reshape(len(languages), n_bins)
