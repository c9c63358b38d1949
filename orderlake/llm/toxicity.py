"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes log-count ratios.

Each binary feature indicates whether a text contains an n-gram. It is scaled by the n-gram's log-count ratio
between toxic and non-toxic texts, so strong naive Bayes predictors are regularized less (Wang and Manning,
"Baselines and bigrams", 2012). Character n-grams also match inflected and concatenated insults.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from orderlake.llm.arrays import (
    GOLDEN_RATIO_64,
    code_points,
    parent_indices,
    pack_binary,
    is_run_start,
    unpack_binary,
)
from orderlake.llm.training import score_column, cache_sized_slices, sum_over_partitions

NGRAM_SIZES = (4, 5, 6)
MAX_FEATURES = 4096
MAX_FIT_ROWS = 20_000
TOXICITY_THRESHOLD = 0.5

_BUCKET_BITS = 22
_BUCKETS = 1 << _BUCKET_BITS
_SMOOTHING = 4
_MIN_LOG_RATIO = 1
# Minimum log-likelihood ratio. Of the n-grams independent of the label, only a few per million reach it.
_MIN_EVIDENCE = 10
_FIT_STEPS = 500
_FOLDING_TABLE_SIZE = 0x3000


def _build_folding_table() -> np.ndarray:
    """Build a code point lookup table that lowercases alphabetic scripts and maps their word separators to a space."""
    characters = map(chr, range(_FOLDING_TABLE_SIZE))
    return np.array(
        [
            ord(" " if char.isspace() or char in ".,;:?" else char.lower()[0])
            for char in characters
        ]
    )


_FOLDING_TABLE = _build_folding_table()


def _ngram_buckets(
    texts: pa.Array, sizes: Sequence[int], bucket_mask: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Hash n-grams and return the distinct (text index, bucket) pairs, optionally filtered by `bucket_mask`."""
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    characters, offsets = code_points(
        pc.binary_join_element_wise(space, texts, space, empty)
    )
    folded = np.where(
        characters < _FOLDING_TABLE_SIZE,
        _FOLDING_TABLE.take(characters, mode="clip"),
        characters,
    )
    text_idx, pairs = parent_indices(offsets), []
    hashes = char_hashes = folded.view(np.uint64) * np.uint64(GOLDEN_RATIO_64)
    for size in range(1, max(sizes) + 1):
        if size in sizes:
            buckets = (hashes >> np.uint64(64 - _BUCKET_BITS)).view(np.int64)
            starts = (
                np.arange(len(buckets))
                if bucket_mask is None
                else np.flatnonzero(bucket_mask[buckets])
            )
            starts = starts[text_idx[starts] == text_idx[starts + size - 1]]
            pairs.append((text_idx[starts] << _BUCKET_BITS) | buckets[starts])
        hashes = hashes[:-1] * np.uint64(GOLDEN_RATIO_64) + char_hashes[size:]
    pairs = np.concatenate(pairs).astype(np.min_scalar_type(len(texts) << _BUCKET_BITS))
    pairs.sort()
    pairs = pairs[is_run_start(pairs)].astype(np.int64)
    return pairs >> _BUCKET_BITS, pairs & (_BUCKETS - 1)


@dataclass(frozen=True)
class NgramFeatures:
    """The hash `buckets`, sorted ascending, used as features for n-grams of the given `sizes`."""

    sizes: Sequence[int]
    buckets: np.ndarray

    def held_by(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return (text index, feature index) pairs for the features present in each text."""
        bucket_mask = np.zeros(_BUCKETS, bool)
        bucket_mask[self.buckets] = True
        text_idx, buckets = _ngram_buckets(texts, self.sizes, bucket_mask)
        return text_idx, np.searchsorted(self.buckets, buckets)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model whose feature weights are premultiplied by their log-count ratios."""

    features: NgramFeatures
    weights: np.ndarray
    bias: float

    def score_batch(self, texts: pa.Array) -> np.ndarray:
        text_idx, feature_idx = self.features.held_by(texts)
        return _sigmoid(
            self.bias + np.bincount(text_idx, self.weights[feature_idx], len(texts))
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that the untruncated text is toxic. Null and empty texts use only the bias."""
        return score_column(self.score_batch, text)


def _count_ngrams(
    examples: DataFrame, sizes: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each bucket's document frequency and the total document count, per label."""

    def accumulate(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        for label, counts in enumerate(acc.reshape(2, -1)):
            for texts in cache_sized_slices(
                batch["text"].filter(pc.equal(batch["label"], label))
            ):
                np.add.at(counts, _ngram_buckets(texts, sizes)[1], np.uint32(1))
                counts[-1] += len(texts)

    counts = sum_over_partitions(
        examples, 2 * (_BUCKETS + 1), accumulate, np.uint32
    ).reshape(2, -1)
    return counts[:, :-1], counts[:, -1]


def _select_top_features(
    counts: np.ndarray, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `max_features` buckets most associated with toxicity, and their smoothed log-count ratios.

    Negatively associated features are excluded: adding harmless words does not make a text less toxic, and
    they would outweigh an insult in a long text.
    """
    candidates = np.flatnonzero(counts[1])
    observed = counts[:, candidates]
    class_shares = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    clean_counts, toxic_counts = observed / class_shares + _SMOOTHING
    log_count_ratios = np.log(toxic_counts / clean_counts)
    llr = (
        observed
        * np.log(np.maximum(observed, 1) / (observed.sum(axis=0) * class_shares))
    ).sum(axis=0)
    significant_idx = np.flatnonzero(
        (log_count_ratios > _MIN_LOG_RATIO) & (llr > _MIN_EVIDENCE)
    )
    top_idx = np.sort(
        significant_idx[np.argsort(-llr[significant_idx], kind="stable")[:max_features]]
    )
    return candidates[top_idx], log_count_ratios[top_idx]


def _sample_training_examples(
    examples: DataFrame, features: NgramFeatures, num_rows: float, max_rows: int
) -> tuple[np.ndarray, ...]:
    """Sample up to `max_rows` examples by text hash. Return their labels and (example index, feature index) pairs."""
    bytes_per_row = -(-len(features.buckets) // 8)

    def encode_bitsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.zeros((len(batch), bytes_per_row), np.uint8)
            row_offset = 0
            for texts in cache_sized_slices(batch["text"]):
                text_idx, feature_idx = features.held_by(texts)
                np.bitwise_or.at(
                    bits,
                    (row_offset + text_idx, feature_idx >> 3),
                    (128 >> (feature_idx & 7)).astype(np.uint8),
                )
                row_offset += len(texts)
            yield batch.select(["draw", "label"]).append_column(
                "bits", pack_binary(bits, np.arange(len(batch) + 1) * bytes_per_row)
            )

    hashed = examples.withColumn(
        "draw", pmod(xxhash64("text"), lit(1 << 53)) / float(1 << 53)
    )
    candidates = hashed.where(col("draw") * num_rows <= max_rows).mapInArrow(
        encode_bitsets, "draw double, label int, bits binary"
    )
    sample = candidates.distinct().orderBy("draw", "label").limit(max_rows).toArrow()
    bits = unpack_binary(sample["bits"])[0]
    nonzero_idx = np.flatnonzero(bits)
    byte_idx, bit_idx = np.nonzero(np.unpackbits(bits[nonzero_idx]).reshape(-1, 8))
    return sample["label"].to_numpy(), *np.divmod(
        nonzero_idx[byte_idx] * 8 + bit_idx, max(bytes_per_row * 8, 1)
    )


def _fit_logistic_regression(
    labels: np.ndarray,
    row_idx: np.ndarray,
    feature_idx: np.ndarray,
    scales: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights with an elastic-net penalty, plus a bias, by accelerated proximal gradient descent.

    Each coordinate's step size is the inverse of a diagonal upper bound on the Hessian of the loss.
    """
    num_rows = len(labels)
    num_features = len(scales)
    values = scales[feature_idx]
    row_sums = np.bincount(row_idx, values, num_rows) + 1
    step_sizes = 4 / (
        np.append(
            np.bincount(feature_idx, values * row_sums[row_idx], num_features),
            row_sums.sum(),
        )
        + 1
    )
    shrinkage = step_sizes * np.append(np.full(num_features, penalty), 0)
    lower_bounds = np.append(np.zeros(num_features), -np.inf)
    params = lookahead = np.append(
        np.zeros(num_features),
        np.log((labels.sum() + 1) / (num_rows - labels.sum() + 2)),
    )
    for step in range(_FIT_STEPS):
        errors = (
            _sigmoid(
                lookahead[-1]
                + np.bincount(row_idx, lookahead[feature_idx] * values, num_rows)
            )
            - labels
        )
        gradient = np.append(
            np.bincount(feature_idx, errors[row_idx] * values, num_features),
            errors.sum(),
        )
        next_params = np.maximum(
            (lookahead - step_sizes * gradient - shrinkage) / (1 + shrinkage),
            lower_bounds,
        )
        params, lookahead = next_params, next_params + step / (step + 3) * (
            next_params - params
        )
    return params[:-1], float(params[-1])


def train_toxicity(
    examples: DataFrame,
    *,
    ngram_sizes: Sequence[int] = NGRAM_SIZES,
    max_features: int = MAX_FEATURES,
    max_fit_rows: int = MAX_FIT_ROWS,
    penalty: float = 0.5,
) -> ToxicityModel:
    """Train a model on the `text` and `label` (1 for toxic) columns returned by `labelled_texts`.

    Log-count ratios are computed over all examples. The weights of the top `max_features` n-grams are then
    fitted on a deduplicated sample of at most `max_fit_rows` examples. If there are no toxic examples,
    including when the input is empty, the model classifies every text as non-toxic.
    """
    doc_freqs, doc_counts = _count_ngrams(examples, ngram_sizes)
    buckets, log_count_ratios = _select_top_features(doc_freqs, max_features)
    features = NgramFeatures(ngram_sizes, buckets)
    weights, bias = _fit_logistic_regression(
        *_sample_training_examples(examples, features, doc_counts.sum(), max_fit_rows),
        log_count_ratios,
        penalty,
    )
    is_active = weights > 0
    return ToxicityModel(
        NgramFeatures(ngram_sizes, buckets[is_active]),
        (weights * log_count_ratios)[is_active],
        bias,
    )


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    *,
    threshold: float = TOXICITY_THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score below `threshold`, keeping all columns. Each score depends only on the row's text."""
    return documents.where(model.score(text_column) < threshold)
