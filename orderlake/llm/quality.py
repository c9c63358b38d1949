"""Quality classifier using kernel ridge regression on document statistics, calibrated by isotonic regression.

Random Fourier features approximate a Gaussian kernel (Rahimi and Recht, "Random features for large-scale
kernel machines", 2007). This makes the model linear: each partition accumulates its rows into fixed-size
normal equations, so training uses every labelled row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from orderlake.llm.arrays import pack_binary, unpack_binary
from orderlake.llm.text_statistics import STATISTICS, text_statistics
from orderlake.llm.training import score_column, cache_sized_slices, sum_over_partitions
from orderlake.llm.workspace import workspace
from orderlake.settings import DEFAULT_SEED

FOURIER_FEATURES = 512

# Histogram bin edges for ridge scores fitted to 0/1 labels. The first and last bins are unbounded.
_BIN_EDGES = np.linspace(-0.5, 1.5, 401)
_ROWS_PER_BATCH = 2048


@dataclass(frozen=True)
class FourierMap:
    """Maps statistics to random Fourier features, whose inner products approximate the kernel, plus a bias term."""

    center: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, center: np.ndarray, length_scales: np.ndarray, num_features: int, seed: int
    ) -> FourierMap:
        """Sample a feature map for a Gaussian kernel with the given length scale for each statistic."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.standard_normal((len(center), num_features)) / length_scales[:, None]
        )
        return cls(center, frequencies, rng.uniform(0, 2 * np.pi, num_features))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        features = np.cos(
            (statistics - self.center) @ self.frequencies + self.phases
        ) * np.sqrt(2 / len(self.phases))
        return np.column_stack([features, np.ones(len(features))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge `weights` and an isotonic calibration curve mapping ridge scores (`knots`) to `probabilities`."""

    fourier: FourierMap
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score_batch(self, texts: pa.Array) -> np.ndarray:
        minibatches = np.array_split(
            text_statistics(texts), len(texts) // _ROWS_PER_BATCH + 1
        )
        ridge_scores = np.concatenate(
            [self.fourier(minibatch) @ self.weights for minibatch in minibatches]
        )
        return np.interp(ridge_scores, self.knots, self.probabilities)

    def score(self, text: Column | str) -> Column:
        """Return the probability that the text is high quality. Text is not truncated; null is scored as empty."""
        return score_column(self.score_batch, text)


def isotonic_curve(
    row_counts: np.ndarray, score_sums: np.ndarray, label_sums: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit isotonic regression to binned scores by pooling adjacent violators, and return its knots and values."""
    is_nonempty = row_counts > 0
    if not is_nonempty.any():
        return np.zeros(1), np.full(1, 0.5)
    pools: list[np.ndarray] = []
    for pool in np.column_stack([label_sums, row_counts, np.ones(len(row_counts))])[
        is_nonempty
    ]:
        while pools and pools[-1][0] * pool[1] >= pool[0] * pools[-1][1]:
            pool = pool + pools.pop()
        pools.append(pool)
    pool_label_sums, pool_weights, bins_per_pool = np.transpose(pools)
    return score_sums[is_nonempty] / row_counts[is_nonempty], np.repeat(
        pool_label_sums / pool_weights, bins_per_pool.astype(int)
    )


def _compute_statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        statistics = np.vstack(
            [text_statistics(texts) for texts in cache_sized_slices(batch["text"])]
        )
        offsets = np.arange(len(batch) + 1) * len(STATISTICS)
        yield pa.record_batch(
            {"statistics": pack_binary(statistics, offsets), "label": batch["label"]}
        )


def _iter_minibatches(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    statistics = unpack_binary(batch["statistics"], np.float64)[0].reshape(
        -1, len(STATISTICS)
    )
    for start in range(0, len(batch), _ROWS_PER_BATCH):
        yield statistics[start : start + _ROWS_PER_BATCH], batch["label"][
            start : start + _ROWS_PER_BATCH
        ].to_numpy()


def _mean_and_std(stats_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return each statistic's mean and std. The std is floored to avoid amplifying near-constant statistics."""

    def accumulate(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        for statistics, _ in _iter_minibatches(batch):
            acc += np.concatenate(
                [(statistics**power).sum(axis=0) for power in range(3)]
            )

    counts, sums, sums_of_squares = sum_over_partitions(
        stats_df, 3 * len(STATISTICS), accumulate
    ).reshape(3, -1)
    mean = sums / np.maximum(counts, 1)
    mean_square = sums_of_squares / np.maximum(counts, 1)
    return mean, np.sqrt(np.maximum(mean_square - mean**2, 0.05**2))


def _normal_equations(
    stats_df: DataFrame, fourier: FourierMap
) -> tuple[np.ndarray, np.ndarray]:
    dim = len(fourier.phases) + 1

    def accumulate(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        for statistics, labels in _iter_minibatches(batch):
            features = fourier(statistics)
            acc += np.vstack([features.T @ features, labels @ features]).ravel()

    sums = sum_over_partitions(stats_df, (dim + 1) * dim, accumulate).reshape(
        dim + 1, dim
    )
    return sums[:-1], sums[-1]


def _score_bins(
    stats_df: DataFrame,
    fourier: FourierMap,
    gram_inverse: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Bin rows by leave-one-out score and return the row count, score sum and label sum of each bin."""
    num_bins = len(_BIN_EDGES) + 1

    def accumulate(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        for statistics, labels in _iter_minibatches(batch):
            features = fourier(statistics)
            leverage = ((features @ gram_inverse) * features).sum(axis=1)
            loo_scores = (features @ weights - leverage * labels) / (1 - leverage)
            bin_idx = np.searchsorted(_BIN_EDGES, loo_scores)
            acc += np.concatenate(
                [
                    np.bincount(bin_idx, values, num_bins)
                    for values in (None, loo_scores, labels)
                ]
            )

    return sum_over_partitions(stats_df, 3 * num_bins, accumulate).reshape(3, num_bins)


def train_quality(
    examples: DataFrame,
    *,
    features: int = FOURIER_FEATURES,
    bandwidth: float = 1.5,
    penalty: float = 0.03,
    seed: int = DEFAULT_SEED,
) -> QualityModel:
    """Train a model on all rows of `text` and `label` (1 for high quality), as returned by `labelled_texts`.

    The kernel width is `bandwidth` times the typical distance of a document from the mean. Examples are not
    deduplicated. With a single class the model always predicts that label; with no examples it predicts 0.5.
    """
    with workspace(examples.sparkSession, "quality") as scratch:
        stats_df = scratch.store(
            examples.mapInArrow(_compute_statistics, "statistics binary, label int"),
            "statistics",
        )
        mean, std = _mean_and_std(stats_df)
        fourier = FourierMap.draw(
            mean, bandwidth * np.sqrt(len(STATISTICS)) * std, features, seed
        )
        gram, moments = _normal_equations(stats_df, fourier)
        # Avoid `linalg.inv`: it deadlocks on some OpenBLAS builds after a fork, such as the one that launches the JVM.
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        gram_inverse = (
            eigenvectors / (np.maximum(eigenvalues, 0) + penalty) @ eigenvectors.T
        )
        weights = gram_inverse @ moments
        return QualityModel(
            fourier,
            weights,
            *isotonic_curve(*_score_bins(stats_df, fourier, gram_inverse, weights)),
        )
