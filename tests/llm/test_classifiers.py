"""Tests for the toxicity and quality classifiers, using synthetic texts with rule-based labels."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from orderlake.llm.quality import FourierMap, isotonic_curve, train_quality
from orderlake.llm.text_statistics import STATISTICS, text_statistics
from orderlake.llm.toxicity import drop_toxic, train_toxicity
from orderlake.llm.training import labelled_texts
from tests.llm.samples import (
    CLASHING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    documents,
    make_text,
    to_multiset,
    words,
)


def examples(spark, rows):
    return spark.createDataFrame(rows, "text string, label int")


def scores(spark, model, texts) -> list[float]:
    scored_df = documents(spark, list(enumerate(texts))).select(
        "doc_id", model.score("text")
    )
    return [score for _, score in sorted(scored_df.collect())]


def test_labelled_texts_ignores_invalid_labels(spark):
    label_rows = [
        (1, 0),
        (2, 1),
        (2, 1),
        (3, 0),
        (3, 1),
        (4, None),
        (5, 7),
        (None, 1),
        (99, 1),
    ]
    df = documents(
        spark, [(1, None), (2, "b"), (3, "c"), (4, "d"), (5, "e"), (None, "f")]
    )
    labelled_df = labelled_texts(
        df, spark.createDataFrame(label_rows, "doc_id long, toxic int"), "toxic"
    )
    assert to_multiset(labelled_df) == to_multiset([("", 0), ("b", 1), ("c", 1)])


def test_detects_toxicity_in_unseen_inflections_and_at_end_of_long_text(spark):
    # "grubzy" is a placeholder for a toxic word.
    toxic_rows = [
        (
            f"{make_text(seed, 20)} grubzy{words(seed, 1)[0]} {make_text(500 + seed, 20)}",
            1,
        )
        for seed in range(60)
    ]
    clean_rows = [(make_text(1000 + seed, 40), 0) for seed in range(400)]
    model = train_toxicity(examples(spark, toxic_rows + clean_rows), max_fit_rows=300)
    unseen_toxic_rows = [(1, "GRUBZYNESS"), (2, f"{make_text(2000, 5000)} grubzyx")]
    filtered_df = drop_toxic(
        documents(spark, unseen_toxic_rows + EDGE_CASE_DOCUMENTS), model
    )
    assert to_multiset(filtered_df) == to_multiset(
        (*row, *CLASHING_COLUMNS) for row in EDGE_CASE_DOCUMENTS
    )


def test_quality_model_separates_prose_from_menus_and_repeated_words(spark):
    def make_labelled_rows(seed: int) -> list[tuple[str, int]]:
        sentences = " ".join(
            f"{make_text(seed * 50 + i, 8).capitalize()}." for i in range(3 + seed % 9)
        )
        repeated_words = " ".join(
            word for word in words(seed, 4 + seed % 7) for _ in range(8)
        )
        return [
            (sentences, 1),
            (" | ".join(words(seed, 20 + seed % 40)), 0),
            (repeated_words, 0),
        ]

    model = train_quality(
        examples(
            spark,
            [row for seed in range(60) for row in make_labelled_rows(seed)] + [("", 0)],
        )
    )
    held_out, labels = zip(
        *(row for seed in range(100, 130) for row in make_labelled_rows(seed))
    )
    assert (
        tuple(int(score >= 0.7) for score in scores(spark, model, held_out)) == labels
    )
    edge_scores = scores(spark, model, [text for _, text in EDGE_CASE_DOCUMENTS])
    assert all(0 <= score <= 1 for score in edge_scores) and edge_scores[
        0
    ] == pytest.approx(edge_scores[1])


def test_empty_or_single_class_training_set_gives_constant_score(spark):
    texts = [None, make_text(1, 20)]
    single_class_df = examples(spark, [(make_text(seed, 9), 0) for seed in range(5)])
    assert scores(spark, train_quality(examples(spark, [])), texts) == [0.5, 0.5]
    assert scores(spark, train_quality(single_class_df), texts) == [0, 0]
    for train_df in (examples(spark, []), single_class_df):
        null_score, text_score = scores(spark, train_toxicity(train_df), texts)
        assert null_score == text_score < 0.5


def test_text_statistics_are_independent_of_batching():
    texts = ["", "Go go go go.", "go. | |\n\ngo. | |", " ", "x"]
    batch_stats = text_statistics(pa.array(texts))
    assert np.array_equal(
        batch_stats, np.vstack([text_statistics(pa.array([text])) for text in texts])
    )
    menu_stats = dict(zip(STATISTICS, batch_stats[2]))
    ratios = (
        menu_stats["words_without_letters"],
        menu_stats["doubled_words"],
        menu_stats["repeated_lines"],
    )
    assert ratios == pytest.approx((4 / 6, 2 / 6, 0.5))


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).standard_normal((20, 3))
    features = FourierMap.draw(np.zeros(3), np.full(3, 2.0), 20_000, 1)(points)[:, :-1]
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 8)
    assert np.abs(features @ features.T - kernel).max() < 0.04


def test_isotonic_calibration_pools_adjacent_violators():
    knots, values = isotonic_curve(
        *np.array([[2.0, 0, 1, 3, 2], [0, 0, 1, 6, 6], [0, 0, 1, 1, 2]])
    )
    assert (knots.tolist(), values.tolist()) == ([0, 1, 2, 3], [0, 0.5, 0.5, 1])
