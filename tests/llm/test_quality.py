"""Test the quality classifier on held-out labels and edge-case rows."""

import math

import numpy as np
import pyarrow as pa
import pytest

from flightlake.llm import queries
from flightlake.llm.boosting import BoostingParams, fit_forest
from flightlake.llm.quality import filter_by_quality, quality_score, train_quality_model
from flightlake.llm.text_statistics import text_statistics
from tests.comparison import assert_rows_equal
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text
from tests.made_up import create_df

LABELS_SCHEMA = "doc_id long, quality int"


def test_forest_learns_interaction_and_vectorized_prediction_matches_tree_traversal():
    features = np.random.default_rng(0).normal(size=(3_000, 4))
    labels = ((features[:, 0] > 0.3) != (features[:, 2] > -0.2)).astype(float)
    forest = fit_forest(
        features[:2_000], labels[:2_000], BoostingParams(trees=30, feature_share=1)
    )
    assert (
        np.mean((forest.probability(features[2_000:]) >= 0.5) == labels[2_000:]) > 0.98
    )

    def traverse_tree(row: np.ndarray, tree: int, node: int = 0) -> float:
        if node >= forest.features.shape[1]:
            return forest.leaves[tree, node - forest.features.shape[1]]
        go_right = row[forest.features[tree, node]] > forest.thresholds[tree, node]
        return traverse_tree(row, tree, 2 * node + 1 + go_right)

    margins = [
        forest.bias + sum(traverse_tree(row, tree) for tree in range(30))
        for row in features[:50]
    ]
    assert forest.probability(features[:50]) == pytest.approx(
        [1 / (1 + math.exp(-m)) for m in margins]
    )


def test_text_statistics_for_known_example_and_empty_text():
    statistics = text_statistics(pa.array(["Aa bb.\nAa bb.\n#1", ""]))
    expected = {
        "bytes": 16,
        "words": 5,
        "upper_case_share": 2 / 16,
        "symbol_share": 1 / 16,
        "mean_word_bytes": 12 / 5,
        "repeated_word_share": 2 / 5,
        "top_word_share": 2 / 5,
        "sentence_line_share": 2 / 3,
        "repeated_line_share": 1 / 3,
    }
    assert {name: statistics[name][0] for name in expected} == pytest.approx(expected)
    assert all(statistics[name][1] == 0 for name in expected)


def test_held_out_recall_is_high_for_both_classes(spark, sample_dir):
    labels_df = queries.read_table(spark, sample_dir, "labels")
    rows = (
        queries.quality_scores(spark, sample_dir)
        .join(labels_df, "doc_id", "left")
        .collect()
    )
    assert len(rows) == queries.read_documents(spark, sample_dir).count()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    for quality in (0, 1):
        predictions = [
            row.predicted for row in rows if row.held_out and row.quality == quality
        ]
        assert predictions.count(quality) / len(predictions) >= 0.9


def test_filters_spam_and_handles_edge_case_rows_and_labels(spark):
    # Documents with even IDs are synthetic spam.
    texts = [
        (n, generate_text(n, 40) if n % 2 else "BUY!! $$$ " * n)
        for n in range(100, 160)
    ]
    labels = [(n, n % 2) for n, _ in texts[:40]] + [
        (None, 1),
        (1, None),
        (8, 1),
        (8, 0),
        (99, 1),
    ]
    docs_df = create_documents_df(spark, texts + make_edge_case_rows())
    model = train_quality_model(
        docs_df, create_df(spark, LABELS_SCHEMA, labels), max_rows=30
    )

    held_out_df = create_documents_df(spark, texts[40:])
    assert_rows_equal(
        filter_by_quality(held_out_df, model), held_out_df.filter("doc_id % 2 = 1")
    )
    scores = docs_df.select("doc_id", quality_score(model)).collect()
    assert all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[1] == dict(scores)[2]


def test_score_defaults_to_one_half_without_labels(spark):
    model = train_quality_model(
        create_documents_df(spark), create_df(spark, LABELS_SCHEMA)
    )
    assert_rows_equal(
        create_documents_df(spark, [(1, "a")]).select(quality_score(model)), [(0.5,)]
    )
    assert_rows_equal(filter_by_quality(create_documents_df(spark), model), [])
