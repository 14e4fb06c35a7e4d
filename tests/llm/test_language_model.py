"""Tests for the hidden Markov model and unigram counts against brute-force references."""

import math
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from flightlake.llm import queries
from flightlake.llm.hidden_markov import SYMBOL_TYPE, HiddenMarkovModel, baum_welch
from flightlake.llm.language_model import score_documents, train_language_model
from tests.comparison import assert_rows_equal
from tests.llm.corpus import create_documents_df, make_edge_case_rows, load_sample_texts
from tests.made_up import create_df

SEQUENCES = [[0, 3, 1], [2], [1, 1, 0, 3, 2], [3, 0, 1]]


def flatten_sequences(sequences: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate(sequences).astype(SYMBOL_TYPE), np.array(
        list(map(len, sequences))
    )


def compute_reference_scores(
    rows: list[tuple], train_texts: list[str | None]
) -> list[tuple]:
    """Return the expected ``(doc_id, n_tokens, n_known, base_score)`` for each row."""

    def tokenize(text: str | None) -> list:
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(token for text in train_texts for token in tokenize(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    doc_token_freqs = [
        (doc_id, [counts[token] for token in tokenize(text)]) for doc_id, text in rows
    ]
    return [
        (
            doc_id,
            len(freqs),
            sum(map(bool, freqs)),
            sum(math.log10((freq + 0.5) / smoothed_total) for freq in freqs),
        )
        for doc_id, freqs in doc_token_freqs
    ]


def test_likelihoods_and_expected_counts_match_sums_over_all_paths():
    dirichlet = np.random.default_rng(0).dirichlet
    hmm = HiddenMarkovModel(
        dirichlet([1] * 3), dirichlet([1] * 3, 3), dirichlet([1] * 4, 3).T
    )
    likelihoods, counts = [], np.zeros((8, 3))
    for symbols in SEQUENCES:
        weighted_counts = np.zeros_like(counts)
        for path in product(range(3), repeat=len(symbols)):
            cells = [
                (0, path[0]),
                *(
                    (1 + from_state, to_state)
                    for from_state, to_state in pairwise(path)
                ),
            ]
            cells += [(4 + symbol, state) for symbol, state in zip(symbols, path)]
            indices = tuple(np.array(cells).T)
            path_prob = np.vstack([hmm.start, hmm.transition, hmm.emission])[
                indices
            ].prod()
            np.add.at(weighted_counts, indices, path_prob)
        likelihoods.append(weighted_counts[0].sum())
        counts += weighted_counts / weighted_counts[0].sum()
    assert hmm.log10_likelihood(*flatten_sequences(SEQUENCES)) == pytest.approx(
        np.log10(likelihoods)
    )
    assert hmm.expected_counts(*flatten_sequences(SEQUENCES)) == pytest.approx(counts)


def test_long_sequence_does_not_underflow():
    uniform_hmm = HiddenMarkovModel(
        np.full(2, 0.5), np.full((2, 2), 0.5), np.full((10, 2), 0.1)
    )
    assert uniform_hmm.log10_likelihood(
        *flatten_sequences([[3] * 20_000])
    ) == pytest.approx([-20_000])


def test_training_increases_likelihood_regardless_of_partitioning(spark):
    rng = np.random.default_rng(1)
    sequences = [
        rng.integers(3 * (n % 2), 3 * (n % 2) + 3, 50).tolist() for n in range(40)
    ]
    sequences_df = create_df(
        spark,
        "symbols binary",
        [(flatten_sequences([seq])[0].tobytes(),) for seq in sequences],
    )

    def train_and_score(num_partitions: int, iterations: int) -> float:
        hmm = baum_welch(
            sequences_df.repartition(num_partitions), np.full(6, 1 / 6), 2, iterations
        )
        return hmm.log10_likelihood(*flatten_sequences(sequences)).sum()

    single_iteration_score = train_and_score(1, 1)
    assert train_and_score(1, 0) < single_iteration_score < train_and_score(3, 3)
    assert train_and_score(3, 1) == pytest.approx(single_iteration_score)


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    texts = load_sample_texts(sample_dir)
    scores = queries.language_model_scores(spark, sample_dir).toArrow()
    rows = scores.to_pylist()
    train_texts = [texts[row["doc_id"]] for row in rows if not row["held_out"]]
    baseline_scores = scores.select(["doc_id", "n_tokens", "n_known", "base_score"])
    assert_rows_equal(
        baseline_scores, compute_reference_scores(list(texts.items()), train_texts)
    )
    assert rows[0]["train_tokens"] == sum(
        row["n_tokens"] for row in rows if not row["held_out"]
    )
    assert (
        np.mean(
            [row["base_score"] < row["score"] < 0 for row in rows if row["held_out"]]
        )
        > 0.9
    )


def test_edge_case_scores_match_for_broadcast_and_joined_counts(large_spark):
    train_rows = [*make_edge_case_rows()[::2], (9, "A a a b b")]
    docs_df = create_documents_df(large_spark, make_edge_case_rows())
    train_df = create_documents_df(large_spark, train_rows)
    broadcast_scores, join_scores = (
        score_documents(
            docs_df, train_language_model(train_df, 2, 1, 2, lexicon_size)
        ).toArrow()
        for lexicon_size in (10_000, 2)
    )
    assert_rows_equal(broadcast_scores, join_scores)
    assert_rows_equal(
        join_scores.drop_columns("score"),
        compute_reference_scores(
            make_edge_case_rows(), [text for _, text in train_rows]
        ),
    )


def test_model_trained_on_empty_corpus_can_score_documents(spark):
    model = train_language_model(create_documents_df(spark), iterations=1)
    assert_rows_equal(score_documents(create_documents_df(spark), model), [])
    (row,) = score_documents(create_documents_df(spark, [(1, "a b")]), model).collect()
    assert row[:4] == pytest.approx((1, 3, 0, 0.0)) and -20 < row.score < 0
