import math
import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelrisk.llm import hmm
from panelrisk.llm.hmm import Hmm
from panelrisk.llm.language_model import LanguageModel, TrainingConfig, fit_and_score
from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    tokenize_lowercase,
)

TRAIN_FILTER = "doc_id % 5 != 1"


def make_random_hmm(n_states, n_symbols):
    rng = np.random.default_rng(1)
    start = rng.dirichlet([1] * n_states)
    transition = rng.dirichlet([1] * n_states, n_states)
    return Hmm(start, transition, rng.dirichlet([1] * n_symbols, n_states).T)


def brute_force_e_step(model, sequences):
    """Compute log10 likelihoods and expected counts by enumerating every hidden state path."""
    log_likelihoods = []
    counts = Hmm(*map(np.zeros_like, model))
    for symbols in sequences:
        paths = list(product(range(len(model.start)), repeat=len(symbols)))
        joint_probs = [
            model.start[path[0]]
            * math.prod(model.transition[state_pair] for state_pair in pairwise(path))
            * model.emission[symbols, path].prod()
            for path in paths
        ]
        log_likelihoods.append(math.log10(sum(joint_probs)))
        for path, posterior in zip(paths, np.divide(joint_probs, sum(joint_probs))):
            counts.start[path[0]] += posterior
            np.add.at(counts.emission, (symbols, path), posterior)
            for state_pair in pairwise(path):
                counts.transition[state_pair] += posterior
    return log_likelihoods, counts


def generate_topic_texts(count):
    """Generate texts that each use one of three vocabularies, which an HMM can learn but a unigram model cannot."""
    rng = random.Random(3)
    return [
        " ".join(f"{'abc'[i % 3]}{int(rng.paretovariate(0.7))}" for _ in range(40))
        for i in range(count)
    ]


@pytest.mark.parametrize("lane_length", [1, 2, 3, 100])
def test_forward_backward_matches_brute_force(monkeypatch, lane_length):
    monkeypatch.setattr(hmm, "LANE_LENGTH", lane_length)
    model = make_random_hmm(3, 4)
    sequences = [[2], [0, 1, 3, 3, 2, 0, 1], [1, 1], [3, 0, 2, 1, 0, 0], [0, 2, 2]]
    batch = np.concatenate(sequences), np.array([len(symbols) for symbols in sequences])
    log_likelihoods, counts = brute_force_e_step(model, sequences)
    np.testing.assert_allclose(hmm.log10_likelihoods(model, *batch), log_likelihoods)
    np.testing.assert_allclose(
        np.vstack(hmm.expected_counts(model, *batch)), np.vstack(counts)
    )


def test_long_sequence_does_not_underflow():
    model, size = make_random_hmm(4, 500), 300_000
    batch = np.random.default_rng(2).integers(500, size=size), np.array([size])
    assert -4 * size < hmm.log10_likelihoods(model, *batch)[0] < -2 * size
    np.testing.assert_allclose(
        [counts.sum() for counts in hmm.expected_counts(model, *batch)],
        [1, size - 1, size],
    )


def test_single_state_model_matches_unigram_model(spark):
    texts = [
        *generate_topic_texts(40),
        *EDGE_CASE_TEXTS,
        " ".join(generate_topic_texts(2_000)),
    ]
    sequences = [[*tokenize_lowercase(text), None] for text in texts]
    counts = Counter(
        token
        for doc_id, tokens in enumerate(sequences)
        if doc_id % 5 != 1
        for token in tokens
    )
    expected = []
    for doc_id, tokens in enumerate(sequences):
        score = sum(math.log10(counts[token] + 0.5) for token in tokens)
        score -= len(tokens) * math.log10(counts.total() + 0.5 * (len(counts) + 1))
        n_in_vocab = sum(token in counts for token in tokens)
        expected.append(
            (
                doc_id,
                doc_id % 5 != 1,
                len(tokens),
                n_in_vocab,
                counts.total(),
                score,
                score,
            )
        )
    config = TrainingConfig(states=1, common_tokens=10, ending_classes=7, passes=1)
    assert_rows_equal(
        fit_and_score(documents(spark, texts), F.expr(TRAIN_FILTER), config)[1],
        expected,
    )


def test_hmm_outperforms_unigram_and_is_invariant_to_partitioning(spark, tmp_path):
    texts = generate_topic_texts(300)
    model, scores = fit_and_score(documents(spark, texts), F.expr(TRAIN_FILTER))
    assert all(
        row.score > row.unigram_score + 5
        for row in scores.filter("not trains").collect()
    )
    assert_rows_equal(
        fit_and_score(documents(spark, texts, 1), F.expr(TRAIN_FILTER))[1],
        scores.collect(),
    )
    model.save(tmp_path)
    rescored = LanguageModel.load(spark, tmp_path).score(documents(spark, texts[:20]))
    assert collect_by_doc_id(rescored, "score") == pytest.approx(
        collect_by_doc_id(scores.filter("doc_id < 20"), "score")
    )


def test_empty_training_set_gives_zero_log_likelihood(spark):
    _, scores = fit_and_score(
        documents(spark, ["a b", None]), F.lit(None), TrainingConfig(passes=1)
    )
    assert_rows_equal(
        scores, [(0, False, 3, 0, 0, 0.0, 0.0), (1, False, 1, 0, 0, 0.0, 0.0)]
    )
