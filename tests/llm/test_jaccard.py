import random
from itertools import combinations

import pytest

from panelrisk.llm import jaccard, shingles
from panelrisk.llm.components import connected_components
from panelrisk.llm.jaccard import SimilarityConfig
from panelrisk.sources.scratch import ScratchDirectory
from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    tokenize_lowercase,
    generate_text,
    replaced,
    with_conflicting_columns,
    words,
)
from tests.rows import table


def shingle_set(text, width):
    tokens = tokenize_lowercase(text)
    return (
        {tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width + 1, 1))}
        if tokens
        else set()
    )


def brute_force_similar_pairs(texts, similarity):
    shingle_sets = [shingle_set(text, similarity.width) for text in texts]
    return {
        (a, b): len(x & y) / len(x | y)
        for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2)
        if x and 100 * len(x & y) >= similarity.percent * len(x | y)
    }


def find_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def generate_near_duplicates(seed):
    """Generate near-duplicate texts through successive small edits, so many pairs are near the similarity threshold."""
    rng, texts = random.Random(seed), []
    for group_id in range(12):
        variants = [
            words(generate_text(f"{seed} {group_id}", rng.choice([6, 14, 40, 90, 200])))
        ]
        for _ in range(rng.randrange(25)):
            edited = list(rng.choice(variants))
            for _ in range(rng.randrange(3)):
                pos = rng.choice([0, len(edited), rng.randrange(len(edited) + 1)])
                edited[pos : pos + rng.randrange(3)] = rng.choices(
                    ["x", "X", "y"], k=rng.randrange(3)
                )
            variants.append(edited)
        texts += [
            rng.choice(" \n").join(variant)
            + f" {generate_text('shared', 20)}" * (group_id % 3 == 0)
            for variant in variants
        ]
    rng.shuffle(texts)
    return [*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]


@pytest.fixture
def many_blocks(monkeypatch):
    monkeypatch.setattr(shingles, "BLOCK_BYTES", 5_000)
    monkeypatch.setattr(shingles, "SHINGLES_PER_SHARD", 1_000)


@pytest.mark.parametrize(
    ("seed", "similarity"),
    [(1, SimilarityConfig()), (2, SimilarityConfig(percent=55, width=2))],
)
def test_clusters_match_brute_force(spark, many_blocks, seed, similarity):
    texts = generate_near_duplicates(seed)
    roots = find_connected_components(
        range(len(texts)), brute_force_similar_pairs(texts, similarity)
    )
    expected = {
        doc_id: (len(shingle_set(text, similarity.width)), roots[doc_id])
        for doc_id, text in enumerate(texts)
    }
    clusters = jaccard.cluster_documents(documents(spark, texts), similarity)
    assert collect_by_doc_id(clusters, "n_shingles", "component_id") == expected


def test_pairs_match_brute_force(spark, many_blocks):
    base = words(generate_text(0, 14))
    boundary_texts = [" ".join(base), " ".join(base[:12]), " ".join(base[:11])]
    texts = [text or "" for text in [*boundary_texts, *generate_near_duplicates(3)]]
    pairs, membership = jaccard.similar_pairs(documents(spark, texts))
    canonical_ids = {doc_id: texts.index(text) for doc_id, text in enumerate(texts)}
    scores = brute_force_similar_pairs(texts, SimilarityConfig())
    assert scores[0, 1] == 0.8 and (0, 2) not in scores
    assert collect_by_doc_id(membership, "text_id") == canonical_ids
    assert_rows_equal(
        pairs,
        [
            (a, b, score)
            for (a, b), score in scores.items()
            if canonical_ids[a] == a and canonical_ids[b] == b
        ],
    )


def test_large_cluster_verifies_few_candidate_pairs(spark, monkeypatch):
    pair_counts = []
    original_verify = jaccard._GroupedJoin.verified

    def count_and_verify(join, pairs):
        pair_counts.append(pairs.count())
        return original_verify(join, pairs)

    monkeypatch.setattr(jaccard._GroupedJoin, "verified", count_and_verify)
    rng = random.Random(4)
    base = generate_text(0, 150)
    near_duplicates = [
        replaced(base, {rng.randrange(150): f"edit{rng.randrange(10)}"})
        for _ in range(2000)
    ]
    texts = [
        *near_duplicates,
        *[base] * 1000,
        generate_text(1, 200_000),
        generate_text(1, 199_000),
    ]
    clusters = collect_by_doc_id(
        jaccard.cluster_documents(documents(spark, texts)), "component_id"
    )
    assert clusters == {
        doc_id: 0 if doc_id < 3000 else 3000 for doc_id in range(len(texts))
    }
    assert sum(pair_counts) < 10 * len(near_duplicates)


def test_deduplication_keeps_one_row_per_component(spark):
    a, b, c = (generate_text(seed, 100) for seed in "abc")
    canonical_rows = [(3, a), (3, b), (None, c), (8, None), (9, "")]
    duplicate_rows = [
        (3, a),
        (5, a.upper()),
        (None, a),
        (4, replaced(b, {50: "other"})),
        (None, c),
        (8, None),
    ]
    result = jaccard.drop_near_duplicates(
        with_conflicting_columns(documents(spark, canonical_rows + duplicate_rows))
    )
    expected = with_conflicting_columns(documents(spark, canonical_rows))
    assert result.columns == expected.columns
    assert_rows_equal(result, expected.collect())


def test_connected_components_on_chains_and_random_graphs(spark):
    rng = random.Random(6)
    shuffled_nodes = rng.sample(range(1000, 1100), 100)
    edges = (
        [(i, i + 1) for i in range(100)]
        + list(zip(shuffled_nodes, shuffled_nodes[1:]))
        + [(7, 7)]
    )
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(200)
    ]
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    with ScratchDirectory(spark, "components") as scratch:
        components_df = connected_components(
            table(spark, "a long, b long", *edges), scratch
        )
        assert_rows_equal(
            components_df,
            [(node, root) for node, root in roots.items() if node != root],
        )
