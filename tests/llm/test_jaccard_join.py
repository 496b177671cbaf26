"""Test the R-tree, signatures and end-to-end Jaccard join against brute-force pairwise comparison."""

from __future__ import annotations

import itertools
from fractions import Fraction

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_documents_sql,
    collect_ordered_by_id,
    make_documents_df,
    replace_random_words,
    generate_text,
    split_words,
)
from tierscope.llm import jaccard_join, jobs
from tierscope.llm.count_tree import CountTree, meets_jaccard_threshold
from tierscope.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
    find_similar_pairs,
)
from tierscope.llm.shingles import compute_signatures
from tierscope.llm.statements import NEAR_DUPLICATES


def get_shingles(text: str | None, width: int) -> frozenset:
    words = split_words(text, lower=True)
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_links(
    texts: list, config: SimilarityConfig
) -> dict[tuple[int, int], float]:
    shingles = [get_shingles(text, config.shingle_words) for text in texts]
    pairs = [
        (a, b)
        for a, b in itertools.combinations(range(len(shingles)), 2)
        if shingles[a] & shingles[b]
    ]
    similarities = {
        (a, b): Fraction(len(shingles[a] & shingles[b]), len(shingles[a] | shingles[b]))
        for a, b in pairs
    }
    return {
        pair: float(value)
        for pair, value in similarities.items()
        if value >= config.fraction
    }


def brute_force_components(node_count: int, edges) -> list[int]:
    component_ids = list(range(node_count))
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def generate_overlapping_texts() -> list:
    """Generate texts with varying degrees of overlap.

    Includes exact duplicates, near duplicates above and below the similarity thresholds,
    a chain of successive edits, and texts that share a passage.
    """
    original = generate_text(120, "crowd")
    passage = generate_text(60, "passage")
    edit_chain = [generate_text(200, "chain")]
    for step in range(12):
        edit_chain.append(replace_random_words(edit_chain[-1], 2, step))
    near_duplicates = [
        replace_random_words(original, 1 + seed % 4, seed) for seed in range(50)
    ]
    shared_passage_texts = [
        f"{passage} {generate_text(seed, seed)}" for seed in range(25)
    ]
    return [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "one two",
        *near_duplicates,
        *near_duplicates[:5],
        *edit_chain,
        *shared_passage_texts,
    ]


def test_count_tree_yields_exactly_the_pairs_whose_upper_bound_meets_threshold():
    rng = np.random.default_rng(0)
    threshold = Fraction(3, 4)
    points = rng.poisson(rng.uniform(1, 12, (700, 1)), (700, 8)) + 1
    blocks = rng.choice([5, -2, 9, 9, 9], 700)
    overlap_bound = np.minimum(points[:, None], points).sum(axis=2)
    sizes = points.sum(axis=1)
    expected = np.triu(
        meets_jaccard_threshold(overlap_bound, sizes[:, None] + sizes, threshold)
        & (blocks[:, None] == blocks),
        1,
    )
    batches = CountTree(points, blocks).candidate_pairs(threshold)
    actual = sorted(
        sorted(pair)
        for left, right in batches
        for pair in zip(left.tolist(), right.tolist())
    )
    assert actual and actual == np.argwhere(expected).tolist()


@pytest.mark.parametrize(
    "threshold", [Fraction(3, 10), Fraction(4, 5), Fraction(9, 10), Fraction(1)]
)
@pytest.mark.parametrize("hash_bits", [64, 20])
def test_sets_at_threshold_boundary_share_a_signature(threshold, hash_bits):
    rng = np.random.default_rng(0)
    for intersection_size in list(range(1, 120)) * 3:
        difference_size = int(intersection_size / threshold) - intersection_size
        tokens = rng.permutation(
            np.unique(rng.integers(0, 2**hash_bits, 2_000, np.uint64))
        )[: intersection_size + difference_size]
        split_index = rng.integers(difference_size + 1)
        pair = np.sort(tokens[: intersection_size + split_index]), np.sort(
            tokens[split_index:]
        )
        assert len(
            np.intersect1d(
                *[
                    compute_signatures(token_set, token_set % 3 > 0, threshold)
                    for token_set in pair
                ]
            )
        )


@pytest.mark.parametrize(
    "rule",
    [
        SimilarityConfig(),
        SimilarityConfig(3, 0.9, max_bucket=6, page_documents=5),
        SimilarityConfig(2, 0.6, 8, 20, 16),
    ],
    ids=str,
)
def test_groups_match_brute_force_regardless_of_partitioning(spark_at_scale, rule):
    texts = generate_overlapping_texts()
    groups_df = near_duplicate_groups(make_documents_df(spark_at_scale, texts), rule)
    assert collect_ordered_by_id(groups_df, "component_id") == brute_force_components(
        len(texts), brute_force_links(texts, rule)
    )
    assert collect_ordered_by_id(groups_df, "n_shingles") == [
        len(get_shingles(text, rule.shingle_words)) for text in texts
    ]


def test_similar_pairs_and_members_preserve_all_edges(spark):
    texts = generate_overlapping_texts()
    config = SimilarityConfig(3, 0.85, max_bucket=10, page_documents=8)
    edges, members = find_similar_pairs(make_documents_df(spark, texts), config)
    expected = brute_force_links(texts, config)
    representative_ids = brute_force_components(
        len(texts), [pair for pair, similarity in expected.items() if similarity == 1]
    )
    assert collect_ordered_by_id(members, "representative_id") == representative_ids
    representative_edges = [
        (a, b, value)
        for (a, b), value in expected.items()
        if (representative_ids[a], representative_ids[b]) == (a, b)
    ]
    assert sorted(edges.collect()) == representative_edges


def test_threshold_is_inclusive_and_lowest_id_is_kept(spark):
    words = [f"w{number}" for number in range(12)]
    texts = [
        " ".join(words),
        " ".join(words[:11]),
        " ".join(words[2:]),
        generate_text(30_000, 1),
        generate_text(29_000, 1),
        None,
        None,
    ]
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, texts, ids=[7, 3, 5, 9, 8, 1, 2]),
        SimilarityConfig(3, 0.9),
    )
    assert collect_ordered_by_id(deduplicated_df, "doc_id") == [1, 2, 3, 5, 8]


def test_large_near_duplicate_group_avoids_quadratic_edge_count(spark, monkeypatch):
    original = generate_text(150, 1)
    edge_counts = []
    original_connected_components = jaccard_join.connected_components

    def connected_components_spy(edges):
        edge_counts.append(edges.select("a", "b").distinct().count())
        return original_connected_components(edges)

    monkeypatch.setattr(jaccard_join, "connected_components", connected_components_spy)
    groups_df = near_duplicate_groups(
        make_documents_df(
            spark, [replace_random_words(original, 1, seed) for seed in range(2_000)]
        )
    )
    assert groups_df.select("component_id", "group_size").distinct().collect() == [
        (0, 2_000)
    ]
    assert max(edge_counts) < 10 * 2_000


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_job_matches_reference_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    documents = jobs.read_table(spark, data_dir, "documents")
    assert_matches_documents_sql(
        jobs.near_duplicates(spark, data_dir), documents, NEAR_DUPLICATES
    )
