"""Test the Pitman-Yor sampler against the exact posterior and the model's scores against direct counts."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter
from fractions import Fraction
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_matches_documents_sql,
    collect_ordered_by_id,
    make_documents_df,
    generate_words,
)
from tierscope.llm import jobs, lm_scoring
from tierscope.llm.lm_scoring import score_with_language_model
from tierscope.llm.restaurants import (
    CELL,
    Predictor,
    Prior,
    Sampler,
    Seating,
    StirlingRatio,
    build_cell_records,
    extract_live_nodes,
)
from tierscope.llm.scratch import ScratchTables
from tierscope.llm.shards import Inbox, map_shards
from tierscope.llm.statements import UNIGRAM_SCORES


@cache
def seatings(customers: int, tables: int, discount: Fraction) -> Fraction:
    """Return the generalized Stirling number: the total weight of all seatings of `customers` at `tables`."""
    if not 0 < tables <= customers:
        return Fraction(customers == tables)
    existing_table_weight = (customers - 1 - discount * tables) * seatings(
        customers - 1, tables, discount
    )
    return seatings(customers - 1, tables - 1, discount) + existing_table_weight


@pytest.mark.parametrize(
    "customers, tolerance", [(2, 1e-9), (7, 1e-9), (128, 1e-9), (160, 0.02)]
)
def test_stirling_ratios_match_recurrence(customers, tolerance):
    discount = Fraction(4, 5)
    tables = np.arange(1, customers + 1)
    expected = [
        float(seatings(customers, t - 1, discount) / seatings(customers, t, discount))
        for t in tables.tolist()
    ]
    assert StirlingRatio(0.8)(np.full(customers, customers), tables) == pytest.approx(
        expected, rel=tolerance
    )


def test_sampled_table_counts_match_exact_posterior():
    discount = Fraction(1, 2)
    strength = 2
    base_prob = Fraction(1, 3)
    num_tokens = 4

    def table_count_prob(customers: int, tables: int) -> Fraction:
        new_table_weight = math.prod(strength + discount * i for i in range(tables))
        return (
            seatings(customers, tables, discount)
            * new_table_weight
            / math.prod(range(strength, strength + customers))
        )

    weights = {
        (root, child): table_count_prob(num_tokens, child)
        * table_count_prob(child, root)
        * base_prob**root
        for child in range(1, num_tokens + 1)
        for root in range(1, child + 1)
    }
    # Each hierarchy of one root and one child restaurant is an independent Markov chain.
    num_chains = 20_000
    cells = np.zeros(2 * num_chains, CELL)
    cells["restaurant"], cells["depth"][num_chains:], cells["tokens"][num_chains:] = (
        np.arange(2 * num_chains),
        1,
        num_tokens,
    )
    cells["parent_step"][num_chains + 1 :] = 1
    empty_shared_counts = np.zeros(
        0, [("customers", "i8"), ("tables", "i8"), ("first", "?")]
    )
    sampler = Sampler(
        Seating(cells),
        np.zeros(0, int),
        empty_shared_counts,
        Prior((0.5, 0.5), (2.0, 2.0)),
        float(base_prob),
    )
    rng = np.random.default_rng(0)
    for _ in range(25):
        sampler.sweep(rng)
    tables = sampler.finish()[1]
    state_counts = Counter(
        zip(tables[:num_chains].tolist(), tables[num_chains : 2 * num_chains].tolist())
    )
    assert set(state_counts) <= set(weights)
    for state, weight in weights.items():
        assert state_counts[state] / num_chains == pytest.approx(
            float(weight / sum(weights.values())), abs=0.01
        )


def test_scores_match_hand_computed_values_for_deterministic_seating(spark):
    scored_df = score_with_language_model(
        make_documents_df(spark, ["A b", "a unseen", None]),
        F.col("doc_id") == 0,
        Prior((0.5, 0.5), (1.0, 1.0)),
    )
    # The vocabulary has three tokens seen once each, plus one entry for all out-of-vocabulary words.
    p_known = (0.5 + 2.5 / 4) / 4
    p_unseen = 2.5 / 4 / 4
    expected = [
        ((0.5 + 1.5 * p_known) / 2) ** 3,
        (0.5 + 1.5 * p_known) / 2 * 0.75 * p_unseen * p_known,
        0.75 * p_known,
    ]
    assert collect_ordered_by_id(scored_df, "score") == pytest.approx(
        [math.log10(prob) for prob in expected]
    )
    assert collect_ordered_by_id(scored_df, "perplexity")[2] == pytest.approx(
        1 / expected[2]
    )
    assert collect_ordered_by_id(scored_df, "n_known") == [3, 2, 1]


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_counts_and_base_scores_match_reference_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    documents_df = jobs.read_table(spark, data_dir, "documents")
    scored_df = jobs.language_model_scores(spark, data_dir)
    flagged_df = documents_df.withColumn(
        "held_out", F.expr("crc32(string(doc_id)) % 7 = 2")
    )
    assert_matches_documents_sql(
        scored_df.drop("score", "perplexity"), flagged_df, UNIGRAM_SCORES
    )
    assert all(
        -math.inf < score < 0 for score in collect_ordered_by_id(scored_df, "score")
    )


def generate_trigram_text(seed: int) -> str:
    """Generate synthetic text in which each two-word context has two possible next words."""
    vocabulary = sorted(set(generate_words(14, "vocabulary")))
    rng = random.Random(seed)
    words = ["", ""]
    for _ in range(80):
        words.append(
            rng.choice(random.Random(" ".join(words[-2:])).sample(vocabulary, 2))
        )
    return " ".join(words)


def test_held_out_perplexity_is_near_true_value_regardless_of_sharding(
    spark, monkeypatch
):
    documents_df = make_documents_df(
        spark,
        [generate_trigram_text(seed) for seed in range(150)] + ["spam ham " * 40] * 75,
    )

    def compute_perplexity(**options) -> float:
        scored_df = score_with_language_model(
            documents_df, F.col("doc_id") >= 20, **options
        ).filter("doc_id < 20")
        return 10 ** scored_df.select(-F.sum("score") / F.sum("n_tokens")).first()[0]

    baseline_perplexity = compute_perplexity()
    assert (
        2
        < baseline_perplexity
        < 2.4
        < compute_perplexity(prior=Prior((0.6, 0.85), (100.0, 10.0))) / 2
    )
    monkeypatch.setattr(lm_scoring, "_LEAST_WAVE_BYTES", 100_000)
    assert compute_perplexity(shard_bytes=6_000) == pytest.approx(
        baseline_perplexity, rel=0.02
    )


def test_text_probabilities_sum_to_one(spark):
    rng = random.Random(0)
    train_texts = [" ".join(rng.choices("ab", k=rng.randint(0, 2))) for _ in range(600)]
    all_texts = [
        " ".join(words)
        for length in range(7)
        for words in itertools.product("ab?", repeat=length)
    ]
    scored_df = score_with_language_model(
        make_documents_df(spark, train_texts + all_texts),
        F.col("doc_id") < len(train_texts),
    )
    assert sum(
        10**score
        for score in collect_ordered_by_id(scored_df, "score")[len(train_texts) :]
    ) == pytest.approx(1, abs=0.02)


def test_skewed_bigram_is_balanced_across_shards(spark):
    texts = [" ".join(generate_words(60, seed)) + " spam" * 30 for seed in range(600)]
    input_df = make_documents_df(spark, texts).selectExpr(
        "doc_id AS key", "binary(text) AS data", "true AS training"
    )
    with ScratchTables() as scratch:
        layout = lm_scoring._plan_shard_layout(input_df, 10_000, scratch)
    shard_sizes = Counter()
    for batch in lm_scoring._partition_tokens(
        layout, range(layout.shards), 3, input_df.toArrow().to_batches()
    ):
        shard_sizes.update(
            {message["shard"]: len(message["payload"]) for message in batch.to_pylist()}
        )
    assert (
        layout.shards > 30
        and max(shard_sizes.values()) < 2 * shard_sizes.total() / layout.shards
    )


def make_inbox(payload: pa.BinaryScalar) -> Inbox:
    data = np.frombuffer(payload.as_py(), np.uint8)
    return Inbox(data, np.array([0]), np.array([len(data)]))


def make_single_shard_inbox(texts: list[str], held_out: int = 0) -> Inbox:
    """Build an inbox of trigram tokens from `texts`, excluding the first `held_out` texts from training."""
    keys = np.arange(len(texts))
    empty = np.zeros(0, np.uint64)
    batch = pa.record_batch(
        {
            "key": keys,
            "data": [text.encode() for text in texts],
            "training": keys >= held_out,
        }
    )
    [partitioned_batch] = lm_scoring._partition_tokens(
        lm_scoring._ShardLayout(1, [range(1)], empty, empty), range(1), 3, [batch]
    )
    return make_inbox(partitioned_batch["payload"][0])


def test_sampling_skips_cells_with_deterministic_seating():
    shard_state = lm_scoring._init_shard(
        1, 3, 0, make_single_shard_inbox(["a b c d e", "a b f"])
    )
    # The root keeps all six words and the end token. At deeper levels, only the first two words occur twice.
    assert Counter(
        make_inbox(shard_state["cells"][0]).unpacked(CELL)["depth"].tolist()
    ) == {0: 7, 1: 2, 2: 2}


def test_sampling_live_cells_and_all_cells_gives_identical_predictions():
    texts = [
        f"{generate_trigram_text(seed)} {' '.join(generate_words(400, seed))}"
        for seed in range(60)
    ]
    tokens = make_single_shard_inbox(texts, held_out=10).records(
        lm_scoring._token_dtype(3)
    )
    (depth, parent, restaurant, train_counts), _, shared, _ = lm_scoring._build_cells(
        tokens
    )
    live_mask, cells, singletons = extract_live_nodes(
        depth, parent, restaurant, train_counts, shared
    )
    empty_shared_counts = np.zeros(
        0, [("customers", "i8"), ("tables", "i8"), ("first", "?")]
    )

    def sample_and_predict(
        seating: Seating, node_mask: np.ndarray, num_sweeps: int
    ) -> list[float]:
        sampler = Sampler(
            seating, np.zeros(0, int), empty_shared_counts, Prior(), 0.001
        )
        rng = np.random.default_rng(0)
        for _ in range(num_sweeps):
            sampler.sweep(rng)
        predictor = Predictor(
            build_cell_records(depth, parent, restaurant, train_counts > 0),
            node_mask,
            Prior(),
            0.001,
        )
        return predictor.predict(seating).tolist()

    full_seating = Seating(
        build_cell_records(depth, parent, restaurant, train_counts * (depth == 2))
    )
    expected = sample_and_predict(full_seating, np.ones_like(live_mask), 5)
    assert len(cells) < len(depth) / 2
    assert sample_and_predict(Seating(cells, lone=singletons), live_mask, 0) != expected
    assert sample_and_predict(Seating(cells, lone=singletons), live_mask, 5) == expected


def test_map_shards_groups_shards_into_tasks_with_single_shuffle(spark):
    def read_note(shard: int, note: Inbox) -> pa.Table:
        return pa.table({"shard": [shard], "note": [note.data.tobytes().decode()]})

    shards = range(5, 5 + 8 * spark.sparkContext.defaultParallelism)
    columns = (
        "int(id) AS shard",
        "0 AS sender",
        "'note' AS name",
        "binary(string(id)) AS payload",
    )
    result_df = map_shards(
        read_note,
        "shard bigint, note string",
        shards,
        spark.range(shards.stop + 5).selectExpr(*columns),
    )
    rows_by_partition = [
        [tuple(row) for row in rows] for rows in result_df.rdd.glom().collect()
    ]
    assert rows_by_partition == [
        [(shard, str(shard)) for shard in range(start, start + 4)]
        for start in shards[::4]
    ]
    assert (
        "hashpartitioning"
        not in result_df._jdf.queryExecution().executedPlan().toString()
    )


def test_scores_are_zero_without_training_data(spark):
    scored_df = score_with_language_model(
        make_documents_df(spark, ["a b", ""]), F.lit(False)
    )
    assert scored_df.select(
        "n_known", "train_tokens", "base_score", "score"
    ).distinct().collect() == [(0, 0, 0.0, 0.0)]
