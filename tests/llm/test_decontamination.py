"""Test SimHash fingerprints and the Hamming index against brute force, and detection of injected benchmark leaks."""

from __future__ import annotations

import math
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_benchmark_df,
    collect_ordered_by_id,
    make_documents_df,
    replace_random_words,
    generate_words,
    generate_text,
    table,
)
from tierscope.llm import jobs, simhash
from tierscope.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    mark_contamination,
)


def test_fingerprints_match_bitwise_majority_of_word_hashes(spark):
    words = generate_words(100, 1) + ["same"] * 100
    words_df = table(
        spark, [(1, words)], {"key": pa.int64(), "words": pa.list_(pa.string())}
    )
    hashes = words_df.select(
        F.transform("words", lambda word: F.xxhash64(word))
    ).first()[0]
    windows = (
        simhash.window_fingerprints(words_df, ["key"], [3, 12, 96])
        .filter("start + size <= 200")
        .collect()
    )
    assert len(windows) == 66 + 63 + 35
    for _, start, size, fingerprint in windows:
        bit_counts = [
            sum(value >> bit & 1 for value in hashes[start : start + size])
            for bit in range(64)
        ]
        assert fingerprint % 2**64 == sum(
            1 << bit for bit, count in enumerate(bit_counts) if 2 * count > size
        )


@pytest.mark.parametrize("radius", [0, 3, 7, 9])
def test_hamming_radius_search_matches_brute_force(spark, radius):
    rng = random.Random(radius)
    schema = {"size": pa.int32(), "fingerprint": pa.int64()}
    indexed = [rng.getrandbits(64) for _ in range(20)]
    probes = [
        value ^ sum(1 << bit for bit in rng.sample(range(64), n % 12))
        for value in indexed
        for n in range(60)
    ]
    items, windows = (
        table(spark, [(12, value - 2**63) for value in values], schema)
        for values in (indexed, probes)
    )
    matches = simhash.join_within_radius(
        windows, simhash.build_hamming_index(items, radius), radius
    ).collect()
    expected = {
        (probe, value)
        for probe in probes
        for value in indexed
        if (probe ^ value).bit_count() <= radius
    }
    assert {
        (row.fingerprint + 2**63, row.indexed + 2**63) for row in matches
    } == expected


def test_detects_items_across_lengths_and_offsets(spark_at_scale):
    items = [
        (length, generate_text(length, f"item {length}"))
        for length in [*range(5, 62), 97, 98, 400]
    ]
    cases = [(item_id, text, offset) for item_id, text in items for offset in range(3)]
    texts = [
        f"{generate_text(offset, item_id)} {text} {generate_text(offset * 20, -item_id)}"
        for item_id, text, offset in cases
    ]
    result = mark_contamination(
        make_documents_df(spark_at_scale, texts),
        make_benchmark_df(spark_at_scale, items),
    )
    assert collect_ordered_by_id(result, "leaks") == [
        [(item_id, 1.0, offset)] for item_id, _, offset in cases
    ]


def test_drops_reformatted_and_edited_leaks_and_keeps_clean_documents(spark):
    item = generate_text(90, "item")
    words = item.split()
    contaminated_texts = [
        item.upper(),
        "!!\n".join(words),
        f"{generate_text(50_000, 1)} {item}",
        *[replace_random_words(item, 2, n) for n in range(20)],
    ]
    clean_texts = [
        *EDGE_CASE_TEXTS,
        " ".join(words[:40]) + " " + generate_text(60, 2),
        " ".join(sorted(words)),
        generate_text(500, 3),
    ]
    benchmark = make_benchmark_df(spark, [(1, item), (2, None), (3, ""), (4, "one")])
    assert (
        collect_ordered_by_id(
            drop_contaminated(
                make_documents_df(spark, clean_texts + contaminated_texts), benchmark
            ),
            "text",
        )
        == clean_texts
    )


def test_common_shingles_have_lower_idf_weight(spark):
    items = [
        (1, "choose the best answer below apples pears"),
        (None, "choose the best answer below"),
    ]
    items += [(None, "choose the best answer below")]
    documents = make_documents_df(spark, ["choose the best answer below apples plums"])
    result = mark_contamination(
        documents, make_benchmark_df(spark, items), MatchConfig(threshold=0.5)
    )
    # The document contains the shingle shared by all three items and one of the two unique to item 1.
    expected_containment = (math.log(2) + math.log(4)) / (math.log(2) + 2 * math.log(4))
    assert collect_ordered_by_id(result, "leaks") == [
        [(None, 1.0, 0), (None, 1.0, 0), (1, pytest.approx(expected_containment), 0)]
    ]


def test_empty_benchmark_yields_no_leaks(spark):
    assert collect_ordered_by_id(
        mark_contamination(
            make_documents_df(spark, [generate_text(50, 1)]),
            make_benchmark_df(spark, []),
        ),
        "leaks",
    ) == [[]]


def test_job_flags_all_verbatim_leaks_and_no_unrelated_documents(spark, sample_dir):
    texts = [
        " ".join(text.lower().split())
        for text in collect_ordered_by_id(
            jobs.read_table(spark, sample_dir, "documents"), "text"
        )
    ]
    items = [
        " ".join(row.text.lower().split())
        for row in jobs.read_table(spark, sample_dir, "benchmark").collect()
    ]
    for text, is_contaminated in zip(
        texts,
        collect_ordered_by_id(jobs.benchmark_leaks(spark, sample_dir), "contaminated"),
    ):
        assert is_contaminated or not any(item in text for item in items)
        assert not is_contaminated or any(
            item[:40] in text or item[-40:] in text for item in items
        )
