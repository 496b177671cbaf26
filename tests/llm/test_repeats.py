"""Test suffix arrays against naive sorting and substring deduplication against brute-force window counts."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_documents_sql,
    collect_ordered_by_id,
    make_documents_df,
    replace_random_words,
    generate_text,
)
from tierscope.llm import jobs
from tierscope.llm.repeats import drop_repeats, remove_repeats
from tierscope.llm.statements import REPEAT_REMOVAL
from tierscope.llm.suffix_array import repeated_spans, suffix_array


def find_repeated_window_starts(texts: list[bytes], window: int) -> list[list[int]]:
    windows = [
        [data[start : start + window] for start in range(len(data) - window + 1)]
        for data in texts
    ]
    counts = Counter(itertools.chain.from_iterable(windows))
    return [
        [start for start, content in enumerate(text_windows) if counts[content] > 1]
        for text_windows in windows
    ]


def brute_force_spans(
    texts: list[str | None], window: int
) -> list[list[tuple[int, int]]]:
    encoded = [(text or "").encode() for text in texts]
    spans = []
    for data, starts in zip(encoded, find_repeated_window_starts(encoded, window)):
        repeat_mask = bytearray(len(data))
        for start in starts:
            repeat_mask[start : start + window] = b"x" * window
        spans.append([run.span() for run in re.finditer(b"x+", repeat_mask)])
    return spans


def test_suffix_array_matches_sorted_suffixes():
    rng = random.Random(0)
    short_inputs = [
        list(symbols)
        for length in range(8)
        for symbols in itertools.product(range(3), repeat=length)
    ]
    periodic_inputs = [
        rng.choices(range(3), k=rng.randint(1, 6)) * 25 + rng.choices(range(3), k=9)
        for _ in range(200)
    ]
    for symbols in short_inputs + periodic_inputs + [rng.choices(range(50), k=1_000)]:
        expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
        assert suffix_array(np.array(symbols, int)).tolist() == expected


@pytest.mark.parametrize("window", [4, 5, 13, 40])
@pytest.mark.parametrize("alphabet", [b"a", b"\0a", b"abc\xff"])
def test_repeated_spans_match_brute_force_windows(window, alphabet):
    rng = random.Random(window)
    for _ in range(60):
        source, passages = rng.choices(alphabet, k=4 * window), []
        for start in rng.choices(range(2 * window), k=4):
            passage = source[start : start + window + rng.randrange(window)]
            passage[rng.randrange(len(passage))] = rng.choice(b"a\0z")
            passages.append(bytes(passage))
        actual_starts = [[] for _ in passages]
        for passage, start, stop in zip(*repeated_spans(passages, np.ones(4), window)):
            actual_starts[passage] += range(start, stop - window + 1)
        assert actual_starts == find_repeated_window_starts(passages, window)


def test_removes_200_byte_repeats_and_keeps_199_byte_repeats(spark):
    at_threshold = generate_text(99, 1).replace("é", "e")[:200]
    below_threshold = generate_text(99, 2).replace("é", "e")[:199]
    unchanged_texts = [
        f"<{below_threshold}>",
        f"[{below_threshold}]",
        at_threshold[:100],
        at_threshold[100:],
    ]
    cleaned_df = remove_repeats(
        make_documents_df(
            spark, [f"<{at_threshold}>", f"[{at_threshold}]", *unchanged_texts]
        )
    )
    assert collect_ordered_by_id(cleaned_df, "kept_text") == [
        "<>",
        "[]",
        *unchanged_texts,
    ]


def test_partial_utf8_character_is_kept_in_bytes_and_dropped_from_text(spark):
    passage = generate_text(60, 1)
    # Both accented characters have the same leading UTF-8 byte.
    cleaned_df = remove_repeats(
        make_documents_df(spark, [f"1{passage}é1", f"2{passage}è2"])
    )
    assert collect_ordered_by_id(cleaned_df, "kept_bytes") == [b"1\xa91", b"2\xa82"]
    assert collect_ordered_by_id(cleaned_df, "kept_text") == ["11", "22"]


@pytest.mark.parametrize("window, max_passages", [(200, 512), (200, 2), (25, 3)])
def test_spans_match_brute_force_regardless_of_skewed_anchor_splitting(
    spark_at_scale, window, max_passages
):
    original = generate_text(400, "original")
    passage = generate_text(45, "passage")
    line = generate_text(14, "line")
    texts = [
        *EDGE_CASE_TEXTS,
        original,
        original,
        *[replace_random_words(original, 8, seed) for seed in range(4)],
    ]
    texts += [
        f"{generate_text(20, seed)} {passage} {generate_text(30, -seed)}\n{line}\n{generate_text(20, [seed])}"
        for seed in range(1, 40)
    ]
    texts += [
        generate_text(30, "a") + " tick tock" * 900,
        generate_text(20, "b") * 3,
        generate_text(40_000, "long") + passage,
    ]
    cleaned_df = remove_repeats(
        make_documents_df(spark_at_scale, texts), window, max_passages=max_passages
    )
    assert collect_ordered_by_id(cleaned_df, "removed_spans") == brute_force_spans(
        texts, window
    )


def test_spans_match_brute_force_on_sample_corpus(spark, sample_dir):
    documents_df = jobs.read_table(spark, sample_dir, "documents")
    assert collect_ordered_by_id(
        remove_repeats(documents_df), "removed_spans"
    ) == brute_force_spans(collect_ordered_by_id(documents_df, "text"), 200)


def test_job_matches_reference_sql(spark, odd_dir):
    documents_df = jobs.read_table(spark, odd_dir, "documents")
    assert_matches_documents_sql(
        jobs.repeat_removal(spark, odd_dir), documents_df, REPEAT_REMOVAL
    )


def test_drops_only_fully_duplicated_documents(spark):
    passage = generate_text(60, 1)
    remaining_df = drop_repeats(
        make_documents_df(spark, [passage, f" {passage}\n", f"own:{passage}", None, ""])
    )
    assert sorted(remaining_df.select("doc_id", "text").collect()) == [
        (2, "own:"),
        (3, None),
        (4, ""),
    ]
