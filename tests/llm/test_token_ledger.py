"""Test token counts against reference tokenizer libraries and incremental totals against a full recount."""

from __future__ import annotations

import os
import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    make_documents_df,
    generate_text,
    table,
)
from tierscope.llm.token_counts import Tokenizer
from tierscope.llm.token_ledger import ENTRIES, TokenLedger
from tierscope.sources.files import HadoopFileSystem


@pytest.fixture(scope="module")
def vocabularies():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "Set TOKENIZER_DIR to the folder with the vocabulary files", pytrace=False
        )
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def count(vocabularies):
    """Return a reference token counter that uses the default vocabulary with a different tokenizer library."""
    tokenizer = tokenizers.Tokenizer.from_file(str(vocabularies / "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def make_ids_df(spark, *doc_ids):
    return table(spark, [(doc_id,) for doc_id in doc_ids], {"doc_id": pa.int64()})


def test_each_vocabulary_format_counts_tokens_without_truncation(
    spark, vocabularies, count
):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        generate_text(20_000, 1).replace("a ", "a \n  "),
    ]
    sp_processor = sentencepiece.SentencePieceProcessor(
        model_file=str(vocabularies / "piece_bpe_32k.model")
    )
    expected = dict.fromkeys(
        ["byte_bpe_50k.tiktoken", "byte_bpe_50k.json"], [count(text) for text in texts]
    )
    expected["piece_bpe_32k.model"] = [
        len(sp_processor.encode(text or "")) for text in texts
    ]
    for filename, counts in expected.items():
        counts_df = make_documents_df(spark, texts).withColumn(
            "n", Tokenizer(spark, vocabularies / filename).count(F.col("text"))
        )
        assert collect_ordered_by_id(counts_df, "n") == counts


def test_totals_match_full_recount_after_each_batch(spark, tmp_path, count):
    rng, current_rows, tokenizer = random.Random(0), [], Tokenizer(spark)
    for batch in range(4):
        texts = [
            *EDGE_CASE_TEXTS[:4],
            *[generate_text(rng.randint(1, 30), rng.random()) for _ in range(20)],
        ]
        rows = [
            (
                rng.choice([None, *range(30)]),
                text,
                rng.choice(["en", None]),
                rng.choice(["a", "b", None]),
                0,
            )
            for text in texts
        ]
        deleted_ids = rng.sample(range(40), 10)
        ledger = TokenLedger(spark, tmp_path, [tokenizer])
        assert ledger.apply(
            f"batch {batch}",
            table(spark, rows, DOCUMENTS_SCHEMA),
            make_ids_df(spark, None, *deleted_ids, *deleted_ids),
        )

        affected_ids = {*deleted_ids, *(row[0] for row in rows)} - {None}
        current_rows = [
            row for row in current_rows if row[0] not in affected_ids
        ] + rows
        doc_counts, token_counts = Counter(), Counter()
        for _, text, lang, source, _ in current_rows:
            doc_counts[source, lang] += 1
            token_counts[source, lang] += count(text)
        expected = [
            (*group, tokenizer.version, doc_counts[group], token_counts[group])
            for group in doc_counts
        ]
        assert Counter(ledger.totals().collect()) == Counter(expected)


def test_batch_is_applied_exactly_once_despite_interruption_or_replay(
    spark, tmp_path, monkeypatch
):
    def open_ledger():
        return TokenLedger(spark, tmp_path, [Tokenizer(spark)])

    def fail_publish(*args):
        raise InterruptedError

    assert open_ledger().apply("first", make_documents_df(spark, ["one two", "three"]))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(HadoopFileSystem, "publish_text", fail_publish)
        open_ledger().apply("second", make_documents_df(spark, ["one"]))
    assert open_ledger().totals().first()[3:] == (2, 3)
    assert open_ledger().apply("second", make_documents_df(spark, ["one"]))
    assert not open_ledger().apply(
        "first", make_documents_df(spark, ["one two", "three"])
    )
    assert open_ledger().apply(
        "empty", make_documents_df(spark, []).withColumn("n_tokens", F.lit("clash"))
    )
    assert open_ledger().totals().first()[3:] == (2, 2)
    assert sorted(
        collect_ordered_by_id(open_ledger().store.read(ENTRIES), "n_tokens")
    ) == [-2, 1, 1, 2]


def test_new_tokenizer_adds_version_and_deletes_apply_to_all_versions(
    spark, tmp_path, vocabularies
):
    old_tokenizer = Tokenizer(spark)
    new_tokenizer = Tokenizer(spark, vocabularies / "piece_bpe_32k.model")
    documents_df = make_documents_df(spark, ["one two", "three"], sources=["a", "b"])
    TokenLedger(spark, tmp_path, [old_tokenizer]).apply("load", documents_df)
    ledger = TokenLedger(spark, tmp_path, [new_tokenizer])
    ledger.apply("recount", documents_df)
    ledger.apply("remove", deleted=make_ids_df(spark, 1))
    assert sorted(ledger.totals().collect()) == [
        ("a", "en", old_tokenizer.version, 1, 2),
        ("a", "en", new_tokenizer.version, 1, 2),
    ]
    assert collect_ordered_by_id(ledger.document_counts(), "doc_id") == [0, 0]
