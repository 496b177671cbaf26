"""Test that each pipeline stage handles its target cases and leaves clean documents unchanged."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_benchmark_df,
    make_documents_df,
    replace_random_words,
    generate_text,
    split_words,
)

ITEM = generate_text(30, "item")
PASSAGE = generate_text(60, "passage")
CLEAN_DOCS = {doc_id: generate_text(200, doc_id) for doc_id in range(12)}
LOW_QUALITY_DOCS = {
    20: None,
    21: "too short",
    22: "buy now " * 50,
    23: generate_text(99, 23).replace(" ", "$$ "),
}
DUPLICATE_DOCS = {30: CLEAN_DOCS[0], 31: replace_random_words(CLEAN_DOCS[1], 2, 31)}
REPEATED_PASSAGE_DOCS = {
    40: f"{generate_text(90, 40)}:{PASSAGE}",
    41: f"{PASSAGE};{generate_text(90, 41)}",
}
CONTAMINATED_DOCS = {50: f"{generate_text(70, 50)} {ITEM} {generate_text(70, -50)}"}


def write_tables(spark, data_dir, documents) -> str:
    documents.write.parquet(f"{data_dir}/documents.parquet")
    make_benchmark_df(spark, [(1, ITEM)]).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_stages_produce_expected_output_and_failed_run_resumes(
    spark, tmp_path, monkeypatch
):
    texts = (
        CLEAN_DOCS
        | LOW_QUALITY_DOCS
        | DUPLICATE_DOCS
        | REPEATED_PASSAGE_DOCS
        | CONTAMINATED_DOCS
    )
    documents = make_documents_df(
        spark,
        list(texts.values()),
        list(texts),
        [["a", "b", None][doc_id % 3] for doc_id in texts],
    )
    data_dir = write_tables(spark, tmp_path, documents)
    stages = corpus_pipeline.STAGES

    def failing_stage(spark, docs, sf_dir):
        return docs.withColumn(
            "text", F.raise_error(F.lit("stopped for the test")).cast("string")
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [stages[0], (stages[1][0], failing_stage)]
    )
    with pytest.raises(Exception, match="stopped for the test"):
        corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out")
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(stages[0][0], failing_stage), *stages[1:]]
    )
    mix_rows = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out").collect()

    trimmed_docs = {
        doc_id: text.replace(PASSAGE, "")
        for doc_id, text in REPEATED_PASSAGE_DOCS.items()
    }
    expected = [
        CLEAN_DOCS | DUPLICATE_DOCS | REPEATED_PASSAGE_DOCS | CONTAMINATED_DOCS,
        CLEAN_DOCS | REPEATED_PASSAGE_DOCS | CONTAMINATED_DOCS,
        CLEAN_DOCS | trimmed_docs | CONTAMINATED_DOCS,
        CLEAN_DOCS | trimmed_docs,
    ]
    for (name, _), expected_docs in zip(stages, expected):
        stage_df = spark.read.parquet(
            str(max((tmp_path / "out" / name).glob("attempt-*")))
        )
        assert stage_df.columns == DOCUMENTS_SCHEMA.names
        rows = sorted(stage_df.select("doc_id", "text", "n_chars").collect())
        assert rows == [
            (doc_id, text, len(text)) for doc_id, text in expected_docs.items()
        ]
    word_count = sum(len(split_words(text)) for text in expected[-1].values())
    assert sum(len(split_words(row.text)) for row in mix_rows) == pytest.approx(
        1.5 * word_count, abs=1.5
    )


@pytest.mark.parametrize(
    "texts",
    [
        [],
        [*EDGE_CASE_TEXTS, CLEAN_DOCS[0], CLEAN_DOCS[0], generate_text(30_000, "long")],
    ],
    ids=["empty", "odd"],
)
def test_pipeline_handles_empty_tables_and_edge_case_rows(spark, tmp_path, texts):
    documents = make_documents_df(spark, texts, ids=[None] * len(texts)).withColumns(
        {"key": F.lit(1), "kept": F.lit("mine")}
    )
    mix_rows = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, documents)
    ).collect()
    assert sum(row.n_words for row in mix_rows) == (45_300 if texts else 0)
    assert all((row.key, row.kept) == (1, "mine") for row in mix_rows)
