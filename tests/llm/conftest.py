"""Edge-case corpus fixture for the LLM job tests."""

from __future__ import annotations

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_text,
)


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    original = generate_text(300, "original")
    passage = generate_text(60, "passage")
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        original,
        original.upper(),
        replace_random_words(original, 2, 1),
        replace_random_words(original, 40, 2),
        f"{generate_text(50, 3)} {passage}\n{generate_text(50, 4)}",
        f"{passage}\n \n{passage}\n \n{generate_text(400, 5)}",
        "tick tock " * 200,
        "# " * 10 + generate_text(25, 6),
        " ".join(map(str, range(1_000, 1_050))),
    ]
    data_dir = tmp_path_factory.mktemp("odd_corpus")
    make_documents_df(spark, texts).write.parquet(f"{data_dir}/documents.parquet")
    return str(data_dir)
