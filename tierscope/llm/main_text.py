"""Main text extraction for web pages, using a conditional random field (CRF) to label leaf blocks.

The model has a few hundred weights. Extraction processes one page at a time, in a single scan with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierscope.llm.crf import ChainModel, LabelledSequence, fit_crf
from tierscope.llm.documents import (
    bounded_sample,
    text_or_empty,
    unpack_document,
    pack_document,
)
from tierscope.llm.html_blocks import NUM_RELATIONS, Page
from tierscope.llm.page_layouts import generate_synthetic_page

_SEQUENCE_SCHEMA = (
    "features array<array<string>>, relations array<int>, labels array<int>"
)
_SEQUENCE_ARROW_SCHEMA = pa.schema(
    {
        "features": pa.list_(pa.list_(pa.string())),
        "relations": pa.list_(pa.int32()),
        "labels": pa.list_(pa.int32()),
    }
)


def label_blocks(html: str, main_text: str) -> LabelledSequence:
    """Label each block of a page 1 if it aligns with a line of the ground-truth `main_text`, otherwise 0."""
    page = Page(html)
    lines = [" ".join(line.split()) for line in main_text.splitlines()]
    alignment = SequenceMatcher(
        None, [block.text for block in page.blocks], lines, autojunk=False
    )
    labels = [0] * len(page.blocks)
    for start, _, length in alignment.get_matching_blocks():
        labels[start : start + length] = [1] * length
    return LabelledSequence(*page.features(), labels)


def _label_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sequences = [
            label_blocks(page["html"], page["main_text"])._asdict()
            for page in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(sequences, _SEQUENCE_ARROW_SCHEMA)


def train_extractor(labelled_pages: DataFrame, max_pages: int = 2_000) -> ChainModel:
    """Train on at most `max_pages` rows of `html` and `main_text` (one block per line), skipping rows with nulls."""
    sample = bounded_sample(
        labelled_pages.select("html", "main_text").dropna(), max_pages, ["html"]
    )
    return fit_crf(
        [
            LabelledSequence(*row)
            for row in sample.mapInArrow(_label_pages, _SEQUENCE_SCHEMA).collect()
        ],
        NUM_RELATIONS,
    )


def train_default_extractor(pages: int = 1_000) -> ChainModel:
    """Train on `pages` synthetic pages, for use when no labelled data is available. Runs in seconds."""
    return fit_crf(
        [label_blocks(*generate_synthetic_page(seed)) for seed in range(pages)],
        NUM_RELATIONS,
    )


def extract_page_text(html: str, model: ChainModel) -> str:
    page = Page(html)
    return "\n".join(
        block.text
        for block, label in zip(page.blocks, model.decode(*page.features()))
        if label
    )


def extract_main_text(pages: DataFrame, model: ChainModel) -> DataFrame:
    """Add a `text` column with the blocks of `html` that `model` labels as main text, one per line in page order.

    Character references are decoded, and whitespace within a block, including line breaks, collapses to one space.
    Null pages, empty pages and pages without an article produce an empty string. Malformed HTML is tolerated.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html.as_py(), model) for html in html_batch], pa.string()
        )

    return unpack_document(
        pack_document(pages, html=text_or_empty("html")),
        text=F.arrow_udf(extract_batch, "string")("html"),
    )
