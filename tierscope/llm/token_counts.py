"""Token counting using a public tokenizer's vocabulary file."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern for byte-level BPE rank files: splits text into words before merging.
_WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# No token spans a word and the space after it, so chunking at that boundary preserves the token count.
# Text with no such boundary is split at the size limit, because the tokenizer fails on very long words.
_CHUNK_PATTERN = re.compile(r".{1,20000}(?:\Z|(?<=\S)(?=[ \n]))|.{20000}", re.DOTALL)

_TokenCounter = Callable[[str], int]


def _load_tiktoken(content: bytes) -> _TokenCounter:
    import tiktoken

    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    encoding = tiktoken.Encoding(
        "ranks", pat_str=_WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: sum(
        len(encoding.encode_ordinary(chunk)) for chunk in _CHUNK_PATTERN.findall(text)
    )


def _load_hf_tokenizer(content: bytes) -> _TokenCounter:
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _load_sentencepiece(content: bytes) -> _TokenCounter:
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda text: len(processor.encode(text))


_LOADERS = {
    ".tiktoken": _load_tiktoken,
    ".json": _load_hf_tokenizer,
    ".model": _load_sentencepiece,
}


class Tokenizer:
    """Wrapper for a tiktoken, tokenizers or sentencepiece vocabulary file. Only the matching library is required.

    `path` defaults to the default vocabulary in `TOKENIZER_DIR`. The file is read on the driver and broadcast to
    the executors. `version` combines the file name and content hash, so counts from different files never mix.
    """

    def __init__(self, spark: SparkSession, path: str | os.PathLike | None = None):
        vocab_path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        if vocab_path.suffix not in _LOADERS:
            raise ValueError(f"{vocab_path.name} is none of {', '.join(_LOADERS)}")
        content = vocab_path.read_bytes()
        self.version = f"{vocab_path.name}@{hashlib.sha256(content).hexdigest()[:12]}"
        self._load = _LOADERS[vocab_path.suffix]
        self._content = spark.sparkContext.broadcast(content)

    def count(self, text: Column) -> Column:
        """Return the token count, or 0 for null. Special tokens are not added; any in the input count as plain text."""
        loader = self._load
        vocab_broadcast = self._content

        def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            token_counter = loader(vocab_broadcast.value)
            for texts in batches:
                yield pa.array(
                    [token_counter(text.as_py() or "") for text in texts], pa.int64()
                )

        return F.arrow_udf(count_tokens, "bigint")(text)
