"""Token counts of whole texts, without keeping any token."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.common import load

BATCH_BYTES = 1 << 20
CACHED_WORDS = 400_000


class WordLengths:
    """Token counts of single words, with the most recent words remembered."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        whole, parts = (self._encode(texts) for texts in (["a b\n c"], ["a", "b", "c", " \n"]))
        if sum(whole) != sum(parts) or parts[-1]:
            raise ValueError(f"{path} gives white space tokens of its own; texts cannot be split there")
        self.known: dict[str, int] = {}

    def _encode(self, texts: list[str]) -> list[int]:
        return [len(found) for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def count(self, words: list[str]) -> np.ndarray:
        """Counts of distinct words, in batches of about ``BATCH_BYTES``."""
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known = {}
            new = words
        fresh, batch, size = {}, [], 0
        for i, word in enumerate(new):
            batch.append(word)
            size += len(word) + 8
            if size > BATCH_BYTES or i == len(new) - 1:
                fresh.update(zip(batch, self._encode(batch), strict=True))
                batch, size = [], 0
        counts = np.fromiter((fresh[w] if w in fresh else self.known[w] for w in words), np.int64, len(words))
        if len(fresh) <= CACHED_WORDS:
            self.known.update(fresh)
        return counts


@lru_cache(maxsize=2)
def _lengths(path: str) -> WordLengths:
    return WordLengths(path)


def _byte_slices(texts: pa.Array, limit: int) -> Iterator[pa.Array]:
    """Consecutive slices of about ``limit`` bytes; a longer text is a slice of its own."""
    ends = np.cumsum(np.asarray(pc.binary_length(texts)))
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        upto = max(at + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield texts.slice(at, upto - at)
        at = upto


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 2048, slice_bytes: int = 16 << 20) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit``).

    ``tokenizer_path`` names a tokenizers JSON file that drops white space.
    Texts are split there, which never changes the tokens; each distinct word of
    a slice of about ``slice_bytes`` is encoded once and only counts are kept.
    Begin, end and other added special tokens are left out; special strings
    inside a text count as the tokenizer reads them.  A null text is empty and
    has no tokens.  The file must be readable on every executor.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = _lengths(tokenizer_path)
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "")
            totals = []
            for part in _byte_slices(texts, slice_bytes):
                split = pc.ascii_split_whitespace(part)
                words = split.flatten().dictionary_encode()
                each = lengths.count(words.dictionary.to_pylist())[np.asarray(words.indices)]
                sums = np.concatenate([[0], np.cumsum(each)])
                ends = np.asarray(split.offsets) - split.offsets[0].as_py()
                totals.append(sums[ends[1:]] - sums[ends[:-1]])
            tokens = pa.array(np.concatenate(totals) if totals else np.zeros(0, np.int64), pa.int64())
            size = pc.binary_length(texts).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), size, tokens, pc.greater(tokens, limit)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    schema = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(count, schema)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents under the lower-casing word tokenizer."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_counts(load(spark, data_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"))
