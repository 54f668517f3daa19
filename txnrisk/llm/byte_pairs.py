"""Byte-level BPE over whole texts: exact token ids by backtracking, and back to bytes."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.common import load
from txnrisk.session import ship_package

# The pattern that cuts a text into the pieces that are merged separately; it belongs to the public rank files.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
KNOWN_PIECES = 300_000
KNOWN_PAIRS = 1_000_000
LONGEST_KNOWN = 64
PART_CHARS = 1 << 20
BATCH_TOKENS = 1 << 20


def read_ranks(path: str) -> list[bytes]:
    """The bytes of every token, in the order of their ranks, which are their ids."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"the ranks in {path} have gaps")
    return [ranks[i] for i in range(len(ranks))]


class BytePairs(dict):
    """Token ids of each piece of text, computed when first asked for.

    Bytes stand as Latin-1 characters, so that a string automaton can search
    them.  It gives the longest token at every place.  The tokens of a piece are
    exactly its merges if each one and its neighbour, merged on their own, stay
    the two tokens that they are.  So the search takes the longest token that
    fits its predecessor, and steps back where none does.  What stands before a
    place has only one such encoding; a place that once failed is never tried
    again, and the time grows in proportion to the piece.
    """

    def __init__(self, tokens: list[bytes]):
        import ahocorasick

        self.names = [token.decode("latin-1") for token in tokens]
        self.ids = {name: i for i, name in enumerate(self.names)}
        if missing := [b for b in range(256) if chr(b) not in self.ids]:
            raise ValueError(f"no token for the bytes {missing}")
        self.sizes = [len(name) for name in self.names]
        self.found = ahocorasick.Automaton()
        for i, name in enumerate(self.names):
            self.found.add_word(name, i)
        self.found.make_automaton()
        self.pairs: dict[tuple[int, int], bool] = {}
        # The longest other token that each token starts with; -1 if none.
        self.shorter = [next((self.ids[name[:n]] for n in range(len(name) - 1, 0, -1) if name[:n] in self.ids), -1) for name in self.names]

    def __missing__(self, piece: str) -> tuple[int, ...]:
        tokens = tuple(self.encode(piece.encode().decode("latin-1")))
        if len(piece) <= LONGEST_KNOWN:
            if len(self) >= KNOWN_PIECES:
                self.clear()
            self[piece] = tokens
        return tokens

    def merged(self, name: str) -> list[str]:
        """A short string after all merges, the lowest rank first and the leftmost of equals."""
        parts, none = list(name), len(self.names)
        while len(parts) > 1:
            ranks = [self.ids.get(a + b, none) for a, b in zip(parts, parts[1:])]
            if (least := min(ranks)) == none:
                break
            at = ranks.index(least)
            parts[at : at + 2] = [self.names[least]]
        return parts

    def fits(self, left: int, token: int) -> bool:
        """Whether ``token`` can follow ``left`` (-1: starts the piece); remembered in ``pairs``."""
        names = [self.names[token]] if left < 0 else [self.names[left], self.names[token]]
        both = "".join(names)
        if len(self.pairs) >= KNOWN_PAIRS:
            self.pairs.clear()
        # Two tokens that make up a third would merge.
        fit = self.pairs[left, token] = (left < 0 or both not in self.ids) and self.merged(both) == names
        return fit

    def encode(self, piece: str) -> list[int]:
        """Token ids of one piece, its bytes given as Latin-1 characters."""
        if piece in self.ids:
            return [self.ids[piece]]
        sizes, known, longest = self.sizes, self.pairs.get, np.zeros(len(piece), np.int32) if len(piece) > 4096 else [0] * len(piece)
        for end, token in self.found.iter(piece):
            longest[end + 1 - sizes[token]] = token
        failed, out, at, left, token = bytearray(len(piece) + 1), [], 0, -1, int(longest[0])
        while True:
            while token >= 0:
                if not failed[at + sizes[token]]:
                    fit = known((left, token))
                    if self.fits(left, token) if fit is None else fit:
                        break
                token = self.shorter[token]
            if token >= 0:
                out.append(token)
                at += sizes[token]
                if at == len(piece):
                    return out
                left, token = token, int(longest[at])
            else:
                failed[at] = 1
                out.pop()
                at -= sizes[left]
                left, token = out[-1] if out else -1, self.shorter[left]


@lru_cache(maxsize=2)
def _token_bytes(path: str) -> list[bytes]:
    return read_ranks(path)


@lru_cache(maxsize=2)
def _byte_pairs(path: str) -> BytePairs:
    return BytePairs(_token_bytes(path))


def _parts(text: str, size: int) -> Iterator[str]:
    """A text in parts of about ``size`` characters, cut before white space that follows another character.

    No piece reaches over such a place, so the parts have the tokens of the whole text.
    """
    import regex

    at = 0
    while len(text) - at > size and (cut := regex.compile(r"(?<=\S)\s").search(text, at + size)):
        yield text[at : cut.start()]
        at = cut.start()
    yield text[at:]


def encode(docs: DataFrame, ranks_path: str, part_chars: int = PART_CHARS) -> DataFrame:
    """``(doc_id, token_ids)`` for every row of ``docs``, with the tokens of its whole ``text``.

    ``ranks_path`` names a file of base64 tokens and ranks that every executor can
    read.  Special tokens have no meaning inside a text.  A null or empty text has no
    tokens.  Repeated rows are all encoded; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        pieces, split = _byte_pairs(ranks_path), regex.compile(PIECES).findall

        def batch_of(ids: list, tokens: list) -> pa.RecordBatch:
            ends = np.cumsum([0, *map(len, tokens)], dtype=np.int32)
            flat = np.concatenate(tokens) if tokens else np.zeros(0, np.int32)
            return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.ListArray.from_arrays(ends, flat)], ["doc_id", "token_ids"])

        for batch in batches:
            ids, tokens, size = [], [], 0
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                found = [np.fromiter(chain.from_iterable(map(pieces.__getitem__, split(part))), np.int32) for part in _parts(text.as_py() or "", part_chars)]
                ids.append(doc_id)
                tokens.append(np.concatenate(found))
                size += len(tokens[-1])
                if size >= BATCH_TOKENS:
                    yield batch_of(ids, tokens)
                    ids, tokens, size = [], [], 0
            yield batch_of(ids, tokens)

    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, token_ids array<int>")


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded(doc_id, token_ids)`` with ``decoded``: the bytes of its tokens, one after another.

    Null token_ids decode to no bytes; a null or unknown id among them is an error.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array(_token_bytes(ranks_path), pa.binary())
        for batch in batches:
            lists = batch.column("token_ids")
            sizes = np.asarray(pc.fill_null(pc.list_value_length(lists), 0))
            joined = names.take(lists.flatten()).cast(pa.large_binary())
            ends = np.frombuffer(joined.buffers()[1], np.int64)[np.concatenate([[0], np.cumsum(sizes)])]
            data = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(batch), [None, pa.py_buffer(ends), joined.buffers()[2]])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists, data.cast(pa.binary())], ["doc_id", "token_ids", "decoded"])

    ship_package(encoded.sparkSession)
    return encoded.select("doc_id", "token_ids").mapInArrow(run, "doc_id long, token_ids array<int>, decoded binary")


def document_round_trips(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents, decode the ids again, and give both as digests beside the number of tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    found = decode(encode(load(spark, data_dir, "documents"), path), path)
    return found.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
