"""Word shingles of whole texts as sorted 64-bit hashes, computed on the raw UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[0x41:0x5B] += 0x20
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the offset at which each text starts; a null text is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def _word_hashes(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the chunk's words, A-Z lower-cased, and the first word's index of each text."""
    solid = ~_SPACE[raw]
    starts, ends = solid.copy(), solid.copy()
    starts[1:] &= ~solid[:-1]
    ends[:-1] &= ~solid[1:]
    inner = offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(raw))]
    starts[inner] = solid[inner]
    ends[inner - 1] = solid[inner - 1]
    begin = np.flatnonzero(starts)
    if not len(begin):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    length = np.flatnonzero(ends) - begin + 1
    first = np.cumsum(length) - length
    place = np.arange(first[-1] + length[-1]) - np.repeat(first, length)
    powers = np.cumprod(np.full(length.max(), _BASE, np.uint64))
    words = np.add.reduceat((_LOWER[raw[solid]] + np.uint64(1)) * powers[place], first)
    return mix(words), np.searchsorted(begin, offsets)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``words`` words.

    Words are separated by ASCII white space.  A text of fewer words has its
    whole sequence as its only shingle; one without words has none.
    """
    raw, offsets = _text_bytes(texts)
    factors = np.cumprod(np.full(words, _BASE ^ np.uint64(0x5DEECE66D), np.uint64) | np.uint64(1))
    at = 0
    while at < len(texts):
        upto = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, "right")) - 1)
        hashes, first = _word_hashes(raw[offsets[at] : offsets[upto]], offsets[at : upto + 1] - offsets[at])
        runs = max(0, len(hashes) - words + 1)
        joined = np.zeros(runs, np.uint64)
        for k in range(words):
            joined += hashes[k : k + runs] * factors[k]
        joined = mix(joined)
        for a, b in zip(first[:-1], first[1:], strict=True):
            if b - a >= words:
                yield np.unique(joined[a : b - words + 1])
            elif b > a:
                yield mix((hashes[a:b] * factors[: b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield np.zeros(0, np.uint64)
        at = upto
