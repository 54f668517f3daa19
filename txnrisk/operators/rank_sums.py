"""Ranks of many columns at once, and how they vary together.

Rows stay in numbered blocks.  The values of a column travel to the range bucket that ranks them, and their
ranks travel back to the block, where the columns meet.  No task holds a column, however often a value repeats.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.session import cut_lineage, ship_package

BLOCK_ROWS, BUCKET_ROWS = 50_000, 500_000
PIECE_SCHEMA = "place int, bucket int, part long, block long, x binary, at binary, known binary"


def _joined(batches: Iterator[pd.DataFrame], rows: int) -> Iterator[pd.DataFrame]:
    """The batches, put together until they hold ``rows`` rows."""
    held = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= rows:
            yield pd.concat(held)
            held = []
    if held:
        yield pd.concat(held)


def _pieces(values: np.ndarray, bounds: list[np.ndarray], gaps: list[int]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Column, bucket, rows in the order of their values, and which of these rows count: all, and those with a value in each of ``gaps``.

    Odd buckets hold the rows that equal a bound, even ones those between two bounds.
    """
    known = np.vstack([np.ones((1, values.shape[1]), bool), ~np.isnan(values[gaps])])
    for place, column in enumerate(values):
        at = np.argsort(column)[: np.count_nonzero(~np.isnan(column))]  # missing values sort last
        bucket = np.searchsorted(bounds[place], column[at]) + np.searchsorted(bounds[place], column[at], "right")
        for rows in np.split(np.arange(len(at)), np.flatnonzero(np.diff(bucket)) + 1):
            if len(rows):
                yield place, int(bucket[rows[0]]), at[rows], known[:, at[rows]]


def centred_ranks(x: np.ndarray, known: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Ranks of ``x`` among the rows of each line of ``known``, ``before`` rows being smaller; equal values share their mean rank."""
    order = np.argsort(x, kind="stable")
    run = np.concatenate([[0], np.cumsum(x[order][1:] != x[order][:-1])])
    ranks = np.empty(known.shape)
    for line, counts in enumerate(known):
        equal = np.bincount(run, counts[order])
        ranks[line, order] = (before[line] + np.cumsum(equal) - equal / 2 + 0.5)[run]
    return ranks


def rank_sums(data: DataFrame, columns: list[str], block_rows: int = BLOCK_ROWS, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """``(a, b, xx, yy, xy)``: squares and products of the centred ranks of columns number ``a`` < ``b``, summed over the rows.

    Only rows with a value in both columns count, also for the ranks.  Equal values share the mean of their ranks.
    """
    ship_package(data.sparkSession)
    sizes = data.agg(F.count(F.lit(1)).alias("_n"), *[F.count(c).alias(c) for c in columns]).first()
    gaps = [i for i, c in enumerate(columns) if sizes[c] < sizes["_n"]]
    line = {place: i + 1 for i, place in enumerate(gaps)}  # which line of ``known`` stands for a column
    buckets = math.ceil(sizes["_n"] / bucket_rows)
    cuts = {}
    if buckets > 1:
        shares = [i / buckets for i in range(1, buckets)]
        cuts = data.agg(*[F.percentile_approx(c, shares, max(1_000, 10 * buckets)).alias(c) for c in columns]).first().asDict()
    bounds = [np.unique(np.array(cuts.get(c) or [], float)) for c in columns]

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = TaskContext.get().partitionId() << 32
        for number, rows in enumerate(_joined(batches, block_rows // (1 + len(gaps)))):
            yield pd.DataFrame({"block": [first + number], "numbers": [rows.to_numpy(dtype=float).T.tobytes()]})

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for batch in batches:
            for block, raw in batch.itertuples(index=False):
                values = np.frombuffer(raw).reshape(len(columns), -1)
                for place, bucket, at, known in _pieces(values, bounds, gaps):
                    yield block, place, bucket, values[place, at], at, known

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(columns), 2 * max(map(len, bounds)) + 1, 1 + len(gaps)), int)
        for _, place, bucket, _, _, known in pieces(batches):
            total[place, bucket] += known.sum(axis=1)
        at = np.flatnonzero(total)
        yield pd.DataFrame({"at": at, "n": total.ravel()[at]})

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block, found in itertools.groupby(pieces(batches), lambda piece: piece[0]):
            # Rows with the same value need not meet, so odd buckets have a part for each block.
            rows = [(place, bucket, block if bucket % 2 else -1, block, x.tobytes(), at.astype(np.int32).tobytes(), known.tobytes())
                    for _, place, bucket, x, at, known in found]
            yield pd.DataFrame(rows, columns=["place", "bucket", "part", "block", "x", "at", "known"])

    blocks = cut_lineage(data.select(*columns).mapInPandas(pack, "block long, numbers binary"))
    held = np.zeros((len(columns), 2 * max(map(len, bounds)) + 1, 1 + len(gaps)))
    for row in blocks.mapInPandas(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect():
        held.ravel()[row["at"]] = row["n"]
    before, middle = held.cumsum(axis=1) - held, (held.sum(axis=1) + 1) / 2

    def rank(key: tuple, found: pd.DataFrame) -> pd.DataFrame:
        place, bucket, _ = key
        known = [np.frombuffer(raw, bool).reshape(1 + len(gaps), -1) for raw in found["known"]]
        if bucket % 2:
            ranks = np.repeat((before[place, bucket] + (held[place, bucket] + 1) / 2)[:, None], sum(k.shape[1] for k in known), axis=1)
        else:
            ranks = centred_ranks(np.concatenate([np.frombuffer(raw) for raw in found["x"]]), np.hstack(known), before[place, bucket])
        ranks = (ranks - middle[place][:, None]) * np.hstack(known)
        parts = np.split(ranks, np.cumsum([k.shape[1] for k in known])[:-1], axis=1)
        return pd.DataFrame({"block": found["block"], "place": place, "at": found["at"], "ranks": [p.tobytes() for p in parts]})

    def meet(found: pd.DataFrame) -> pd.DataFrame:
        at = [np.frombuffer(raw, np.int32) for raw in found["at"]]
        ranks = np.zeros((len(columns), 1 + len(gaps), max(a.max() for a in at) + 1))
        for place, rows, raw in zip(found["place"], at, found["ranks"], strict=True):
            ranks[place][:, rows] = np.frombuffer(raw).reshape(1 + len(gaps), -1)
        sums = []
        for a, b in itertools.combinations(range(len(columns)), 2):
            x, y = ranks[a, line.get(b, 0)], ranks[b, line.get(a, 0)]
            sums.append((a, b, x @ x, y @ y, x @ y))
        return pd.DataFrame(sums, columns=["a", "b", "xx", "yy", "xy"])

    ranked = blocks.mapInPandas(deal, PIECE_SCHEMA).groupBy("place", "bucket", "part").applyInPandas(rank, "block long, place int, at binary, ranks binary")
    met = ranked.groupBy("block").applyInPandas(meet, "a int, b int, xx double, yy double, xy double")
    return met.groupBy("a", "b").agg(*[F.sum(c).alias(c) for c in ("xx", "yy", "xy")])
