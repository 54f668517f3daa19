"""Near copies among embedding vectors, by randomly rotated binary codes.

A rotated unit vector is stored as its signs and one correction factor.  From
these the inner product with any other vector can be estimated without bias and
with a known error, so only pairs that may reach the threshold are computed again
in double precision.  Runs of code bits also deal the vectors into buckets.  There
the bits alone tell which vectors may have a partner; only those are sent in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.common import load, stored
from txnrisk.llm.components import connected_components
from txnrisk.session import ship_package

CONFIDENCE = 4.0
BUCKET = 48
BIT_CONFIDENCE = 6.0


@lru_cache(maxsize=4)
def rotations(dimension: int, count: int) -> np.ndarray:
    """``count`` random rotations side by side, the same in every process."""
    made = []
    for k in range(count):
        q, r = np.linalg.qr(np.random.default_rng([dimension, k]).standard_normal((dimension, dimension)))
        made.append(q * np.sign(np.diag(r)))
    return np.hstack(made)


def bucket_plan(vectors: int, threshold: float, recall: float) -> tuple[int, int]:
    """Code bits for each bucket number and how many numbers a vector needs.

    Buckets of unlike vectors keep about ``BUCKET`` members at any size; two
    vectors at the threshold share one of the buckets with probability ``recall``.
    """
    bits = min(24, max(6, math.ceil(math.log2(max(vectors, 1) / BUCKET + 1))))
    agree = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - agree))


def encode(vectors: DataFrame, bits: int, tables: int) -> DataFrame:
    """``vectors(v, copies, x)`` with ``code``, ``factor``, one bucket number for each table and the ``bits`` of them all."""

    def sign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for dimension, part in frame.groupby(frame["x"].map(len)):
                x = np.stack(part["x"]).astype(np.float64)
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                turned = x @ rotations(dimension, -(-bits * tables // dimension))
                signs = turned > 0
                weights = 1 << np.arange(bits)
                buckets = signs[:, : bits * tables].reshape(len(x), tables, bits) @ weights
                first = turned[:, :dimension]
                yield part.assign(
                    code=list(map(bytes, np.packbits(signs[:, :dimension], axis=1))),
                    factor=np.abs(first).sum(axis=1) / math.sqrt(dimension),
                    buckets=list(buckets.astype(np.int32)),
                    bits=list(map(bytes, np.packbits(signs[:, : bits * tables], axis=1))),
                )

    return vectors.mapInPandas(sign, f"v long, copies long, x {vectors.schema['x'].dataType.simpleString()}, code binary, factor double, buckets array<int>, bits binary")


def _close_pairs(left: tuple, right: tuple, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs whose cosine reaches the threshold: estimate first, recompute what may."""
    (signs, factor, _, x), (_, _, turned, y) = left, right
    dimension = x.shape[1]
    estimate = (signs @ turned.T) / (math.sqrt(dimension) * factor[:, None])
    error = CONFIDENCE * np.sqrt(np.maximum(1 - factor**2, 0) / factor**2 / max(dimension - 1, 1))
    i, j = np.nonzero(estimate >= threshold - error[:, None] - 1e-6)
    kept = [np.einsum("ij,ij->i", x[i[k : k + 65_536]], y[j[k : k + 65_536]]) >= threshold for k in range(0, len(i), 65_536)]
    sure = np.concatenate(kept) if kept else np.zeros(0, bool)
    return i[sure], j[sure]


def _local_roots(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``n`` rows the smallest row that the links ``(i, j)`` reach."""
    root = np.arange(n)
    while True:
        before = root.copy()
        np.minimum.at(root, i, root[j])
        np.minimum.at(root, j, root[i])
        root = root[root]
        if (root == before).all():
            return root


def _unpacked(packed: pd.Series, width: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(b"".join(packed), np.uint8).reshape(len(packed), -1), axis=1)[:, :width]


def _meetings(bucket: np.ndarray, side: np.ndarray) -> Iterator[tuple[slice, slice]]:
    """The row ranges that meet in each bucket of sorted rows: a bucket with itself, or its two sides."""
    starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
    for a, b in zip(starts, np.r_[starts[1:], len(bucket)], strict=True):
        middle = a + int(np.searchsorted(side[a:b], 1))
        yield (slice(a, b), slice(a, b)) if middle in (a, b) else (slice(a, middle), slice(middle, b))


def _new_pairs(group: pd.DataFrame, tables: int, bits: int, close) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs for which ``close(left, right)`` holds and that share no bucket in an earlier table."""
    buckets = _unpacked(group["bits"], bits * tables).reshape(len(group), tables, bits) @ (1 << np.arange(bits))
    table, found = int(group["table"].iat[0]), []
    for left, right in _meetings(group["bucket"].to_numpy(), group["side"].to_numpy()):
        i, j = close(left, right)
        i, j = i + left.start, j + right.start
        new = ~(buckets[i, :table] == buckets[j, :table]).any(axis=1) & ((i < j) | (left != right))
        found.append((i[new], j[new]))
    i, j = (np.concatenate(end) for end in zip(*found, strict=True))
    return i, j


def _with_partner(rows: DataFrame, threshold: float, bits: int, tables: int) -> DataFrame:
    """Those of ``rows`` that may have a new partner in their task, judged by the share of bits that differ."""
    width = bits * tables
    share = math.acos(threshold) / math.pi
    differing = width * share + BIT_CONFIDENCE * math.sqrt(width * share * (1 - share))

    def pick(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["bucket", "side", "v"], ignore_index=True)
        signs = _unpacked(group["bits"], width).astype(np.float32) * 2 - 1
        i, j = _new_pairs(group, tables, bits, lambda a, b: np.nonzero(signs[a] @ signs[b].T >= width - 2 * differing))
        partner = np.zeros(len(group), bool)
        partner[i] = partner[j] = True
        return group.loc[partner, ["table", "task", "bucket", "side", "v"]]

    return rows.groupBy("table", "task").applyInPandas(pick, "table int, task long, bucket int, side int, v long")


def _bucket_links(rows: DataFrame, threshold: float, bits: int, tables: int) -> DataFrame:
    """``(v, root, n)``: links found for ``v`` in one task and a vector that they join it with.

    A pair that shares several buckets counts in the first of its tables only.
    """

    def link(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["bucket", "side", "v"], ignore_index=True)
        x = np.stack(group["x"]).astype(np.float64)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        dimension = x.shape[1]
        signs = _unpacked(group["code"], dimension).astype(np.float32) * 2 - 1
        turned = (x @ rotations(dimension, 1)).astype(np.float32)
        parts = (signs, group["factor"].to_numpy(), turned, x)
        i, j = _new_pairs(group, tables, bits, lambda a, b: _close_pairs([p[a] for p in parts], [p[b] for p in parts], threshold))
        copies, v = group["copies"].to_numpy(), group["v"].to_numpy()
        n = np.bincount(i, copies[j], len(x)) + np.bincount(j, copies[i], len(x))
        root = _local_roots(len(x), i, j)
        return pd.DataFrame({"v": v, "root": v[root], "n": n.astype(np.int64)})[n > 0]

    return rows.groupBy("table", "task").applyInPandas(link, "v long, root long, n long")


def near_vectors(vectors: DataFrame, threshold: float = 0.95, recall: float = 0.999, block: int = 1024) -> DataFrame:
    """Link all rows of ``vectors(vec_id, embedding)`` with a cosine of ``threshold`` or more.

    Returns one row per row: ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest vec_id reachable over links, itself included) and
    ``kept``.  Every vector is indexed; equal vectors are collapsed and counted.
    Buckets above ``block`` vectors are compared block against block in separate
    tasks.  Links below the threshold never occur; one at the threshold is found
    with probability ``recall``, closer ones more surely.

    Vectors that are null, empty or zero, or hold null or non-finite components,
    and rows without a vec_id, are linked with nothing.  Vectors of different
    length are never linked.
    """
    spark = ship_package(vectors.sparkSession)
    double = vectors.schema["embedding"].dataType.simpleString() == "array<double>"
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>" if double else "array<float>").alias("x"))
    sound = F.forall("x", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))) & F.exists("x", lambda c: c != 0)
    usable = F.coalesce(F.col("vec_id").isNotNull() & sound, F.lit(False))
    name = F.when(usable, F.struct(F.xxhash64("x").alias("h"), F.xxhash64(F.reverse("x"), F.lit(1)).alias("g")))
    rows = rows.withColumn("name", name)
    classes = stored(
        rows.where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.first("x").alias("x"))
        .withColumn("v", F.monotonically_increasing_id()),
        "vectors",
    )
    total = classes.count()
    bits, tables = bucket_plan(total, threshold, recall)
    codes = stored(encode(classes.select("v", "copies", "x"), bits, tables), "codes")
    dealt = codes.select("v", "bits", F.size("x").alias("length"), F.posexplode("buckets").alias("table", "bucket"))
    where = ["table", "length", "bucket"]
    sizes = dealt.groupBy(*where).agg(F.count("*").alias("members")).where("members > 1")
    held = dealt.join(sizes, where).withColumn("blocks", F.ceil(F.col("members") / block).cast("int"))
    held = held.withColumn("own", F.pmod(F.xxhash64("v"), F.col("blocks")).cast("int"))
    # Each block meets itself and every other block once; small buckets share a task.
    meetings = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(F.least("own", other).alias("low"), F.greatest("own", other).alias("high"), (F.col("own") > other).cast("int").alias("side")),
    )
    shared = F.pmod(F.xxhash64("bucket"), F.lit(math.ceil(total / (4 * block)) or 1))
    task = F.when(F.col("blocks") == 1, F.xxhash64("length", shared)).otherwise(F.xxhash64("length", "bucket", "meeting.low", "meeting.high"))
    tasks = held.withColumn("meeting", F.explode(meetings)).select(
        "table", task.alias("task"), "bucket", F.col("meeting.side").alias("side"), "v", "bits"
    )
    needed = stored(_with_partner(tasks, threshold, bits, tables), "vector_partners")
    links = stored(_bucket_links(needed.join(codes.drop("buckets"), "v"), threshold, bits, tables), "vector_links")
    counts = links.groupBy("v").agg(F.sum("n").alias("n"))
    parts = connected_components(links.select(F.col("v").alias("a"), F.col("root").alias("b")))
    named = classes.select("v", "first_id").join(parts.withColumnRenamed("node", "v"), "v")
    first = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    joined = named.select("v", "component").join(first, "component").select("v", "component_id")
    own = classes.select("v", "name", "copies", "first_id").join(counts, "v", "left").join(joined, "v", "left")
    own = own.select("name", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "first_id").alias("found"))
    component = F.coalesce("found", "vec_id")
    return rows.select("vec_id", "name").join(own, "name", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among all embeddings."""
    return near_vectors(load(spark, data_dir, "embeddings"))
