"""Near copies among whole texts: a similarity join on word shingles by chosen-path trees."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.common import load, stored
from txnrisk.llm.components import connected_components
from txnrisk.llm.shingles import mix, shingle_sets
from txnrisk.session import ship_package

TOKENS = 64
COLUMNS = 2048
NEAR_BITS = 20  # of 64 differ between sets with a similarity of about 0.4
BLOCK_SHINGLES = 1 << 20
_MULTIPLIERS = np.random.default_rng(20_011).integers(0, 2**63, TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SIGNATURE = "doc_id long, text_hash long, n_shingles long, set_a long, set_b long, sketch array<int>"


def minwise_tokens(shingles: np.ndarray) -> np.ndarray:
    """``TOKENS`` tokens, each that of the smallest shingle under its own hash order.

    Two sets agree at one place with a probability equal to their similarity.
    """
    least = np.full(TOKENS, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 4096):
        np.minimum(least, (shingles[at : at + 4096, None] * _MULTIPLIERS).min(axis=0), out=least)
    return (mix(least) >> np.uint64(32)).astype(np.uint32).view(np.int32)


def set_name(shingles: np.ndarray) -> tuple[int, int]:
    """Two 64-bit sums that name a set; equal sets and only those share both."""
    sums = np.array([shingles.sum(dtype=np.uint64), mix(shingles ^ np.uint64(0xA5A5A5A5)).sum(dtype=np.uint64)])
    a, b = sums.view(np.int64)
    return int(a), int(b)


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """Per document its number of distinct shingles, the name of its set and its minwise tokens."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, names, sketches = [], [], []
            for found in shingle_sets(batch.column("text"), words):
                counts.append(len(found))
                names.append(set_name(found))
                sketches.append(minwise_tokens(found))
            a, b = zip(*names, strict=True) if names else ((), ())
            flat = pa.array(np.concatenate(sketches) if sketches else np.zeros(0, np.int32))
            tokens = pa.ListArray.from_arrays(np.arange(0, TOKENS * len(counts) + 1, TOKENS, dtype=np.int32), flat)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(counts, pa.int64()), pa.array(a, pa.int64()), pa.array(b, pa.int64()), tokens],
                ["doc_id", "text_hash", "n_shingles", "set_a", "set_b", "sketch"],
            )

    text = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return text.withColumn("text_hash", F.xxhash64("text")).mapInArrow(sign, SIGNATURE)


def _children(branches: int) -> Column:
    """The nodes below ``node`` that a document belongs to, one or two.

    A node chooses as many of the places by its own hash; a document follows the
    tokens that it has there, so similar documents mostly go the same way.
    """
    one = F.pmod(F.xxhash64("node", F.lit(1)), F.lit(TOKENS)).cast("int")
    two = F.pmod(one + 1 + F.pmod(F.xxhash64("node", F.lit(2)), F.lit(TOKENS - 1)), F.lit(TOKENS)).cast("int")
    return F.explode(F.array(*[F.xxhash64("node", place, F.get("sketch", place)) for place in (one, two)[:branches]]))


def candidate_links(classes: DataFrame, threshold: float, trees: int, depth: int, small: int) -> DataFrame:
    """Edges ``(a, b)`` that join all sets which may be similar.

    Each of ``trees`` trees branches the sets by chosen minwise tokens.  A node
    of at most ``small`` sets is compared exhaustively on the token estimate,
    with a margin of four standard errors below ``threshold``.  Larger nodes
    branch again.  Where a node has not parted within ``depth`` levels, the sets
    near its first one, by a bit of each token, are joined to that one, so large groups of
    near copies are never expanded into pairs; the others, such as texts with one
    passage in common, follow a single token a level until their nodes are small.
    Two sets at the threshold share a leaf of one tree with a probability over 0.93.
    """
    sketches = classes.select("v", "sketch")
    rows = sketches.select("v", "sketch", F.explode(F.expr(f"sequence(1L, {trees}L)")).alias("node"))
    bits = F.aggregate("sketch", F.lit(0).cast("long"), lambda all, token: F.shiftleft(all, 1).bitwiseOR((token % 2 != 0).cast("long"))).alias("bits")
    leaves, whole = [], []
    for level in count():
        marks = [bits] if level >= depth - 1 else []
        below = stored(rows.select("v", *marks, _children(2 if level < depth else 1).alias("node")), "branches")
        head = F.min(F.struct("v", *(["bits"] if marks else []))).alias("head")
        placed = stored(below.join(below.groupBy("node").agg(F.count("*").alias("n"), head).where("n > 1"), "node"), "nodes")
        leaves.append(placed.where(F.col("n") <= small).groupBy("node").agg(F.array_sort(F.collect_list("v")).alias("m")).select("m"))
        large = placed.where(F.col("n") > small)
        if marks:
            near = F.bit_count(F.col("bits").bitwiseXOR(F.col("head.bits"))) <= NEAR_BITS
            whole.append(large.where(near & (F.col("v") != F.col("head.v"))).select(F.col("v").alias("a"), F.col("head.v").alias("b")))
            large = large.where(~near)
        if large.isEmpty():
            break
        rows = large.select("v", "node").join(sketches, "v")
    groups = leaves[0]
    for more in leaves[1:]:
        groups = groups.unionByName(more)
    pairs = (
        groups.distinct()
        .select("m", F.posexplode("m").alias("i", "a"))
        .select("a", F.explode(F.slice("m", F.col("i") + 2, F.size("m"))).alias("b"))
        .distinct()
    )
    agreed = F.aggregate(F.zip_with("sa", "sb", lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x)
    margin = 4 * (threshold * (1 - threshold) / TOKENS) ** 0.5
    near = (
        pairs.join(sketches.select(F.col("v").alias("a"), F.col("sketch").alias("sa")), "a")
        .join(sketches.select(F.col("v").alias("b"), F.col("sketch").alias("sb")), "b")
        .where(agreed >= TOKENS * (threshold - margin))
        .select("a", "b")
    )
    for joined in whole:
        near = near.unionByName(joined)
    return near


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """The sizes of the intersections of all sets with each other (not with themselves), as a matrix product.

    Shingles that the same sets hold are one column with their number as its weight:
    near copies have most shingles in common, so even long ones need few columns.
    """
    owner = np.repeat(np.arange(len(sets)), [len(found) for found in sets])
    flat = np.concatenate(sets)
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], owner[order]
    starts = np.flatnonzero(np.concatenate([[True], flat[1:] != flat[:-1]]))
    held = np.diff(np.append(starts, len(flat)))
    pattern = np.add.reduceat(mix(owner.astype(np.uint64) + np.uint64(1)), starts)
    several = np.flatnonzero(held > 1)
    _, first, weights = np.unique(pattern[several], return_index=True, return_counts=True)
    chosen, out = several[first], np.zeros((len(sets), len(sets)))
    for at in range(0, len(chosen), COLUMNS):
        part = chosen[at : at + COLUMNS]
        column = np.repeat(np.arange(len(part)), held[part])
        place = np.arange(len(column)) - np.repeat(np.cumsum(held[part]) - held[part], held[part]) + np.repeat(starts[part], held[part])
        table = np.zeros((len(sets), len(part)))
        table[owner[place], column] = 1
        out += (table * weights[at : at + COLUMNS]) @ table.T
    return out


def _joined(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links the first row that it is connected with."""
    label = np.full(len(linked), -1)
    for i in range(len(linked)):
        front = np.array([i]) if label[i] < 0 else np.zeros(0, int)
        while len(front):
            label[front] = i
            front = np.flatnonzero(linked[front].any(axis=0) & (label < 0))
    return label


def _confirm(members: DataFrame, keys: list[str], words: int, percent: int) -> DataFrame:
    """Within each group join the parts that have a confirmed link: edges ``(a, b)``.

    ``part`` says what is joined already.  All sets of a group are compared at once, on their full shingles.
    """

    def join(group: pd.DataFrame) -> pd.DataFrame:
        sets = {}
        for v, part, a, b, found in zip(
            group["v"], group["part"], group["set_a"], group["set_b"], shingle_sets(pa.array(group["text"], pa.string()), words), strict=True
        ):
            if set_name(found) == (a, b):  # another text under a repeated doc_id belongs elsewhere
                sets[v] = (part, found)
        order = sorted(sets)
        if len(order) < 2:
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        part, sizes = np.array([sets[v][0] for v in order]), np.array([len(sets[v][1]) for v in order])
        shared = shared_counts([sets[v][1] for v in order])
        linked = 100 * shared >= percent * (sizes[:, None] + sizes[None] - shared)
        found = pd.DataFrame({"a": order, "part": part, "b": np.array(order)[_joined(linked | (part[:, None] == part[None]))]})
        return found.drop_duplicates("part").query("a != b")[["a", "b"]].astype("int64")

    return members.groupBy(*keys).applyInPandas(join, "a long, b long")


def _links(docs: DataFrame, classes: DataFrame, clusters: DataFrame, words: int, percent: int, block: int) -> DataFrame:
    """Components of the confirmed links: ``(node, component)``."""
    held = clusters.withColumnsRenamed({"node": "v", "component": "cluster"}).join(classes.drop("sketch"), "v")
    blocks = F.ceil(F.greatest(F.count("*") / block, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")
    sizes = held.groupBy("cluster").agg(blocks.alias("blocks"))
    held = held.join(sizes, "cluster").withColumn("block", F.pmod(F.xxhash64("v"), F.col("blocks")).cast("int"))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    members = stored(texts.join(held, "doc_id"), "members")
    # The cluster's first set goes into every block and so joins what the blocks find.
    every = F.when(F.col("v") == F.col("cluster"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("block"))
    dealt = members.withColumn("part", F.col("v")).withColumn("block", F.explode(every))
    links = stored(_confirm(dealt, ["cluster", "block"], words, percent), "links")
    found = connected_components(links)
    split = members.where("blocks > 1").drop("text")
    if split.isEmpty():
        return found
    # Sets outside a large cluster's main part meet every block once more.
    parts = stored(
        split.join(found.withColumnsRenamed({"node": "v", "component": "part"}), "v", "left")
        .select("cluster", "v", "n_shingles", F.coalesce("part", "v").alias("part"))
        .distinct(),
        "parts",
    )
    main = parts.groupBy("cluster", "part").count().groupBy("cluster").agg(F.max_by("part", F.struct("count", "part")).alias("main"))
    rest = parts.join(main, "cluster").where("part <> main")
    turns = rest.groupBy("cluster").agg(blocks.alias("turns"))
    texts = members.where("blocks > 1").join(parts.drop("n_shingles"), ["cluster", "v"]).join(turns, "cluster").join(main, "cluster")
    turn = F.pmod(F.xxhash64("v", F.lit(1)), F.col("turns")).cast("int")
    visiting = texts.where("part <> main").withColumn("turn", turn).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    staying = texts.withColumn("turn", F.explode(F.sequence(F.lit(0), F.col("turns") - 1)))
    more = _confirm(visiting.unionByName(staying), ["cluster", "block", "turn"], words, percent)
    return connected_components(links.unionByName(more))


def near_copies(
    docs: DataFrame, words: int = 5, threshold: float = 0.8, trees: int = 5, depth: int = 5, small: int = 16, block: int = 1024
) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles have a Jaccard similarity of ``threshold`` or more.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest doc_id reachable over links, itself included),
    ``kept`` (whether the row is that document), ``text_hash`` (with doc_id it names
    the row) and ``group``, which tells groups apart even where different texts share
    a doc_id; it is null for rows that are linked with nothing by rule.  Equal sets are collapsed
    first; trees over minwise tokens then find what may be similar, and every
    link is confirmed on the full sets of the whole texts.  Large groups are
    compared in blocks of ``block`` sets, never as pairs in one task.

    Documents without words, and rows without a doc_id, are linked with nothing.
    Repeated rows share their result.  Columns other than doc_id and text are ignored.
    """
    ship_package(docs.sparkSession)
    signed = stored(signatures(docs, words), "signatures")
    key = ["set_a", "set_b", "n_shingles"]
    classes = stored(
        signed.where("n_shingles > 0 and doc_id is not null")
        .groupBy(*key)
        .agg(F.min("doc_id").alias("doc_id"), F.first("sketch").alias("sketch"))
        .withColumn("v", F.monotonically_increasing_id()),
        "classes",
    )
    clusters = stored(connected_components(candidate_links(classes, threshold, trees, depth, small)), "clusters")
    labels = _links(docs, classes, clusters, words, round(100 * threshold), block)
    named = classes.select("v", *key, "doc_id").join(labels.withColumnRenamed("node", "v"), "v")
    first = named.groupBy("component").agg(F.min("doc_id").alias("first_id"))
    own = classes.select("v", *key, F.col("doc_id").alias("own_id")).join(
        named.select("v", "component").join(first, "component"), "v", "left"
    )
    found = own.select(*key, F.coalesce("first_id", "own_id").alias("found_id"), F.coalesce("component", "v").alias("group"))
    result = signed.drop("sketch").join(found, key, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("found_id", "doc_id"))
    return result.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"),
        "text_hash", F.when(F.col("doc_id").isNotNull(), F.col("group")).alias("group"),
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among all documents on four-word shingles."""
    return near_copies(load(spark, data_dir, "documents"), words=4).drop("text_hash", "group")
