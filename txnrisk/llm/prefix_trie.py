"""A trie of conversation prefixes: how much text conversations share from their first turns on."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.llm.common import stored
from txnrisk.session import ship_package

BAND = 8
CHUNK_CHARS = 1 << 16


def prefix_steps(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation and prefix length: ``conv_id, depth, node, n_bytes, is_end``.

    ``turns(conv_id, turn, role, text)`` are put in the order of ``turn``, null first;
    a null role or text is empty.  ``node`` names the prefix: two 64-bit sums over its
    turns, each hashed with its place, so that equal prefixes of any
    conversations have equal names.  ``n_bytes`` is the UTF-8 size of the last text.
    Depth 0 is the empty prefix; it also holds what ``conversations(conv_id)`` adds
    without turns.  Turns without a conv_id are left out.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    told = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.xxhash64(F.lit(1), role, text).alias("a"), F.xxhash64(F.lit(2), text, role).alias("b"), F.octet_length(text).cast("long").alias("n_bytes")
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "a", "b")
    placed = told.select("conv_id", "a", "b", "n_bytes", F.row_number().over(order).cast("long").alias("depth"))
    ids = told.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")))
    empty = ids.distinct().select("conv_id", *[F.lit(0).cast("long").alias(c) for c in ("a", "b", "n_bytes", "depth")])
    so_far = Window.partitionBy("conv_id").orderBy("depth")
    name = F.struct(*[F.bit_xor(F.when(F.col("depth") > 0, F.xxhash64("depth", c)).otherwise(F.lit(0).cast("long"))).over(so_far).alias(c) for c in ("a", "b")])
    return placed.unionByName(empty).select("conv_id", "depth", name.alias("node"), "n_bytes", F.lead("depth").over(so_far).isNull().alias("is_end"))


def subtree_totals(steps: DataFrame, own: DataFrame, sums: list[str], band: int = BAND) -> DataFrame:
    """``(node, *sums)``: each node's ``sums`` added up over the node and all below it.

    ``steps(conv_id, depth, node)`` are the paths, ``own(node, *sums)`` the values to add.
    Levels form bands of ``band``.  A node's values go to its ancestors within its band only,
    at most ``band`` of them.  The nodes at the top of the bands then form a tree of
    their own, a ``band``-th as deep, which is added up the same way; their finished totals
    go to the ancestors of their parents.  So the number of rounds grows with the
    logarithm of the depth, however long conversations are.
    """
    path = Window.partitionBy("conv_id")
    inside = F.collect_list("node").over(Window.partitionBy("conv_id", F.floor(F.col("depth") / band)).orderBy("depth"))
    paths = steps.select("conv_id", "depth", "node", inside.alias("inside")).withColumn("above", F.lag("inside").over(path.orderBy("depth")))
    is_top = F.col("depth") % band == 0
    nodes = stored(paths.groupBy("node").agg(F.first("depth").alias("depth"), F.first("inside").alias("inside"), F.first(F.when(is_top, F.col("above"))).alias("above")), "paths")
    spread = lambda rows, to: rows.select(F.explode(to).alias("node"), *sums).groupBy("node").agg(*[F.sum(c).alias(c) for c in sums])
    totals = stored(spread(nodes.join(own, "node"), "inside"), "band_totals")
    if nodes.where(F.col("depth") >= band).isEmpty():
        return totals
    tops = steps.where(is_top).select("conv_id", F.floor(F.col("depth") / band).alias("depth"), "node")
    finished = subtree_totals(stored(tops, "band_tops"), totals.join(nodes.where(is_top).select("node"), "node", "left_semi"), sums, band)
    handed = spread(nodes.where(is_top & (F.col("depth") > 0)).join(finished, "node"), "above")
    return stored(totals.unionByName(handed).groupBy("node").agg(*[F.sum(c).alias(c) for c in sums]), "totals")


def list_digests(ends: DataFrame) -> DataFrame:
    """``(node, ends_sha256)``: SHA-256 of the ascending decimal conv_ids of each node, joined by commas.

    A range shuffle puts the ids in order and joins them to longer strings in many
    tasks; the digest, which has to read them in order, then takes them string by string.
    """
    spark = ends.sparkSession

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = {"a": [], "b": [], "first": [], "ids": []}
            last, size = None, CHUNK_CHARS
            for a, b, conv_id in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "conv_id")), strict=True):
                if (a, b) != last or size >= CHUNK_CHARS:
                    for name, value in zip(rows, (a, b, conv_id, []), strict=True):
                        rows[name].append(value)
                    last, size = (a, b), 0
                rows["ids"][-1].append(str(conv_id))
                size += len(rows["ids"][-1][-1]) + 1
            rows["ids"] = [",".join(ids) for ids in rows["ids"]]
            yield pa.RecordBatch.from_pydict(rows, pa.schema([("a", pa.int64()), ("b", pa.int64()), ("first", pa.int64()), ("ids", pa.string())]))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, running = None, None
        row = lambda: pa.RecordBatch.from_pydict({"a": [last[0]], "b": [last[1]], "ends_sha256": [running.hexdigest()]})
        for batch in batches:
            done = {"a": [], "b": [], "ends_sha256": []}
            for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids")), strict=True):
                if (a, b) == last:
                    running.update(b",")
                else:
                    if last:
                        for name, value in zip(done, (*last, running.hexdigest()), strict=True):
                            done[name].append(value)
                    last, running = (a, b), hashlib.sha256()
                running.update(ids.encode())
            yield pa.RecordBatch.from_pydict(done, pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())]))
        if last:
            yield row()

    keys = ends.select("node.a", "node.b", "conv_id")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    strings = keys.repartitionByRange(parts, "a", "b", "conv_id").sortWithinPartitions("a", "b", "conv_id").mapInArrow(join, "a long, b long, first long, ids string")
    found = strings.repartition("a", "b").sortWithinPartitions("a", "b", "first").mapInArrow(digest, "a long, b long, ends_sha256 string")
    return found.select(F.struct("a", "b").alias("node"), "ends_sha256")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, band: int = BAND) -> DataFrame:
    """One row per distinct prefix of conversations: a node of their trie.

    Columns: ``conv_id``, the smallest conversation that starts so; ``depth``, its number of turns;
    ``parent_conv_id``, that of the prefix one turn shorter (null for the empty one);
    ``n_convs``; ``n_children``; ``n_leaves``, the nodes without children in its subtree,
    itself included; ``saved_tokens``, the bytes of text that storing every node of the subtree once
    saves; ``ends_sha256``, the digest of the conversations that end here.
    See ``prefix_steps`` for the input.  Without any conversation the result is empty.
    """
    ship_package(turns.sparkSession)
    steps = stored(prefix_steps(turns, conversations), "steps")
    parent = F.lag("node").over(Window.partitionBy("conv_id").orderBy("depth"))
    nodes = stored(
        steps.withColumn("parent", parent).groupBy("node").agg(
            F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"), F.count("*").alias("n_convs"), F.first("n_bytes").alias("n_bytes")
        ),
        "trie",
    )
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long"))), "trie")
    own = nodes.select("node", (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved_tokens"))
    totals = subtree_totals(steps.select("conv_id", "depth", "node"), own, ["n_leaves", "saved_tokens"], band)
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    digests = list_digests(steps.where("is_end"))
    return (
        nodes.join(parents, "parent", "left").join(totals, "node").join(digests, "node", "left")
        .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
    )
