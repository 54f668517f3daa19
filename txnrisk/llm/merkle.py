"""A Merkle manifest of a dataset: one root over all rows, and a proof for every row.

Each group of rows, such as a source, has a tree of its own; the roots of the groups are
the leaves of one more tree.  A row's proof lists the digests beside its path,
so whoever holds the root can check the row alone.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.llm.common import stored
from txnrisk.session import ship_package

FANOUT = 3
BAND = 7  # levels that one task builds: 3 ** 7 = 2,187 leaves
NODES = "tree string, leaves long, level int, place long, digest string"


def row_digest(columns: list[str]) -> Column:
    """SHA-256 of the columns: ``-`` for a null, else the value's UTF-8 bytes after their number and a colon."""
    part = lambda c: F.coalesce(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")), F.lit("-"))
    return F.sha2(F.concat(*[part(F.col(c)) for c in columns]), 256)


def _digest(parts: list[str]) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _height(count: int) -> int:
    """Levels above ``count`` leaves; a lone leaf is its own root."""
    levels = 0
    while count > 1:
        count = -(-count // FANOUT)
        levels += 1
    return levels


def _levels(leaves: str) -> Column:
    """``_height`` of a column, exact at every power of the fan-out."""
    return sum((F.col(leaves) > FANOUT**k).cast("int") for k in range(1, 40)) + (F.col(leaves) > 1).cast("int")


def numbered(rows: DataFrame, tree: Column, order: list[str]) -> DataFrame:
    """Rows with ``tree``, their ``place`` in it (from 0, by ``order``) and its ``leaves``.

    A range shuffle splits large trees over many tasks; each run of sorted rows is
    numbered on its own and moved by the counts of the runs before it.
    """
    spark = rows.sparkSession
    named = rows.withColumn("tree", tree)
    runs = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = stored(named.repartitionByRange(runs, "tree", *order).withColumn("run", F.spark_partition_id()), "runs")
    counts = dealt.groupBy("tree", "run").agg(F.count("*").alias("n"))
    trees = Window.partitionBy("tree")
    before = F.sum("n").over(trees.orderBy("run").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("tree", "run", F.coalesce(before, F.lit(0)).alias("before"), F.sum("n").over(trees).alias("leaves"))
    inside = F.row_number().over(Window.partitionBy("tree", "run").orderBy(*order)) - 1
    placed = dealt.withColumn("inside", inside).join(offsets, ["tree", "run"])
    return placed.withColumn("place", F.col("inside") + F.col("before")).drop("run", "inside", "before")


def _build(nodes: DataFrame, level: int) -> DataFrame:
    """Up to ``BAND`` levels above the ``nodes`` of one level, each task a whole block of them."""

    def band(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        digests, first, out = block["digest"].tolist(), int(block["place"].iloc[0]), []
        tree, leaves = block["tree"].iloc[0], int(block["leaves"].iloc[0])
        for up in range(level + 1, min(level + BAND, _height(leaves)) + 1):
            digests = [_digest(digests[i : i + FANOUT]) for i in range(0, len(digests), FANOUT)]
            first //= FANOUT
            out += [(tree, leaves, up, first + i, digest) for i, digest in enumerate(digests)]
        return pd.DataFrame(out, columns=["tree", "leaves", "level", "place", "digest"])

    block = F.floor(F.col("place") / FANOUT**BAND).alias("block")
    return nodes.groupBy("tree", block).applyInPandas(band, NODES)


def build_trees(rows: DataFrame) -> DataFrame:
    """All nodes over ``rows(tree, leaves, place, leaf)``, the leaves being level 0.

    Every ``FANOUT`` nodes in a row, at the end of a level fewer, give the node above them.
    """
    most, level = rows.agg(F.max("leaves")).first()[0] or 0, 0
    nodes = ends = rows.select("tree", "leaves", F.lit(0).alias("level"), "place", F.col("leaf").alias("digest"))
    while level < _height(most):
        above = stored(_build(ends, level), "nodes")
        nodes, level = nodes.unionByName(above), level + BAND
        ends = above.where(F.col("level") == level)
    return nodes


def missing_nodes(places: list[int], leaves: int) -> list[tuple[int, int]]:
    """The fewest nodes ``(level, place)`` that have to be added to some leaves to compute the root."""
    known, level, out = set(places), 0, []
    while leaves > 1:
        above = {place // FANOUT for place in known}
        beside = (i for up in above for i in range(up * FANOUT, min(up * FANOUT + FANOUT, leaves)))
        out += [(level, i) for i in beside if i not in known]
        known, leaves, level = above, -(-leaves // FANOUT), level + 1
    return out


def _expand(leaves: int, digests: dict[int, str], fetched: dict[tuple[int, int], str]) -> tuple[str, dict[int, tuple[list, list]]]:
    """The root over some leaves, and what stands before and after each leaf's path at every level.

    Nodes that several leaves share are computed once.
    """
    level, count, known, beside = 0, leaves, dict(digests), []
    while count > 1:
        known |= {place: digest for (up, place), digest in fetched.items() if up == level}
        above, sides = {}, {}
        for up in {place // FANOUT for place in known}:
            run = [known.get(i) for i in range(up * FANOUT, min(up * FANOUT + FANOUT, count))]
            if None not in run:
                above[up] = _digest(run)
                sides |= {up * FANOUT + i: ("".join(run[:i]), "".join(run[i + 1 :])) for i in range(len(run))}
        beside.append(sides)
        known, count, level = above, -(-count // FANOUT), level + 1
    proofs = {}
    for leaf in digests:
        steps = [sides[leaf // FANOUT**up] for up, sides in enumerate(beside)]
        proofs[leaf] = ([before for before, _ in steps], [after for _, after in steps])
    return known[0], proofs


def prove(rows: DataFrame, nodes: DataFrame, upper: DataFrame | None = None) -> DataFrame:
    """Add to ``rows(tree, leaves, place, leaf, ...)`` the proof of each against its tree's root.

    ``rows`` are all leaves of the trees in ``nodes`` or any of them.  Each block of
    leaves works out which nodes it lacks for all of its proofs together, fetches
    them once, computes the nodes its leaves share and writes out the proof of each.

    The proof is two lists with an entry a level: the joined digests ``before`` and ``after`` the
    path.  ``subroot`` is the root of the row's tree.  With ``upper(tree, before, after,
    root)`` the proof goes on to a common ``root``; without it, that is the subroot.
    """
    kept = [f for f in rows.schema.fields if f.name != "block"]
    names = [f.name for f in kept]
    rows = rows.select(*names, F.floor(F.col("place") / FANOUT**BAND).alias("block"))
    # Nodes far up are wanted by many blocks; copies share out their readers.
    copies = lambda level: F.pow(F.lit(FANOUT), F.greatest(F.lit(0), level - 2 * BAND)).cast("long")

    def ask(block: pd.DataFrame) -> pd.DataFrame:
        wanted = missing_nodes(block["place"].tolist(), int(block["leaves"].iloc[0]))
        return pd.DataFrame({"tree": block["tree"].iloc[0], "block": block["block"].iloc[0], "level": [a for a, _ in wanted], "place": [b for _, b in wanted]})

    asked = rows.select("tree", "block", "leaves", "place").groupBy("tree", "block").applyInPandas(ask, "tree string, block long, level int, place long")
    asked = asked.withColumn("copy", F.pmod("block", copies(F.col("level"))))
    copied = nodes.select("tree", "level", "place", "digest", F.explode(F.sequence(F.lit(0), copies(F.col("level")) - 1)).alias("copy"))
    fetched = asked.join(copied, ["tree", "level", "place", "copy"]).groupBy("tree", "block").agg(F.collect_list(F.struct("level", "place", "digest")).alias("fetched"))
    blocks = rows.select("tree", "block").distinct().join(fetched, ["tree", "block"], "left")
    if upper is None:
        upper = rows.select("tree").distinct().select("tree", *[F.array().cast("array<string>").alias(c) for c in ("before", "after")], F.lit(None).cast("string").alias("root"))
    blocks = blocks.join(upper, "tree").select("tree", "block", "fetched", "before", "after", "root")
    blocks = blocks.toDF(*blocks.columns)  # columns of its own, as both sides of the join below come from ``rows``

    def expand(block: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        found = found.iloc[0]
        fetched = {(n["level"], n["place"]): n["digest"] for n in (found["fetched"] if found["fetched"] is not None else [])}
        subroot, proofs = _expand(int(block["leaves"].iloc[0]), dict(zip(block["place"], block["leaf"], strict=True)), fetched)
        before, after = list(found["before"]), list(found["after"])
        return block[names].assign(
            before=[proofs[p][0] + before for p in block["place"]], after=[proofs[p][1] + after for p in block["place"]],
            subroot=subroot, root=found["root"] if found["root"] is not None else subroot,
        )

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept) + ", before array<string>, after array<string>, subroot string, root string"
    return rows.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInPandas(expand, schema)


def fold(leaf: Column) -> Column:
    """The root that follows from a ``leaf`` and the proof beside it."""
    return F.aggregate(F.arrays_zip("before", "after"), leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proofs_of_rows(rows: DataFrame, group: str, order: str) -> DataFrame:
    """Proofs of all ``rows`` with a ``leaf`` against one root over the trees of every ``group``.

    Leaves stand by ``order``, then by their digests; the trees by group, null first, then bytewise.
    """
    ship_package(rows.sparkSession)
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))
    leaves = stored(numbered(rows, tree, [order, "leaf"]), "leaves")
    nodes = build_trees(leaves)
    subroots = nodes.where((F.col("place") == 0) & (F.col("level") == _levels("leaves"))).select(F.col("tree").alias("part"), F.col("digest").alias("leaf"))
    tops = stored(numbered(subroots, F.lit("top"), ["part"]), "subroots")
    upper = stored(prove(tops, build_trees(tops)), "upper").select(F.col("part").alias("tree"), "before", "after", "root")
    return prove(leaves, nodes, upper)


def verify_copies(rows: DataFrame, columns: list[str], received: list[str], group: str, order: str) -> DataFrame:
    """Check the copy of every row that has been received against the manifest of the rows.

    ``columns`` make up a row, ``received`` the copy of it, in the same order.  Returns
    ``order`` and ``leaf``, ``subroot``, ``root`` and ``proof_sha256`` of the rows as they
    are; ``folded_root`` is what the received copy gives with the same proof, and
    ``verified`` tells whether that is the root.  Nulls are values of their own;
    repeated rows are leaves of their own; without rows the result is empty.
    """
    leaves = rows.select(F.col(order).alias("row_order"), F.col(group).alias("row_group"), row_digest(columns).alias("leaf"), row_digest(received).alias("received"))
    proved = proofs_of_rows(leaves, "row_group", "row_order").withColumn("folded_root", fold(F.col("received")))
    siblings = F.array_join(F.transform(F.arrays_zip("before", "after"), lambda step: F.concat(step["before"], step["after"])), "")
    return proved.select(
        F.col("row_order").alias(order), "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )
