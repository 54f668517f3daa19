"""Exact nearest neighbours of table rows in several dimensions, without comparing all pairs.

Space is cut into cells at medians of whichever feature spreads most.  A row first looks among
the rows of its own cell; the distance to the k-th of them bounds the rest of the search.  It then visits
only those cells whose bounding box lies within that distance.  A row far from all others visits many
cells, but as one row in each: no task ever holds more than a block of a cell and a block of visitors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.session import cut_lineage, ship_package

FOUND_SCHEMA = "_key string, _nn array<string>, _dist array<double>"


def median_cuts(points: np.ndarray, levels: int) -> tuple[np.ndarray, np.ndarray]:
    """Axis and value of each cut of a complete binary tree; node ``i`` has the children ``2i + 1`` and ``2i + 2``.

    Points with a value up to the cut's go left.  Where points no longer differ, all go left.
    """
    axis, value = np.zeros(2**levels - 1, dtype=int), np.full(2**levels - 1, np.inf)
    parts = {0: points}
    for node in range(len(axis)):
        part = parts.pop(node)
        if len(part):
            widest = int(np.argmax(part.max(axis=0) - part.min(axis=0)))
            middle = np.median(part[:, widest])
            if middle < part[:, widest].max():
                axis[node], value[node] = widest, middle
        left = part[:, axis[node]] <= value[node]
        parts[2 * node + 1], parts[2 * node + 2] = part[left], part[~left]
    return axis, value


def cell_of(points: np.ndarray, axis: np.ndarray, value: np.ndarray) -> np.ndarray:
    """The cell of each point: its leaf under the cuts, from 0."""
    node = np.zeros(len(points), dtype=int)
    for _ in range(int(math.log2(len(axis) + 1))):
        node = 2 * node + 1 + (points[np.arange(len(points)), axis[node]] > value[node])
    return node - len(axis)


def nearest(asking: np.ndarray, points: np.ndarray, k: int, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances of the ``k`` points nearest to each asking one; with ``same`` both are one set and none finds itself."""
    k = min(k, len(points) - same)
    if k <= 0:
        return np.zeros((len(asking), 0), dtype=int), np.zeros((len(asking), 0))
    places, distances = [], []
    step = max(1, 4_000_000 // points.size)
    for start in range(0, len(asking), step):
        d = ((asking[start : start + step, None, :] - points[None, :, :]) ** 2).sum(axis=2)
        if same:
            d[np.arange(len(d)), np.arange(start, start + len(d))] = np.inf
        best = np.argpartition(d, k - 1, axis=1)[:, :k]
        best = np.take_along_axis(best, np.take_along_axis(d, best, axis=1).argsort(axis=1, kind="stable"), axis=1)
        places.append(best)
        distances.append(np.sqrt(np.take_along_axis(d, best, axis=1)))
    return np.vstack(places), np.vstack(distances)


def _search(k: int, same: bool):
    """A group's search: rows that visit look among those that do not; with ``same`` all look among all."""

    def search(group: pd.DataFrame) -> pd.DataFrame:
        asking, held = (group, group) if same else (group[group["_visits"]], group[~group["_visits"]])
        if not len(asking) or not len(held):
            return pd.DataFrame({"_key": [], "_nn": [], "_dist": []})
        places, distances = nearest(np.stack(asking["_x"]), np.stack(held["_x"]), k, same)
        return pd.DataFrame({"_key": asking["_key"].to_numpy(), "_nn": list(held["_key"].to_numpy()[places]), "_dist": list(distances)})

    return search


def exact_neighbours(points: DataFrame, key: str, features: list[str], k: int = 5, rows_per_cell: int = 2000, sample: int = 100_000) -> DataFrame:
    """Each row's ``k`` nearest other rows by Euclidean distance over ``features``, as ``_key, _nn (keys), _dist``.

    ``key`` must be distinct and the features free of nulls.  The cuts are placed on about ``sample`` rows, which
    also bounds the number of cells; they only decide how much is compared, never what is found.  Cells with more
    than ``rows_per_cell`` rows are searched in blocks.  Of rows at equal distance the smaller keys within a block come first.
    """
    ship_package(points.sparkSession)
    rows = points.select(F.col(key).cast("string").alias("_key"), F.array(*[F.col(c).cast("double") for c in features]).alias("_x"))
    total = rows.count()
    drawn = F.pmod(F.xxhash64("_key"), F.lit(1 << 20)) < int(min(1.0, sample / max(total, 1)) * (1 << 20))
    some = rows.where(drawn).select("_x").toPandas()["_x"] if total > rows_per_cell else []
    levels = max(0, math.ceil(math.log2(max(min(total / rows_per_cell, len(some) / 4), 1))))
    axis, value = median_cuts(np.stack(some) if len(some) else np.zeros((0, len(features))), levels)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(_cell=cell_of(np.stack(batch["_x"]), axis, value))

    celled = cut_lineage(rows.mapInPandas(place, "_key string, _x array<double>, _cell int"))
    ends = [f(F.col("_x")[i]).alias(f"{n}{i}") for n, f in (("low", F.min), ("high", F.max)) for i in range(len(features))]
    # One row a cell, and the sample bounds the number of cells.
    boxes = celled.groupBy("_cell").agg(F.ceil(F.count("*") / rows_per_cell).cast("int").alias("_blocks"), *ends).toPandas()
    blocks = points.sparkSession.createDataFrame(boxes[["_cell", "_blocks"]], "_cell int, _blocks int")
    low, high = (boxes[[f"{n}{i}" for i in range(len(features))]].to_numpy(dtype=float) for n in ("low", "high"))
    cells, several = boxes["_cell"].to_numpy(), boxes["_blocks"].to_numpy() > 1
    held = celled.join(F.broadcast(blocks), "_cell").withColumn("_block", F.pmod(F.xxhash64("_key"), F.col("_blocks")).cast("int"))
    own = cut_lineage(held.groupBy("_cell", "_block").applyInPandas(_search(k, True), FOUND_SCHEMA))

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.iloc[start : start + 256]
                x, away = np.stack(part["_x"]), np.zeros((len(part), len(cells)))
                for i in range(len(features)):
                    away += np.maximum(np.maximum(low[:, i] - x[:, i, None], x[:, i, None] - high[:, i]), 0) ** 2
                near = np.sqrt(away) <= part["_radius"].to_numpy()[:, None] * (1 + 1e-9)
                row, cell = np.nonzero(near & (several | (cells != part["_cell"].to_numpy()[:, None])))
                yield part.iloc[row][["_key", "_x", "_cell", "_block"]].rename(columns={"_cell": "_from", "_block": "_home"}).assign(_cell=cells[cell])

    radius = F.when(F.size("_dist") == k, F.element_at("_dist", -1)).otherwise(float("inf"))
    asking = held.join(own.select("_key", radius.alias("_radius")), "_key").select("_key", "_x", "_cell", "_block", "_radius")
    visits = cut_lineage(asking.mapInPandas(visit, "_key string, _x array<double>, _from int, _home int, _cell int"))
    crowds = visits.groupBy("_cell").agg(F.ceil(F.count("*") / (4 * rows_per_cell)).cast("int").alias("_crowds"))
    plan = F.broadcast(blocks.join(crowds, "_cell"))
    to = ["_cell", "_block", "_crowd"]
    every = lambda size: F.explode(F.sequence(F.lit(0), F.col(size) - 1))
    guests = visits.join(plan, "_cell").withColumn("_block", every("_blocks")).where("_cell <> _from or _block <> _home")
    guests = guests.withColumn("_crowd", F.pmod(F.xxhash64("_key", F.lit(1)), F.col("_crowds")).cast("int"))
    hosts = held.drop("_blocks").join(plan, "_cell").withColumn("_crowd", every("_crowds"))
    met = guests.select(*to, "_key", "_x", F.lit(True).alias("_visits")).unionByName(hosts.select(*to, "_key", "_x", F.lit(False).alias("_visits")))
    others = met.groupBy(*to).applyInPandas(_search(k, False), FOUND_SCHEMA)
    found = own.unionByName(others).groupBy("_key").agg(F.flatten(F.collect_list(F.arrays_zip("_dist", "_nn"))).alias("_all"))
    best = F.slice(F.array_sort("_all"), 1, k)
    return found.select("_key", best["_nn"].alias("_nn"), best["_dist"].alias("_dist"))
