"""Shards of near equal bytes by way of fixed virtual slots.

Every row hashes into one of a fixed number of slots.  A small map, kept as a
versioned table, says which shard holds which slot; rebalancing edits the map and
moves whole slots, so a row is never hashed anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.llm.common import load, stored
from txnrisk.session import fresh_dir
from txnrisk.sources.tables import existing_table

SLOTS = 4096
ROW_OVERHEAD = 16


def slot_of(slots: int = SLOTS):
    """The virtual slot of a row with ``doc_id`` and ``text``; it depends on nothing else."""
    return F.pmod(F.xxhash64(F.col("doc_id").cast("string"), F.crc32(F.col("text").cast("binary"))), F.lit(slots)).cast("int")


def slot_sizes(rows: DataFrame) -> DataFrame:
    """``(virtual_slot, n_rows, bytes)`` of rows that hold ``virtual_slot`` and ``size``."""
    return rows.groupBy("virtual_slot").agg(F.count("*").alias("n_rows"), F.sum("size").alias("bytes"))


def plan_map(sizes: DataFrame, shards: int, previous: DataFrame | None = None, slots: int = SLOTS, tolerance: float = 0.01) -> DataFrame:
    """The slot-to-shard map ``(version, virtual_slot, shard)`` for the present slot sizes.

    Without ``previous`` every slot is placed: largest first, each into the shard
    with the fewest bytes.  Otherwise a shard keeps its slots as long as they fit
    the mean load and ``tolerance``; only the rest, and the slots of shards that
    no longer exist, are placed again, and the version rises by one.  The map has
    ``slots`` rows whatever the size of the data, so one task can plan it.
    """
    known = sizes.sparkSession.range(slots).select(F.col("id").cast("int").alias("virtual_slot")).join(sizes, "virtual_slot", "left")
    known = known.select("virtual_slot", F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes"))
    if previous is None:
        placed, version = known.withColumn("shard", F.lit(None).cast("int")), F.lit(1)
    else:
        placed = known.join(previous.select("virtual_slot", F.when(F.col("shard") < shards, F.col("shard")).alias("shard")), "virtual_slot", "left")
        version = F.lit(previous.agg(F.max("version")).first()[0] + 1)
    fill = Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot").rowsBetween(Window.unboundedPreceding, 0)
    mean = F.sum("bytes").over(Window.partitionBy()) / shards
    stays = F.col("shard").isNotNull() & (F.sum("bytes").over(fill) <= mean * (1 + tolerance))
    marked = placed.withColumn("stays", stays)
    row = marked.agg(
        F.sort_array(F.collect_list(F.when(~F.col("stays"), F.struct("bytes", "virtual_slot"))), asc=False).alias("moving"),
        F.collect_list(F.when(F.col("stays"), F.struct("virtual_slot", "shard", "bytes"))).alias("staying"),
    )
    load = lambda shard: F.aggregate(
        "staying", F.lit(0).cast("long"), lambda total, slot: total + F.when(slot["shard"] == shard, slot["bytes"]).otherwise(0)
    )
    start = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), load)

    def place(state, slot):
        shard = (F.array_position(state["loads"], F.array_min(state["loads"])) - 1).cast("int")
        return F.struct(
            F.transform(state["loads"], lambda load, s: F.when(s == shard, load + slot["bytes"]).otherwise(load)).alias("loads"),
            F.array_append(state["shards"], shard).alias("shards"),
        )

    begin = F.struct(start.alias("loads"), F.array().cast("array<int>").alias("shards"))
    chosen = F.aggregate("moving", begin, place, lambda state: state["shards"])
    moved = F.zip_with("moving", chosen, lambda slot, shard: F.struct(slot["virtual_slot"].alias("virtual_slot"), shard.alias("shard")))
    stayed = F.transform("staying", lambda slot: F.struct(slot["virtual_slot"].alias("virtual_slot"), slot["shard"].alias("shard")))
    return row.select(F.inline(F.concat(stayed, moved))).select(version.alias("version"), "virtual_slot", "shard")


def save_map(slot_map: DataFrame, folder: str) -> str:
    """Write one version of the map into a new folder under ``folder``; earlier versions stay readable."""
    path = fresh_dir(folder)
    slot_map.write.parquet(path)
    return path


def latest_map(spark: SparkSession, folder: str) -> DataFrame | None:
    """The newest version of the map stored under ``folder``, or None without any."""
    versions = existing_table(spark, folder)
    if versions is None:
        return None
    newest = versions.agg(F.max(F.struct("version", "run"))).first()[0]
    return versions.where((F.col("version") == newest["version"]) & (F.col("run") == newest["run"])).drop("run")


def assign_shards(docs: DataFrame, slot_map: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``docs`` with ``virtual_slot`` and ``shard``: a join with the small map, without a shuffle."""
    return docs.drop("virtual_slot", "shard").withColumn("virtual_slot", slot_of(slots)).join(
        F.broadcast(slot_map.select("virtual_slot", "shard")), "virtual_slot"
    )


def row_sizes(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Per row its id, size in bytes, text checksum and virtual slot; the text itself is left behind."""
    raw = F.col("text").cast("binary")
    return docs.select(
        F.col("doc_id").cast("long"),
        (F.coalesce(F.octet_length(raw), F.lit(0)) + ROW_OVERHEAD).cast("long").alias("size"),
        F.coalesce(F.crc32(raw), F.lit(0)).cast("long").alias("text_crc32"),
        slot_of(slots).alias("virtual_slot"),
    )


def shard_rows(docs: DataFrame, shards: int, slots: int = SLOTS, maps: str | None = None) -> DataFrame:
    """Put every row of ``docs`` into one of ``shards`` shards of near equal bytes.

    Returns ``doc_id``, ``size`` (UTF-8 bytes plus 16), ``text_crc32``, ``law``
    (``bytes``), ``shard``, ``slot`` (the row's place in its shard, from 0 without
    gaps), ``grown_shard`` (null: byte balance moves slots when a shard is added)
    and ``virtual_slot``.  Rows are numbered within virtual slots, each of which
    starts where the one before it in the shard ends, so no task sees a shard.

    ``maps`` names a folder of map versions: the run starts from the latest one, moves only
    the slots that no longer fit, and adds its own version.  Without it every slot is placed anew.

    A null text has no bytes and checksum 0.  Rows with equal id and text share a
    virtual slot and take consecutive places.  Few rows, or one very large text,
    leave shards as even as whole rows allow.
    """
    rows = stored(row_sizes(docs, slots), "row_sizes")
    sizes = slot_sizes(rows)
    if maps is None:
        slot_map = stored(plan_map(sizes, shards, slots=slots), "slot_map")
    else:
        planned = plan_map(sizes, shards, latest_map(docs.sparkSession, maps), slots)
        slot_map = docs.sparkSession.read.parquet(save_map(planned, maps))
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = slot_map.join(sizes, "virtual_slot").select(
        "virtual_slot", "shard", F.coalesce(F.sum("n_rows").over(before), F.lit(0)).alias("start")
    )
    place = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32")) - 1
    return (
        rows.withColumn("place", place)
        .join(F.broadcast(starts), "virtual_slot")
        .select(
            "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", (F.col("start") + F.col("place")).alias("slot"),
            F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
        )
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt into 40 shards."""
    return shard_rows(load(spark, data_dir, "documents"), 40)
