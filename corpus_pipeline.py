"""A training corpus from raw documents: identify languages, drop near copies and benchmark text, mix, shard.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps;
``run`` writes every result as Parquet and reads it again for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.common import load, stored
from txnrisk.llm.language import UNKNOWN, fit_language_model, identify
from txnrisk.llm.mixing import mix
from txnrisk.llm.near_text import near_copies
from txnrisk.llm.phrase_index import contamination
from txnrisk.llm.sharding import assign_shards, plan_map, row_sizes, slot_sizes

SHARDS = 40
OWN = "own_"
USED = ("doc_id", "text")


def apart(docs: DataFrame) -> DataFrame:
    """``docs`` with ``OWN`` before the names of all columns that no stage reads, so that none clashes with a stage's own."""
    return docs.select(*[F.col(f"`{c}`").alias(c if c in USED else OWN + c) for c in docs.columns])


def together(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, under their own names, of ``rows`` that come from ``apart(docs)``."""
    return rows.select(*[F.col(f"`{c if c in USED else OWN + c}`").alias(c) for c in docs.columns])


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents in which a language can be recognised; the rest has no letters.

    The model learns from the documents that name their language.  If none does,
    every document with a letter is kept.
    """
    model = fit_language_model(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return together(identify(apart(docs), model).where(F.col("lang_pred") != UNKNOWN), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies (five-word shingles, similarity 0.8).

    Different texts under one doc_id are documents of their own, and rows without a
    doc_id are all kept.
    """
    found = near_copies(docs).where("kept").groupBy("group", "doc_id", "text_hash").agg(F.count("*").alias("rows"))
    found = stored(found, "kept")
    first = F.min(F.struct("doc_id", "text_hash", "rows")).alias("first")
    kept = found.where("group is not null").groupBy("group").agg(first).select("first.*")
    kept = kept.unionByName(found.where("group is null").drop("group")).withColumnsRenamed({"doc_id": "kept_id", "text_hash": "kept_hash"})
    text_hash = F.xxhash64(F.col("text").cast("string"))
    same = F.col("doc_id").cast("long").eqNullSafe(F.col("kept_id")) & (text_hash == F.col("kept_hash"))
    rows = apart(docs).join(kept, same, "left_semi")
    if found.where("rows > 1 and doc_id is not null").isEmpty():
        return together(rows, docs)
    named = rows.where("doc_id is not null").withColumn("kept_hash", text_hash)  # the same row more than once
    once = named.dropDuplicates(["doc_id", "kept_hash"]).drop("kept_hash")
    return together(once.unionByName(rows.where("doc_id is null")), docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold any ten words in a row of a benchmark item."""
    found = contamination(docs, load(spark, data_dir, "benchmark"))
    bad = found.where("contaminated").select(F.col("doc_id").alias("bad_id"), "text_hash").distinct()
    same = F.col("doc_id").eqNullSafe(F.col("bad_id")) & (F.xxhash64("text") == F.col("text_hash"))
    return together(apart(docs).join(bad, same, "left_anti"), docs)


def mix_domains(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Thin out low-quality and toxic documents to their target shares of all tokens."""
    return together(mix(apart(docs), load(spark, data_dir, "labels")).where("chosen"), docs)


def deal_into_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add each document's virtual slot and its shard of near equal bytes."""
    slot_map = stored(plan_map(slot_sizes(row_sizes(docs)), SHARDS), "slot_map")
    return assign_shards(docs, slot_map)


STAGES = [
    ("language_id", identify_languages),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_benchmark_text),
    ("mixing", mix_domains),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents under ``data_dir``."""
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
