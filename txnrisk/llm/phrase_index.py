"""Benchmark passages in a corpus, found through a positional inverted index.

The index holds the postings of the rarest term of every benchmark phrase: where
it stands in each document, and the words around it.  A phrase starts where its
term's position, less the term's offset, falls; the other terms are then compared
at their own offsets.  Common words never need a posting.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.llm.common import load, stored

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
KEY = ["doc_id", "text_hash"]


def words_of(text: str) -> Column:
    """The words of a text: runs of digits, letters and all non-ASCII characters, with A-Z lower-cased."""
    plain = F.octet_length(text) == F.length(text)
    lowered = F.when(plain, F.lower(text)).otherwise(F.translate(F.col(text), _CAPITALS, _CAPITALS.lower()))
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), _BREAKS), "")


def phrases(items: DataFrame, length: int) -> DataFrame:
    """``(item_id, phrase)`` for each run of ``length`` words; a shorter item is one phrase, an empty one none."""
    words = items.select("item_id", words_of("text").alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - length + 1, F.lit(1)))
    return words.select("item_id", "w", F.explode(starts).alias("at")).select("item_id", F.slice("w", F.col("at"), length).alias("phrase")).distinct()


def _corpus(docs: DataFrame) -> DataFrame:
    text = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return text.select("doc_id", F.xxhash64("text").alias("text_hash"), words_of("text").alias("w"))


def anchors(corpus: DataFrame, wanted: DataFrame, changed: int) -> DataFrame:
    """For each phrase its ``changed + 1`` rarest terms over the whole corpus, with their offsets."""
    terms = wanted.select("item_id", "phrase", F.posexplode("phrase").alias("offset", "term"))
    known = F.broadcast(terms.select("term").distinct())
    counts = corpus.select(F.explode("w").alias("term")).join(known, "term").groupBy("term").agg(F.count("*").alias("n"))
    order = Window.partitionBy("item_id", "phrase").orderBy(F.coalesce("n", F.lit(0)), "offset")
    return (
        terms.join(counts, "term", "left")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= changed + 1)
        .select("item_id", "phrase", "offset", "term")
    )


def postings(corpus: DataFrame, terms: DataFrame, around: int) -> DataFrame:
    """The positions of ``terms`` in every document, each with up to ``around`` words on both sides.

    ``before`` says how many of the words in ``near`` stand before the term.
    """
    found = corpus.select(*KEY, "w", F.posexplode("w").alias("position", "term")).join(F.broadcast(terms), "term")
    before = F.least(F.col("position"), F.lit(around))
    near = F.slice("w", F.col("position") - before + 1, before + around + 1)
    return found.select("term", *KEY, "position", before.alias("before"), near.alias("near"))


def phrase_matches(docs: DataFrame, items: DataFrame, length: int = 10, changed: int = 0, block: int = 100_000) -> DataFrame:
    """Where the phrases of ``items`` stand in ``docs``.

    Returns ``doc_id``, ``text_hash`` (with doc_id it names the row), ``item_id``,
    ``start`` (word position from 0) and ``n_words``.  With ``changed`` above 0 a
    match may differ from the phrase in so many places (a proximity match), but
    shares one word at least; the phrase is then looked up by that many more terms, so none is missed.

    The benchmark is searched in blocks of about ``block`` phrases, which bounds
    what is broadcast; each block reads all documents.
    """
    corpus = _corpus(docs)
    wanted = stored(phrases(items.select("item_id", F.col("text").cast("string")), length), "phrases")
    blocks = -(-wanted.count() // block)
    results = []
    for number in range(max(blocks, 1)):
        part = wanted.where(F.pmod(F.xxhash64("phrase"), F.lit(max(blocks, 1))) == number)
        chosen = stored(anchors(corpus, part, changed), "anchors")
        index = stored(postings(corpus, chosen.select("term").distinct(), length - 1), "postings")
        from_start = F.col("before") - F.col("offset")
        same = F.slice("near", from_start + 1, F.size("phrase"))
        if changed:
            equal = F.filter(F.zip_with(same, "phrase", lambda x, y: x.eqNullSafe(y)), lambda x: x)
            matches = (F.size(same) == F.size("phrase")) & (F.size(equal) >= F.size("phrase") - changed)
        else:
            matches = same == F.col("phrase")
        results.append(
            index.join(F.broadcast(chosen), "term")  # at most a block of phrases; a common term stays spread over all tasks
            .where(from_start >= 0)
            .where(matches)
            .select(*KEY, "item_id", (F.col("position") - F.col("offset")).alias("start"), F.size("phrase").alias("n_words"))
        )
    return reduce(DataFrame.unionByName, results).distinct()


def contamination(docs: DataFrame, items: DataFrame, length: int = 10, changed: int = 0) -> DataFrame:
    """Per row of ``docs`` how much of it comes from ``items``.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside any match),
    ``n_items``, ``items_sha256`` (SHA-256 of the matching item_ids, sorted as
    strings and joined by commas), ``contaminated`` and ``text_hash``.

    A null or empty text has no words and no hits; items without words match
    nothing; repeated rows and repeated items share their result.
    """
    matches = stored(phrase_matches(docs, items, length, changed), "matches")
    places = matches.select(*KEY, "start", "n_words").distinct()
    covered = places.select(*KEY, F.explode(F.sequence(F.col("start"), F.col("start") + F.col("n_words") - 1)).alias("p"))
    hits = covered.distinct().groupBy(*KEY).agg(F.count("*").alias("n_hit"))
    named = matches.select(*KEY, F.col("item_id").cast("string").alias("item")).distinct()
    listed = named.groupBy(*KEY).agg(F.array_sort(F.collect_list("item")).alias("items"))
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_hash") == F.col("found_hash"))
    found = hits.withColumnsRenamed({"doc_id": "found_id", "text_hash": "found_hash"}).join(listed, same).drop(*KEY)
    sizes = _corpus(docs).select(*KEY, F.size("w").cast("long").alias("n_words"))
    none = F.array().cast("array<string>")
    return sizes.join(found, same, "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(F.coalesce("items", none)).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.coalesce("items", none), ","), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"), "text_hash",
    )


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return contamination(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))
