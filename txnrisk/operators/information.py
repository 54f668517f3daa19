"""Mutual information of features with the label, by nearest neighbours on each feature's axis.

For every row the distance to its k-th nearest neighbour of the same label is
found, then all rows closer than that are counted.  Few of them where the
label is rare elsewhere means that the feature tells the labels apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.operators.models import FEATURES, selection_frame
from txnrisk.operators.ordering import descending_cumulative, with_row_index
from txnrisk.session import cut_lineage

BLOCK_ROWS = 1_000_000


def digamma(x: Column) -> Column:
    """The digamma function of positive numbers, to about 1e-10."""
    y = x + 6
    tail = F.log(y) - 1 / (2 * y) - 1 / (12 * y**2) + 1 / (120 * y**4) - 1 / (252 * y**6)
    return tail - sum(1 / (x + i) for i in range(6))


def neighbour_bounds(long: DataFrame, k: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``long(feature, x, label)`` with the open interval ``low``..``high`` that ends at the k-th nearest row of the same label.

    If that row has the same ``x``, both ends are ``x`` itself.  ``same`` counts the label's rows and ``near`` is
    the k in use, smaller for rare labels; a label with a single row is left out.
    Rows are numbered along the axis of their feature and label; blocks of neighbours also see ``k``
    rows of the blocks beside them, so the result is exact and no task holds an axis.
    """
    keys = ["feature", "label"]
    sizes = long.groupBy(*keys).agg(F.count("*").alias("same")).where("same > 1")
    placed = with_row_index(long, [F.col("x")], "x", partition_by=keys, name="_i").join(F.broadcast(sizes), keys)
    block, inside = F.floor(F.col("_i") / block_rows), F.pmod("_i", F.lit(block_rows))
    seen_by = F.array_compact(F.array(block, F.when(inside < k, block - 1), F.when(inside >= block_rows - k, block + 1)))
    rows = placed.withColumn("_home", block).withColumn("_block", F.explode(seen_by))
    around = Window.partitionBy(*keys, "_block").orderBy("_i").rowsBetween(-k, k)
    by_distance = F.array_sort(F.transform(F.collect_list("x").over(around), lambda other: F.struct(F.abs(other - F.col("x")).alias("d"), other.alias("x"))))
    near = F.least(F.lit(k), F.col("same") - 1).cast("int")
    found = rows.withColumn("_n", F.element_at(by_distance, near + 1)).where("_block = _home")
    other = 2 * F.col("x") - F.col("_n.x")
    return found.select("feature", "x", "label", "same", near.alias("near"), F.least("_n.x", other).alias("low"), F.greatest("_n.x", other).alias("high"))


def nearest_information(frame: DataFrame, features: list[str] = FEATURES, k: int = 3) -> DataFrame:
    """``(feature, mutual_information)`` in nats of each feature of ``frame`` with its ``label``; missing values are left out."""
    items = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x")) for c in features])
    long = frame.select("label", F.explode(items).alias("_f")).select("label", "_f.*").where(F.col("x").isNotNull() & ~F.isnan("x"))
    rows = cut_lineage(neighbour_bounds(long, k))
    # How many rows lie below each value that occurs as a row or as an end of an interval.
    ends = rows.select("feature", F.explode(F.array(F.struct("x", F.lit(1).alias("n")), F.struct(F.col("low").alias("x"), F.lit(0).alias("n")), F.struct(F.col("high").alias("x"), F.lit(0).alias("n")))).alias("_e"))
    values = ends.select("feature", "_e.*").groupBy("feature", "x").agg(F.sum("n").alias("n"))
    from_here = cut_lineage(descending_cumulative(values, ["feature"], "x", ["n"]))
    above = lambda end: from_here.select("feature", F.col("x").alias(end), F.col("n").alias(f"{end}_n"), F.col("cum_n").alias(f"{end}_from"))
    intervals = rows.groupBy("feature", "low", "high", "same", "near").agg(F.count("*").alias("rows"))
    counted = intervals.join(above("low"), ["feature", "low"]).join(above("high"), ["feature", "high"])
    within = F.when(F.col("low") == F.col("high"), F.col("low_n")).otherwise(F.col("low_from") - F.col("low_n") - F.col("high_from"))
    term = F.col("rows") * (digamma(F.col("near")) - digamma(F.col("same")) - digamma(within))
    sums = counted.groupBy("feature").agg(F.sum("rows").alias("n"), F.sum(term).alias("t"))
    return sums.select("feature", F.greatest(F.lit(0.0), digamma(F.col("n")) + F.col("t") / F.col("n")).alias("mutual_information"))


def mutual_information(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Job: mutual information of each feature with the fraud label; the ``k`` most informative are selected."""
    found = nearest_information(selection_frame(spark, data_dir))
    order = Window.partitionBy(F.lit(0)).orderBy(F.desc("mutual_information"), "feature")
    ranked = found.withColumn("rank", F.row_number().over(order))
    return ranked.withColumn("selected", F.col("rank") <= k)
