"""Global order and exact quantiles without funnelling rows into one task.

Spark windows without ``partitionBy`` move every row into a single task.
The helpers here give the same answers from range buckets instead:

* ``with_row_index`` -- a 0-based position in a global sort order.  Rows are
  split into range buckets of the leading sort key (boundaries from an
  approximate quantile sketch), numbered inside each bucket, and shifted by
  the counts of the earlier buckets (a table of at most ``max_buckets`` rows).
* ``trailing_blocks`` -- re-blocks rows by ``index div block_rows`` and copies
  the last ``k - 1`` rows of each block into the next, so that a row-frame
  window of length ``k`` partitioned by block equals the global one.
* ``exact_percentiles`` -- linear-interpolated percentiles (pandas' default)
  per group.  An approximate sketch brackets each target rank; only the rows
  inside the bracket are ranked exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

INDEX = "_pos"
BLOCK = "_block"
ROWS_PER_BUCKET = 100_000  # small enough for a medium table to keep all cores busy
CARRY = "_carry"


def range_bounds(df: DataFrame, column: str, rows_per_bucket: int, max_buckets: int) -> list[float]:
    """Boundaries cutting ``column`` into about n / rows_per_bucket equal-count ranges.

    One aggregate returns the row count and a sketch of the column; when the
    data fits one bucket no boundary is needed.
    """
    grid = 64
    probs = [i / grid for i in range(1, grid)]
    row = df.agg(F.count(F.lit(1)).alias("n"), F.percentile_approx(column, probs, 10000).alias("q")).first()
    n = row["n"]
    buckets = max(1, min(max_buckets, math.ceil(n / rows_per_bucket)))
    if buckets <= 1:
        return []
    if buckets > grid:
        probs = [i / buckets for i in range(1, buckets)]
        approx = df.agg(F.percentile_approx(column, probs, 10000)).first()[0] or []
    else:
        step = grid / buckets
        approx = [row["q"][min(grid - 2, int(round(i * step)) - 1)] for i in range(1, buckets)] if row["q"] else []
    return sorted({float(b) for b in approx if b is not None})


def with_bucket(df: DataFrame, column: str, bounds: list[float], name: str = BLOCK, descending: bool = False) -> DataFrame:
    """Add ``name``: the range bucket of ``column`` among sorted ``bounds`` (binary search in the JVM).

    Ascending, bucket i holds values in [bounds[i-1], bounds[i]); descending
    numbers the buckets from the top, so bucket 0 holds the largest values.
    Nulls have a bucket of their own where Spark sorts them: first ascending, last descending.
    """
    if not bounds:
        return df.withColumn(name, F.lit(0))
    from pyspark.ml.feature import Bucketizer

    tmp = f"{name}_asc"
    splits = [-float("inf"), *bounds, float("inf")]
    cut = Bucketizer(splits=splits, inputCol=column, outputCol=tmp, handleInvalid="keep").transform(df)
    asc = F.when(F.col(column).isNull(), F.lit(-1)).otherwise(F.col(tmp).cast("int"))
    return cut.withColumn(name, (F.lit(len(bounds)) - asc) if descending else asc).drop(tmp)


def join_on_equal_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join in which null keys match each other; the keys appear once."""
    named = right.withColumnsRenamed({k: f"_r_{k}" for k in keys})
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_r_{k}"))
    return left.join(named, same).drop(*[f"_r_{k}" for k in keys])


def with_row_index(
    df: DataFrame,
    order: list[Column],
    lead: str,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    max_buckets: int = 4096,
    partition_by: list[str] | None = None,
    name: str = INDEX,
) -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order``.

    ``lead`` is the leading sort column (ascending, nulls first); ``order`` is
    the full ordering and must start with it.  With ``partition_by`` the
    position restarts for every key, so a hot key is still numbered by many
    tasks: the buckets split it by ``lead`` and the offsets come from a small
    per-(key, bucket) count table.
    """
    keys = list(partition_by or [])
    bounds = range_bounds(df, lead, rows_per_bucket, max_buckets)
    tagged = with_bucket(df, lead, bounds)
    counts = tagged.groupBy(*keys, BLOCK).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, BLOCK, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    local = Window.partitionBy(*keys, BLOCK).orderBy(*order)
    numbered = tagged.withColumn("_local", F.row_number().over(local) - 1)
    return (
        join_on_equal_keys(numbered, offsets, [*keys, BLOCK])
        .withColumn(name, (F.col("_local") + F.col("_offset")).cast("long"))
        .drop("_local", "_offset", BLOCK)
    )


def trailing_blocks(df: DataFrame, k: int, block_rows: int = 1_000_000, index: str = INDEX) -> DataFrame:
    """Tag rows with ``_block`` and copy each block's last ``k - 1`` rows into the next.

    Copies carry ``_carry = true``; a window ``partitionBy(_block)
    .orderBy(index).rowsBetween(-(k - 1), 0)`` is then exact for every
    non-copy row, and each block holds at most ``block_rows + k - 1`` rows.
    """
    block_rows = max(block_rows, k)
    blk = F.floor(F.col(index) / F.lit(block_rows)).cast("long")
    tail = (F.col(index) % F.lit(block_rows)) >= F.lit(block_rows - (k - 1))
    targets = F.when(
        tail & F.lit(k > 1),
        F.array(
            F.struct(blk.alias(BLOCK), F.lit(False).alias(CARRY)),
            F.struct((blk + 1).alias(BLOCK), F.lit(True).alias(CARRY)),
        ),
    ).otherwise(F.array(F.struct(blk.alias(BLOCK), F.lit(False).alias(CARRY))))
    return df.withColumn("_t", F.explode(targets)).select("*", "_t.*").drop("_t")


def exact_percentiles(
    df: DataFrame,
    value: str,
    probs: list[float],
    by: list[str] | None = None,
    accuracy: int = 100_000,
    max_groups: int = 1_000_000,
) -> DataFrame:
    """Linear-interpolated percentiles of ``value`` per ``by`` group.

    Returns ``by..., q, value``.  Nulls and NaN are ignored.  For each group
    and ``q`` the target ranks are floor and ceil of (n - 1) q.  A quantile
    sketch with rank error n / ``accuracy`` gives a value bracket around them;
    one pass counts the rows below the bracket, and only rows inside it
    (about 6 n / ``accuracy`` per target) are ranked by a window; brackets
    still larger than ``accuracy`` rows are narrowed once more by a grid
    sketch of their own rows (``_narrow_brackets``).  The bracket
    table has one row per (group, q) and is broadcast only after its size
    has been checked against ``max_groups``.
    """
    by = list(by or [])
    v = F.nanvl(F.col(value).cast("double"), F.lit(None).cast("double"))
    rows = df.select(*by, v.alias("_v")).where(F.col("_v").isNotNull())
    margin = 3.0 / accuracy
    widened = sorted({min(1.0, max(0.0, p + d)) for p in probs for d in (-margin, margin)})
    sketch = rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", widened, accuracy).alias("_approx"),
        F.min("_v").alias("_min"),
        F.max("_v").alias("_max"),
    )
    # The sketch's rank error is n / accuracy, and its rank convention differs
    # from the interpolation targets by up to two rows; groups of at most
    # ``accuracy`` rows are therefore ranked whole, larger ones in the bracket.
    small = F.col("_n") <= F.lit(accuracy)
    brackets = []
    for i, p in enumerate(probs):
        lo_i = widened.index(min(1.0, max(0.0, p - margin)))
        hi_i = widened.index(min(1.0, max(0.0, p + margin)))
        pos = (F.col("_n") - 1).cast("double") * F.lit(float(p))
        brackets.append(
            sketch.select(
                *by,
                F.lit(float(p)).alias("q"),
                F.floor(pos).cast("long").alias("_r0"),
                F.ceil(pos).cast("long").alias("_r1"),
                (pos - F.floor(pos)).alias("_frac"),
                (F.col("_min") if p - margin <= 0 else F.when(small, F.col("_min")).otherwise(F.col("_approx")[lo_i])).alias("_lo"),
                (F.col("_max") if p + margin >= 1 else F.when(small, F.col("_max")).otherwise(F.col("_approx")[hi_i])).alias("_hi"),
            )
        )
    table = brackets[0]
    for b in brackets[1:]:
        table = table.unionByName(b)
    table = table.cache()
    size = table.count()
    if size > max_groups:
        raise ValueError(f"{size} (group, quantile) pairs exceed the bracket table bound {max_groups}")
    if not by:
        rows, table, by = rows.withColumn("_all", F.lit(0)), table.withColumn("_all", F.lit(0)), ["_all"]
    joined = rows.join(F.broadcast(table), by)
    below = joined.where(F.col("_v") < F.col("_lo")).groupBy(*by, "q").agg(F.count(F.lit(1)).alias("_below"))
    inside = joined.where((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
    inside, below = _narrow_brackets(inside, below, by, accuracy)
    rank = Window.partitionBy(*by, "q").orderBy("_v")
    ranked = (
        inside.withColumn("_rn", F.row_number().over(rank) - 1)
        .join(below, [*by, "q"], "left")
        .withColumn("_g", F.col("_rn") + F.coalesce(F.col("_below"), F.lit(0)))
        .where((F.col("_g") == F.col("_r0")) | (F.col("_g") == F.col("_r1")))
    )
    result = ranked.groupBy(*by, "q").agg(
        (
            F.min(F.when(F.col("_g") == F.col("_r0"), F.col("_v")))
            + F.first("_frac")
            * (F.max(F.when(F.col("_g") == F.col("_r1"), F.col("_v"))) - F.min(F.when(F.col("_g") == F.col("_r0"), F.col("_v"))))
        ).alias("value")
    )
    return result.drop("_all")


def _narrow_brackets(inside: DataFrame, below: DataFrame, by: list[str], accuracy: int) -> tuple[DataFrame, DataFrame]:
    """Second bracket level for (group, q) pairs whose bracket still holds more than ``accuracy`` rows.

    A grid sketch over only the bracket's rows (G points, G at most 1,000 and
    at most a tenth of the smallest such bracket, so grid steps span at least
    ten rows) narrows each target to two grid steps on either side; the rows
    between the old and the new lower edge are added to the count below.
    """
    counts = inside.groupBy(*by, "q").agg(F.count(F.lit(1)).alias("_m"))
    big = counts.where(F.col("_m") > F.lit(accuracy)).cache()
    stats = big.agg(F.count(F.lit(1)).alias("k"), F.min("_m").alias("m")).first()
    if not stats["k"]:
        return inside, below
    grid_n = int(min(1000, max(10, stats["m"] // 10)))
    grid = [i / grid_n for i in range(grid_n + 1)]
    sketch = inside.join(F.broadcast(big.select(*by, "q")), [*by, "q"]).groupBy(*by, "q").agg(
        F.percentile_approx("_v", grid, accuracy).alias("_grid"), F.count(F.lit(1)).alias("_m"),
        F.first("_r0").alias("_r0"), F.first("_r1").alias("_r1"),
    )
    local = sketch.join(below, [*by, "q"], "left").withColumn("_b", F.coalesce(F.col("_below"), F.lit(0)))
    step = F.lit(float(grid_n)) / F.col("_m").cast("double")
    i_lo = F.greatest(F.floor((F.col("_r0") - F.col("_b")).cast("double") * step) - 2, F.lit(0)).cast("int")
    i_hi = F.least(F.ceil((F.col("_r1") - F.col("_b")).cast("double") * step) + 2, F.lit(grid_n)).cast("int")
    narrow = local.select(
        *by, "q", F.element_at("_grid", i_lo + 1).alias("_lo2"), F.element_at("_grid", i_hi + 1).alias("_hi2")
    )
    marked = inside.join(F.broadcast(narrow), [*by, "q"], "left")
    lo = F.coalesce(F.col("_lo2"), F.col("_lo"))
    hi = F.coalesce(F.col("_hi2"), F.col("_hi"))
    skipped = marked.where(F.col("_v") < lo).groupBy(*by, "q").agg(F.count(F.lit(1)).alias("_skipped"))
    below = below.join(skipped, [*by, "q"], "full").select(
        *by, "q", (F.coalesce(F.col("_below"), F.lit(0)) + F.coalesce(F.col("_skipped"), F.lit(0))).alias("_below")
    )
    inside = marked.where((F.col("_v") >= lo) & (F.col("_v") <= hi)).drop("_lo2", "_hi2")
    return inside, below


def percentile_map(df: DataFrame, value: str, probs: list[float]) -> dict[float, float | None]:
    """Table-wide exact percentiles as fitted parameters (q -> value)."""
    out = {float(p): None for p in probs}
    for row in exact_percentiles(df, value, probs).collect():
        out[float(row["q"])] = row["value"]
    return out


def descending_cumulative(
    df: DataFrame,
    keys: list[str],
    score: str,
    values: list[str],
    rows_per_bucket: int = ROWS_PER_BUCKET,
    max_buckets: int = 4096,
    previous: bool = False,
) -> DataFrame:
    """Add ``cum_<v>``: the sum of ``v`` over rows of the same keys with score >= this row's.

    ``df`` holds one row per (keys, score).  Scores are cut into range buckets
    (highest first); each (keys, bucket) is summed locally by a window and
    shifted by the totals of the higher buckets, read from a table with one
    row per (keys, bucket).  No key's scores are gathered in one task.  With
    ``previous`` the next larger score of the same keys is added as
    ``next_<score>`` (null for the largest), carried across bucket edges by
    the same small table.
    """
    bounds = range_bounds(df, score, rows_per_bucket, max_buckets)
    # Bucket 0 holds the highest scores.
    tagged = with_bucket(df, score, bounds, descending=True)
    totals = tagged.groupBy(*keys, BLOCK).agg(*[F.sum(v).alias(f"_t_{v}") for v in values], F.min(score).alias("_low"))
    higher = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, BLOCK,
        *[F.coalesce(F.sum(f"_t_{v}").over(higher), F.lit(0)).alias(f"_o_{v}") for v in values],
        F.lag("_low").over(Window.partitionBy(*keys).orderBy(BLOCK)).alias("_edge"),
    )
    local = Window.partitionBy(*keys, BLOCK).orderBy(F.col(score).desc()).rowsBetween(Window.unboundedPreceding, 0)
    out = join_on_equal_keys(tagged, offsets, [*keys, BLOCK])
    for v in values:
        out = out.withColumn(f"cum_{v}", F.sum(v).over(local) + F.col(f"_o_{v}"))
    if previous:
        before = Window.partitionBy(*keys, BLOCK).orderBy(F.col(score).desc())
        out = out.withColumn(f"next_{score}", F.coalesce(F.lag(score).over(before), F.col("_edge")))
    return out.drop(BLOCK, "_edge", *[f"_o_{v}" for v in values])
