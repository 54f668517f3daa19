"""Model training, splitting and sampling on Spark.

* Splits and samples rank rows by a repeatable hash of the transaction id
  (``hash_uniform``), numbered per label with bucketed positions, so they
  are identical on any cluster and no label's rows meet in one task.
* Boosted trees, random forest, perceptron and logistic models are
  ``pyspark.ml`` estimators; only fitted parameters reach the driver.
* The isolation forest is grown tree by tree: each tree's 256-row sample is
  drawn by hashing, trees are built in parallel with ``applyInPandas``, and
  the fitted forest (a few hundred small arrays) scores rows with
  ``mapInPandas``.
* SMOTE needs each fraud row's nearest fraud neighbours; ``neighbours`` finds
  them exactly, cell by cell, so no task holds all fraud rows.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.functions.columns import V_COLUMNS, clean_double, hash_uniform
from txnrisk.operators.neighbours import exact_neighbours
from txnrisk.operators.ordering import percentile_map, with_row_index
from txnrisk.operators.sigmoid_network import fit_weights
from txnrisk.session import cut_lineage, fresh_dir, job_dir, run_together, spread_rows
from txnrisk.sources.tables import latest_copy, read_table

FEATURES = ["elapsed_seconds", *V_COLUMNS, "amount"]
SPLIT_SALT = "split"
SPLIT_SHARES = (0.7, 0.1)


# ---------------------------------------------------------------- training frame and splits


def training_frame(txns: DataFrame) -> DataFrame:
    """Latest copy of each labelled transaction: id, label and the 30 features (NaN as null)."""
    latest = latest_copy(txns.select("transaction_id", "ingestion_timestamp", "is_fraud", *FEATURES))
    return latest.where(F.col("is_fraud").isNotNull()).select(
        "transaction_id", F.col("is_fraud").cast("int").alias("label"), *[clean_double(c).alias(c) for c in FEATURES]
    )


def stratified_split(frame: DataFrame, shares: tuple[float, float] = SPLIT_SHARES, salt: str = SPLIT_SALT) -> DataFrame:
    """Add ``split``: per label, the first floor(0.7 n) rows by u(salt, id) train, the next floor(0.1 n) validation."""
    ranked = with_row_index(
        frame.withColumn("_u", hash_uniform(salt, "transaction_id")),
        [F.col("_u"), F.col("transaction_id")], "_u", partition_by=["label"], name="_rank",
    )
    counts = frame.groupBy("label").agg(F.count(F.lit(1)).alias("_n"))
    n_train = F.floor(F.col("_n") * F.lit(shares[0]))
    n_val = F.floor(F.col("_n") * F.lit(shares[1]))
    split = F.when(F.col("_rank") < n_train, "train").when(F.col("_rank") < n_train + n_val, "validation").otherwise("test")
    return ranked.join(F.broadcast(counts), "label").withColumn("split", split).drop("_u", "_rank", "_n")


def split_stratified(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Job: 70/10/20 stratified split by id hash; the splits are written partitioned by split."""
    split = stratified_split(training_frame(read_table(spark, data_dir, "card_txns")))
    split.write.partitionBy("split").parquet(fresh_dir(out_dir or job_dir(spark, "splits")))
    return split.select("transaction_id", "label", "split")


SPLIT_STRATIFIED_SQL = """
WITH t AS (
  SELECT transaction_id, is_fraud AS label FROM card_txns
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_timestamp DESC) = 1
), l AS (SELECT * FROM t WHERE label IS NOT NULL),
r AS (
  SELECT transaction_id, label,
    row_number() OVER (PARTITION BY label ORDER BY ('0x' || substr(md5('split:' || transaction_id), 1, 8))::BIGINT, transaction_id) - 1 AS rk,
    count(*) OVER (PARTITION BY label) AS n
  FROM l
)
SELECT transaction_id, CAST(label AS INTEGER) AS label,
  CASE WHEN rk < floor(n * 0.7) THEN 'train' WHEN rk < floor(n * 0.7) + floor(n * 0.1) THEN 'validation' ELSE 'test' END AS split
FROM r
"""


def time_split(frame: DataFrame, test_share: float = 0.2, val_share: float = 0.1) -> DataFrame:
    """The last int(0.2 n) rows in time order are test, the int(0.1 n) before them validation."""
    n = frame.count()
    n_test, n_val = int(n * test_share), int(n * val_share)
    if n - n_test - n_val <= 0:
        raise ValueError("time split leaves no training rows")
    ranked = with_row_index(frame, [F.col("elapsed_seconds"), F.col("transaction_id")], "elapsed_seconds", name="_rank")
    split = F.when(F.col("_rank") >= n - n_test, "test").when(F.col("_rank") >= n - n_test - n_val, "validation").otherwise("train")
    return ranked.withColumn("split", split).drop("_rank")


def split_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: chronological train/validation/test split of the labelled transactions."""
    frame = training_frame(read_table(spark, data_dir, "card_txns"))
    return time_split(frame).select("transaction_id", "elapsed_seconds", "split")


SPLIT_BY_TIME_SQL = """
WITH t AS (
  SELECT transaction_id, elapsed_seconds, is_fraud FROM card_txns
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_timestamp DESC) = 1
), l AS (SELECT *, row_number() OVER (ORDER BY elapsed_seconds, transaction_id) - 1 AS rk, count(*) OVER () AS n
         FROM t WHERE is_fraud IS NOT NULL)
SELECT transaction_id, elapsed_seconds,
  CASE WHEN rk >= n - CAST(floor(n * 0.2) AS BIGINT) THEN 'test'
       WHEN rk >= n - CAST(floor(n * 0.2) AS BIGINT) - CAST(floor(n * 0.1) AS BIGINT) THEN 'validation' ELSE 'train' END AS split
FROM l
"""


def uniform_sample(frame: DataFrame, size: int = 20_000, seed: int = 42) -> DataFrame:
    """Exactly min(size, n) distinct rows, uniformly, without replacement; the seed fixes the draw.

    Rows are ordered by a seeded hash of their id -- a random permutation
    that does not depend on partitioning -- and the first ``size`` kept
    (a distributed top-k, so only ``size`` rows meet in one place).
    """
    return frame.orderBy(hash_uniform(f"sample-{seed}", "transaction_id"), "transaction_id").limit(size)


def sample_rows(spark: SparkSession, data_dir: str, size: int = 20_000, seed: int = 42) -> DataFrame:
    """Job: an exact-size uniform sample of transactions."""
    latest = latest_copy(read_table(spark, data_dir, "card_txns").select("transaction_id", "ingestion_timestamp", "amount", "is_fraud"))
    return uniform_sample(latest.select("transaction_id", "amount", "is_fraud"), size, seed)


# ---------------------------------------------------------------- preparation


def impute_amount(frame: DataFrame, median: float | None) -> DataFrame:
    return frame.withColumn("amount", F.coalesce(F.col("amount"), F.lit(median))) if median is not None else frame


def prepared_splits(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, float | None]:
    """(split frame with a null-free amount, checkpointed; training median of amount)."""
    split = stratified_split(cut_lineage(training_frame(read_table(spark, data_dir, "card_txns"))))
    split = spread_rows(split, "transaction_id")
    median = percentile_map(split.where(F.col("split") == "train"), "amount", [0.5])[0.5]
    ready = impute_amount(split, median)
    return ready, split, median


def assembler(output: str = "features") -> VectorAssembler:
    return VectorAssembler(inputCols=FEATURES, outputCol=output, handleInvalid="keep")


def class_weights(train: DataFrame) -> tuple[float, int, int]:
    c = train.groupBy("label").count().collect()
    counts = {r["label"]: r["count"] for r in c}
    neg, pos = counts.get(0, 0), counts.get(1, 0)
    return (neg / pos if pos else 1.0), neg, pos


def positive_score(model_output: DataFrame | None, prob: str = "probability") -> Column:
    """Probability of the fraud class from a classifier's probability vector."""
    return vector_to_array(F.col(prob))[1]


# ---------------------------------------------------------------- members


def boosted_trees(train: DataFrame, trees: int = 300, depth: int = 6, rate: float = 0.1, sample: float = 0.8,
                  columns: float = 0.8, min_leaf: int = 1, seed: int = 42) -> PipelineModel:
    """Logistic boosting with positives weighted by the negative/positive ratio.

    Trees see the shares ``sample`` of the rows and ``columns`` of the features.
    """
    ratio, _, _ = class_weights(train)
    weighted = train.withColumn("_w", F.when(F.col("label") == 1, F.lit(ratio)).otherwise(F.lit(1.0)))
    gbt = GBTClassifier(featuresCol="features", labelCol="label", weightCol="_w", maxIter=trees, maxDepth=depth,
                        stepSize=rate, subsamplingRate=sample, featureSubsetStrategy=str(columns),
                        minInstancesPerNode=min_leaf, seed=seed)
    return Pipeline(stages=[assembler(), gbt]).fit(weighted)


def random_forest(train: DataFrame, trees: int = 300, depth: int = 10, min_leaf: int = 2, seed: int = 42) -> PipelineModel:
    """Random forest with balanced class weights and square-root feature sampling."""
    _, neg, pos = class_weights(train)
    n = neg + pos
    weight = F.when(F.col("label") == 1, F.lit(n / (2.0 * max(pos, 1)))).otherwise(F.lit(n / (2.0 * max(neg, 1))))
    rf = RandomForestClassifier(featuresCol="features", labelCol="label", weightCol="_w", numTrees=trees, maxDepth=depth,
                                minInstancesPerNode=min_leaf, featureSubsetStrategy="sqrt", seed=seed)
    return Pipeline(stages=[assembler(), rf]).fit(train.withColumn("_w", weight))


def balancing_copies(train: DataFrame) -> DataFrame:
    """Add ``copies``: how often a row counts so that the classes balance (fraud rows floor or ceil of the ratio, others once)."""
    _, neg, pos = class_weights(train)
    if pos == 0 or neg <= pos:
        return train.withColumn("copies", F.lit(1))
    extra = neg - pos
    ranked = with_row_index(train.where(F.col("label") == 1).withColumn("_u", hash_uniform("oversample", "transaction_id")),
                            [F.col("_u"), F.col("transaction_id")], "_u", name="_r")
    copies = F.lit(1 + extra // pos) + F.when(F.col("_r") < F.lit(extra % pos), 1).otherwise(0)
    others = train.where(F.col("label") != 1).withColumn("copies", F.lit(1))
    return others.unionByName(ranked.withColumn("copies", copies.cast("int")).drop("_u", "_r"))


def perceptron(train: DataFrame, layers: tuple[int, ...] = (128, 64, 32), epochs: int = 300, seed: int = 42) -> PipelineModel:
    """Multilayer perceptron on standardised features, trained on class-balanced rows.

    MLlib's perceptron with sigmoid hidden units; the layer sizes and epoch
    limit follow the service's network.  Its weights come from
    ``sigmoid_network``, which counts a fraud row several times instead of
    repeating it.
    """
    balanced = spread_rows(balancing_copies(train), "transaction_id")
    repeated = balanced.select("copies", *FEATURES).withColumn("_c", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    scaler = StandardScaler(inputCol="features", outputCol="scaled", withMean=True, withStd=True)
    scaling = Pipeline(stages=[assembler(), scaler]).fit(repeated)
    scaled = scaling.transform(balanced)
    sizes = [len(FEATURES), *layers, 2]
    mlp = MultilayerPerceptronClassifier(featuresCol="scaled", labelCol="label", layers=sizes, maxIter=0, seed=seed, blockSize=128)
    few = scaled.limit(1).cache()  # without iterations a fit only wraps its first weights
    start = mlp.fit(few).weights.toArray()
    found = fit_weights(scaled, sizes, start, epochs)
    return PipelineModel([*scaling.stages, mlp.setInitialWeights(Vectors.dense(found)).fit(few)])


def score_with(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return model.transform(rows).select("transaction_id", "label", positive_score(None).alias("score"))


def _member_job(spark: SparkSession, data_dir: str, fit, name: str, out_dir: str | None) -> DataFrame:
    ready, _, _ = prepared_splits(spark, data_dir)
    model = fit(ready.where(F.col("split") == "train"))
    model.write().save(fresh_dir((out_dir or job_dir(spark, "models")) + f"/{name}"))
    return score_with(model, ready.where(F.col("split") == "test"))


def train_random_forest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Job: fit the random-forest member on the training split and score the test split."""
    return _member_job(spark, data_dir, random_forest, "random_forest", out_dir)


# ---------------------------------------------------------------- isolation forest


def average_path(n: float) -> float:
    """Average path length of an unsuccessful search in a binary search tree of n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1.0) + 0.5772156649015329) - 2.0 * (n - 1.0) / n


def _grow_tree(x: np.ndarray, rng: np.random.Generator, features: np.ndarray, max_depth: int):
    """Arrays (feature, threshold, left, right, size) of one isolation tree."""
    feat, thr, left, right, size = [], [], [], [], []

    def build(idx: np.ndarray, depth: int) -> int:
        node = len(feat)
        feat.append(-1), thr.append(0.0), left.append(-1), right.append(-1), size.append(len(idx))
        if depth >= max_depth or len(idx) <= 1:
            return node
        sub = x[idx]
        spans = [(f, sub[:, f].min(), sub[:, f].max()) for f in features]
        spans = [s for s in spans if s[2] > s[1]]
        if not spans:
            return node
        f, lo, hi = spans[rng.integers(len(spans))]
        t = rng.uniform(lo, hi)
        mask = sub[:, f] < t
        feat[node], thr[node] = int(f), float(t)
        left[node] = build(idx[mask], depth + 1)
        right[node] = build(idx[~mask], depth + 1)
        return node

    build(np.arange(len(x)), 0)
    return feat, thr, left, right, size


def tree_arrays(tree: dict) -> tuple[np.ndarray, ...]:
    """Node arrays of a tree plus each node's expected remaining path length c(size)."""
    feat, thr, left, right, size = (np.asarray(tree[k]) for k in ("feat", "thr", "left", "right", "size"))
    extra = np.array([average_path(float(s)) for s in size], dtype=np.float64)
    return feat, thr, left, right, extra


def _steps(tree: dict) -> tuple[np.ndarray, ...]:
    """A tree for whole columns of rows: feature, threshold, both children, a leaf's path length, and the number of steps.

    A leaf is its own child, so every row takes the same number of steps.
    """
    feat, thr, left, right, extra = tree_arrays(tree)
    leaf, depth = feat < 0, np.zeros(len(feat))
    for node in np.flatnonzero(~leaf):  # parents stand before their children
        depth[[left[node], right[node]]] = depth[node] + 1
    own = np.arange(len(feat))
    children = np.column_stack([np.where(leaf, own, left), np.where(leaf, own, right)]).ravel()
    return np.where(leaf, 0, feat).astype(np.intp), thr, children, depth + extra, int(depth.max())


def _path_lengths(x: np.ndarray, steps: tuple[np.ndarray, ...]) -> np.ndarray:
    feat, thr, children, length, depth = steps
    values, start, node = x.ravel(), np.arange(len(x)) * x.shape[1], np.zeros(len(x), dtype=np.intp)
    for _ in range(depth):
        right = values.take(feat.take(node) + start) >= thr.take(node)
        node = children.take(2 * node + right)
    return length[node]


SCORED_ROWS = 2_000  # their values stay in a core's cache from tree to tree
TREE_SCHEMA = "tree int, feat array<int>, thr array<double>, left array<int>, right array<int>, size array<int>"


def fit_isolation_forest(train: DataFrame, trees: int = 300, sample_rows: int = 256, feature_share: float = 0.8,
                         seed: int = 42) -> dict:
    """Grow ``trees`` isolation trees on hashed 256-row samples of ``train`` (features as in FEATURES).

    Each row joins a tree's candidate pool with probability ~3 * sample / n
    (a hash of (id, tree)); the pool's ``sample_rows`` smallest hashes form
    the tree's sample, so every tree sees a bounded number of rows.
    """
    n = train.count()
    p = min(1.0, 3.0 * sample_rows / max(n, 1))
    psi = min(sample_rows, n)
    tree_ids = F.sequence(F.lit(0), F.lit(trees - 1))

    def h(t: Column) -> Column:
        return F.pmod(F.xxhash64(F.col("transaction_id"), t, F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))

    pools = train.select(
        "transaction_id", *FEATURES, F.explode(F.filter(tree_ids, lambda t: h(t) < F.lit(p))).alias("tree")
    ).withColumn("_h", F.pmod(F.xxhash64(F.col("transaction_id"), F.col("tree"), F.lit(seed + 1)), F.lit(1 << 30)))
    w = Window.partitionBy("tree").orderBy("_h", "transaction_id")
    samples = pools.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= psi)
    n_feat = len(FEATURES)
    keep = max(1, int(round(feature_share * n_feat)))
    depth_limit = int(math.ceil(math.log2(max(psi, 2))))

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        t = int(pdf["tree"].iloc[0])
        rng = np.random.default_rng(seed * 100_003 + t)
        x = pdf[FEATURES].to_numpy(dtype=np.float64)
        cols = np.sort(rng.choice(n_feat, size=keep, replace=False))
        feat, thr, left, right, size = _grow_tree(x, rng, cols, depth_limit)
        return pd.DataFrame({"tree": [t], "feat": [feat], "thr": [thr], "left": [left], "right": [right], "size": [size]})

    grown = samples.groupBy("tree").applyInPandas(grow, TREE_SCHEMA).collect()
    forest = [r.asDict() for r in grown]
    return {"trees": forest, "psi": psi, "features": FEATURES}


def isolation_scores(rows: DataFrame, forest: dict, keep: list[str]) -> DataFrame:
    """Score rows: ``anomaly_score`` = -2^(-E[h(x)] / c(psi)); lower is more anomalous."""
    spark = rows.sparkSession
    shared = spark.sparkContext.broadcast(forest)
    c = average_path(forest["psi"])
    feats = forest["features"]

    def score(batches):
        trees = [_steps(t) for t in shared.value["trees"]]
        for pdf in batches:
            x = pdf[feats].to_numpy(dtype=np.float64)
            x = np.ascontiguousarray(np.nan_to_num(x, nan=0.0))
            depth = np.zeros(len(pdf))
            for at in range(0, len(x), SCORED_ROWS):
                part = x[at : at + SCORED_ROWS]
                for tree in trees:
                    depth[at : at + SCORED_ROWS] += _path_lengths(part, tree)
            mean = depth / max(len(trees), 1)
            out = pdf[keep].copy()
            out["anomaly_score"] = -np.power(2.0, -mean / c) if c > 0 else -0.5
            yield out

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.select(*keep).schema.fields)
    return rows.select(*keep, *[c_ for c_ in feats if c_ not in keep]).mapInPandas(score, f"{schema}, anomaly_score double")


def isolation_forest(spark: SparkSession, data_dir: str, contamination: float = 0.002) -> DataFrame:
    """Job: fit an isolation forest on training rows (labels unused) and score the test rows."""
    ready, _, _ = prepared_splits(spark, data_dir)
    train = ready.where(F.col("split") == "train")
    forest = fit_isolation_forest(train)
    train_scores = isolation_scores(train, forest, ["transaction_id"]).cache()  # a percentile reads them several times
    cut = percentile_map(train_scores, "anomaly_score", [contamination])[contamination]
    train_scores.unpersist()
    test = isolation_scores(ready.where(F.col("split") == "test"), forest, ["transaction_id", "label"])
    return test.select(
        "transaction_id", "label", "anomaly_score",
        F.when(F.col("anomaly_score") < F.lit(cut), -1).otherwise(1).cast("int").alias("vote"),
    )


# ---------------------------------------------------------------- SMOTE


def smote_rows(train: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """Training rows plus synthetic fraud rows x + g (y - x) until the classes balance.

    y is one of x's ``k`` nearest fraud rows (exact, from ``exact_neighbours``);
    each fraud row produces floor or ceil of (negatives - positives) /
    positives rows, the neighbour and the gap g drawn from a hash of the row
    id and the copy number.  Everything is joins and column arithmetic.
    """
    _, neg, pos = class_weights(train)
    base = train.select("transaction_id", "label", F.lit(False).alias("synthetic"), *FEATURES)
    if pos == 0 or neg <= pos:
        return base
    minority = train.where(F.col("label") == 1).select("transaction_id", *FEATURES)
    neighbours = exact_neighbours(minority, "transaction_id", FEATURES, k)
    extra = neg - pos
    ranked = with_row_index(
        minority.select("transaction_id").withColumn("_u", hash_uniform(f"smote-{seed}", "transaction_id")),
        [F.col("_u"), F.col("transaction_id")], "_u", name="_r",
    )
    copies = F.lit(extra // pos) + F.when(F.col("_r") < F.lit(extra % pos), 1).otherwise(0)
    plan = ranked.select("transaction_id", copies.alias("_c")).where(F.col("_c") > 0).join(
        neighbours.withColumnRenamed("_key", "transaction_id"), "transaction_id"
    )
    draws = plan.select("transaction_id", "_nn", F.explode(F.sequence(F.lit(0), F.col("_c") - 1)).alias("_j"))
    pick = F.pmod(F.xxhash64("transaction_id", "_j", F.lit(seed)), F.size("_nn")) + 1
    gap = F.pmod(F.xxhash64("transaction_id", "_j", F.lit(seed + 1)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    chosen = draws.select("transaction_id", F.element_at("_nn", pick.cast("int")).alias("_y"), gap.alias("_g"))
    x = minority.select("transaction_id", *[F.col(c).alias(f"_x_{c}") for c in FEATURES])
    y = minority.select(F.col("transaction_id").alias("_y"), *[F.col(c).alias(f"_y_{c}") for c in FEATURES])
    synthetic = chosen.join(x, "transaction_id").join(y, "_y").select(
        F.lit(None).cast("string").alias("transaction_id"), F.lit(1).alias("label"), F.lit(True).alias("synthetic"),
        *[(F.col(f"_x_{c}") + F.col("_g") * (F.col(f"_y_{c}") - F.col(f"_x_{c}"))).alias(c) for c in FEATURES],
    )
    return base.unionByName(synthetic)


def smote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: the training split with SMOTE fraud rows added until the classes balance."""
    ready, _, _ = prepared_splits(spark, data_dir)
    rows = smote_rows(ready.where(F.col("split") == "train"))
    return rows.select("transaction_id", "label", "synthetic", "amount", "v14")


# ---------------------------------------------------------------- importances and selection


def ranked_importances(values: list[float], features: list[str] = FEATURES) -> list[tuple[str, float, int]]:
    total = float(sum(values)) or 1.0
    normed = [float(v) / total for v in values]
    order = sorted(range(len(features)), key=lambda i: (-normed[i], i))
    rank = {i: r + 1 for r, i in enumerate(order)}
    return [(features[i], normed[i], rank[i]) for i in range(len(features))]


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: each fitted tree member's own feature importances, ranked."""
    ready, _, _ = prepared_splits(spark, data_dir)
    train = ready.where(F.col("split") == "train")
    rows = []
    fitted = run_together(spark, [partial(boosted_trees, train), partial(random_forest, train)])
    for name, model in zip(("boosted_trees", "random_forest"), fitted, strict=True):
        imp = model.stages[-1].featureImportances.toArray().tolist()
        rows += [(name, f, v, r) for f, v, r in ranked_importances(imp)]
    return spark.createDataFrame(rows, "model string, feature string, importance double, rank int")


def selection_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    frame = spread_rows(training_frame(read_table(spark, data_dir, "card_txns")), "transaction_id")
    median = percentile_map(frame, "amount", [0.5])[0.5]
    return impute_amount(frame, median)


def model_based_ranking(frame: DataFrame, method: str = "forest", k: int = 15, seed: int = 42) -> DataFrame:
    """Rank features by balanced-forest importance or by |coefficient| of an L2 logistic model."""
    spark = frame.sparkSession
    if method == "forest":
        model = random_forest(frame, trees=100, depth=10, seed=seed)
        values = model.stages[-1].featureImportances.toArray().tolist()
    elif method == "logistic":
        scaler = StandardScaler(inputCol="features", outputCol="scaled", withMean=True, withStd=True)
        lr = LogisticRegression(featuresCol="scaled", labelCol="label", regParam=0.01, elasticNetParam=0.0, maxIter=200)
        model = Pipeline(stages=[assembler(), scaler, lr]).fit(frame)
        values = [abs(v) for v in model.stages[-1].coefficients.toArray().tolist()]
    else:
        raise ValueError("method must be 'forest' or 'logistic'")
    rows = [(f, v, r, r <= k) for f, v, r in ranked_importances(values)]
    return spark.createDataFrame(rows, "feature string, importance double, rank int, selected boolean")


def model_based_selection(spark: SparkSession, data_dir: str, method: str = "forest", k: int = 15) -> DataFrame:
    """Job: model-based feature ranking and top-k selection."""
    return model_based_ranking(selection_frame(spark, data_dir), method, k)


# ---------------------------------------------------------------- validation


def stratified_folds(frame: DataFrame, k: int = 5, salt: str = "fold") -> DataFrame:
    """Add ``fold``: rank within label by u(salt, id), modulo k."""
    ranked = with_row_index(
        frame.withColumn("_u", hash_uniform(salt, "transaction_id")), [F.col("_u"), F.col("transaction_id")], "_u",
        partition_by=["label"], name="_rank",
    )
    return ranked.withColumn("fold", (F.col("_rank") % k).cast("int")).drop("_u", "_rank")


def cross_validation(frame: DataFrame, k: int = 5) -> DataFrame:
    """Fit a forest and a logistic model per fold; mean AUC, AP, precision, recall and F1 over defined folds."""
    from txnrisk.operators.evaluation import metric_table

    spark = frame.sparkSession
    folds = spread_rows(stratified_folds(frame, k), "transaction_id")
    fitters = {
        "random_forest": lambda d: random_forest(d, trees=100, depth=10),
        "logistic": lambda d: Pipeline(stages=[assembler(), StandardScaler(inputCol="features", outputCol="scaled", withMean=True, withStd=True),
                                               LogisticRegression(featuresCol="scaled", labelCol="label", regParam=0.01, maxIter=200)]).fit(d),
    }
    out = []
    for name, fit in fitters.items():
        scored = None
        fitted = run_together(spark, [partial(fit, folds.where(F.col("fold") != f)) for f in range(k)])
        for f, model in enumerate(fitted):
            part = model.transform(folds.where(F.col("fold") == f)).select(
                F.lit(f).alias("fold"), "label", positive_score(None).alias("probability"),
                F.when(positive_score(None) >= 0.5, 1).otherwise(0).alias("prediction"),
            )
            scored = part if scored is None else scored.unionByName(part)
        m = metric_table(scored, by=["fold"]).agg(
            F.count(F.lit(1)).alias("folds"),
            F.avg("roc_auc").alias("mean_roc_auc"), F.avg("average_precision").alias("mean_average_precision"),
            F.avg("precision").alias("mean_precision"), F.avg("recall").alias("mean_recall"), F.avg("f1").alias("mean_f1"),
        ).first()
        out.append((name, int(m["folds"]), m["mean_roc_auc"], m["mean_average_precision"], m["mean_precision"], m["mean_recall"], m["mean_f1"]))
    return spark.createDataFrame(out, "model string, folds int, mean_roc_auc double, mean_average_precision double, "
                                      "mean_precision double, mean_recall double, mean_f1 double")


def cross_validate(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Job: stratified k-fold cross-validation of the forest and logistic members."""
    return cross_validation(selection_frame(spark, data_dir), k)
