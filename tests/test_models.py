"""Splits, samples and model members: repeatability, shares and held-out quality."""

import numpy as np
import pytest
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from txnrisk.operators import information, models, neighbours, network
from txnrisk.sources.tables import read_table


def test_stratified_split_shares(spark, sf_mid):
    split = models.split_stratified(spark, sf_mid).groupBy("label", "split").count().collect()
    counts = {(r["label"], r["split"]): r["count"] for r in split}
    for label in (0, 1):
        n = sum(v for (lab, _), v in counts.items() if lab == label)
        assert counts.get((label, "train"), 0) == int(n * 0.7)
        assert counts.get((label, "validation"), 0) == int(n * 0.1)


def test_split_is_repeatable_under_repartitioning(spark, sf_mid):
    frame = models.training_frame(read_table(spark, sf_mid, "card_txns"))
    a = {r["transaction_id"]: r["split"] for r in models.stratified_split(frame.repartition(3)).collect()}
    b = {r["transaction_id"]: r["split"] for r in models.stratified_split(frame.repartition(11)).collect()}
    assert a == b


def test_sample_is_exact_and_seeded(spark, sf_mid):
    a = models.sample_rows(spark, sf_mid, size=500, seed=7).collect()
    b = models.sample_rows(spark, sf_mid, size=500, seed=7).collect()
    c = models.sample_rows(spark, sf_mid, size=500, seed=8).collect()
    assert len(a) == 500 and len({r["transaction_id"] for r in a}) == 500
    assert [r["transaction_id"] for r in a] == [r["transaction_id"] for r in b]
    assert {r["transaction_id"] for r in a} != {r["transaction_id"] for r in c}
    assert models.sample_rows(spark, sf_mid, size=10**7).count() == 2500


def test_time_split_tail_is_test(spark, sf_mid):
    rows = models.split_by_time(spark, sf_mid).toPandas().sort_values(["elapsed_seconds", "transaction_id"])
    n = len(rows)
    assert (rows["split"].iloc[n - int(n * 0.2):] == "test").all()
    assert (rows["split"].iloc[: n - int(n * 0.2) - int(n * 0.1)] == "train").all()


def test_smote_balances_classes(spark, sf_mid):
    rows = models.smote(spark, sf_mid).groupBy("label", "synthetic").count().collect()
    counts = {(r["label"], r["synthetic"]): r["count"] for r in rows}
    assert counts[(1, False)] + counts.get((1, True), 0) == counts[(0, False)]


def test_isolation_paths_take_one_step_a_level_for_all_rows():
    rand = np.random.default_rng(7)
    names = ("feat", "thr", "left", "right", "size")
    tree = dict(zip(names, models._grow_tree(rand.normal(size=(200, 4)), rand, np.arange(4), 8), strict=True))
    x = rand.normal(size=(300, 4)) * 2
    x[:4] = np.array(tree["thr"])[:4, None]  # a value at the threshold goes right

    def walked(row):
        node, steps = 0, 0
        while tree["feat"][node] >= 0:
            node, steps = tree["left" if row[tree["feat"][node]] < tree["thr"][node] else "right"][node], steps + 1
        return steps + models.average_path(tree["size"][node])

    prepared = models._steps(tree)
    assert prepared[-1] <= 8 and (models._path_lengths(x, prepared) == [walked(row) for row in x]).all()
    single = models._steps(dict(zip(names, ([-1], [0.0], [-1], [-1], [5]), strict=True)))
    assert (models._path_lengths(x, single) == models.average_path(5)).all()


def test_information_matches_a_direct_count(spark, monkeypatch):
    rand = np.random.default_rng(4)
    label = (rand.random(300) < 0.2).astype(int)
    x = np.stack([rand.normal(size=300) + 2 * label, rand.normal(size=300), rand.integers(0, 6, 300) + label], axis=1)
    psi = lambda n: -0.5772156649015329 + sum(1 / i for i in range(1, int(n)))
    expected = []
    for column in x.T:
        terms = []
        for value, own in zip(column, label, strict=True):
            radius = np.sort(np.abs(column[label == own] - value))[3]
            away = np.abs(column - value)
            terms.append(psi(3) - psi((label == own).sum()) - psi((away < radius).sum() if radius else (away == 0).sum()))
        expected.append(max(0.0, psi(300) + np.mean(terms)))
    frame = spark.createDataFrame([(int(y), *map(float, row)) for y, row in zip(label, x, strict=True)] + [(0, None, float("nan"), None), (2, None, None, None)], "label int, a double, b double, c double")
    monkeypatch.setattr(information.neighbour_bounds, "__defaults__", (20,))
    found = {r["feature"]: r["mutual_information"] for r in information.nearest_information(frame, ["a", "b", "c"]).collect()}
    assert np.allclose([found[c] for c in "abc"], expected, atol=1e-8)


def test_exact_neighbours_match_brute_force(spark, sf_mid):
    ready, _, _ = models.prepared_splits(spark, sf_mid)
    pts = ready.select("transaction_id", *models.FEATURES).limit(800).cache()
    pdf = pts.toPandas()
    x = pdf[models.FEATURES].to_numpy(dtype=float)
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    np.fill_diagonal(d, np.inf)
    expected = {pdf["transaction_id"][i]: np.sort(d[i])[:5] for i in range(len(pdf))}
    got = {r["_key"]: r["_dist"] for r in models.exact_neighbours(pts, "transaction_id", models.FEATURES, 5, rows_per_cell=9).collect()}
    assert set(got) == set(expected)
    for key, dist in expected.items():
        assert np.allclose(got[key], dist)


def test_neighbours_of_outliers_and_repeated_points(spark):
    rand = np.random.default_rng(8)
    x = np.vstack([rand.normal(size=(200, 3)), np.repeat([[0.5, 0.5, 0.5]], 60, axis=0), [[900.0, 0, 0], [0, -4000.0, 7]]])
    points = spark.createDataFrame([(f"p{i:03}", *map(float, row)) for i, row in enumerate(x)], "id string, a double, b double, c double")
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(axis=2))
    np.fill_diagonal(d, np.inf)
    rows = neighbours.exact_neighbours(points, "id", ["a", "b", "c"], 4, rows_per_cell=20).collect()
    assert len(rows) == len(x)
    for row in rows:
        i, near = int(row["_key"][1:]), [int(n[1:]) for n in row["_nn"]]
        assert len(set(near)) == 4 and i not in near
        assert np.allclose(row["_dist"], np.sort(d[i])[:4]) and np.allclose(d[i][near], row["_dist"])
    few = neighbours.exact_neighbours(points.limit(3), "id", ["a", "b", "c"], 4).collect()
    assert [len(r["_nn"]) for r in few] == [2, 2, 2]
    assert neighbours.exact_neighbours(points.limit(0), "id", ["a", "b", "c"]).count() == 0


def test_gradients_match_small_changes_of_the_weights():
    rand = np.random.default_rng(3)
    net = network.Network(["a", "b"], np.zeros(2), np.ones(2), [(rand.normal(size=(2, 4)), rand.normal(size=4)), (rand.normal(size=(4, 1)), np.zeros(1))])
    rows, labels, weights = rand.normal(size=(9, 2)), rand.integers(0, 2, 9), rand.random(9) + 0.5
    _, found = net.gradient(rows, labels, weights)
    for p, g in zip([p for layer in net.layers for p in layer], found, strict=True):
        for at in np.ndindex(p.shape):
            p[at] += 1e-6
            above = net.gradient(rows, labels, weights)[0]
            p[at] -= 2e-6
            below = net.gradient(rows, labels, weights)[0]
            p[at] += 1e-6
            assert abs((above - below) / 2e-6 - g[at]) < 1e-5


def test_single_precision_keeps_the_gradient():
    rand, sizes = np.random.default_rng(5), [6, 5, 4, 1]
    net = network.Network(list("abcdef"), np.zeros(6), np.ones(6), [(rand.normal(size=(a, b)), rand.normal(size=b)) for a, b in zip(sizes, sizes[1:])])
    rows, labels, weights = rand.normal(size=(50, 6)).astype(np.float32), rand.integers(0, 2, 50), rand.random(50)
    loss, found = net.gradient(rows.astype(float), labels, weights)
    quick_loss, quick = net.single().gradient(rows, labels, weights)
    assert abs(quick_loss - loss) < 1e-4 * loss and all(np.allclose(a, b, atol=1e-4) for a, b in zip(quick, found, strict=True))
    assert [g.dtype for g in quick[:4]] == [np.float32] * 4


def test_perceptron_fits_no_worse_than_on_repeated_rows(spark):
    rand = np.random.default_rng(9)
    x = rand.normal(size=(600, len(models.FEATURES)))
    label = (x[:, 0] + x[:, 1] ** 2 + rand.normal(size=600) > 3).astype(int)
    names = ["transaction_id", "label", *models.FEATURES]
    train = spark.createDataFrame([(f"t{i:03}", int(y), *map(float, row)) for i, (y, row) in enumerate(zip(label, x, strict=True))], names)
    copies = models.balancing_copies(train).groupBy("label").agg(F.sum("copies").alias("n")).collect()
    assert len({r["n"] for r in copies}) == 1
    fitted = models.perceptron(train, layers=(6,), epochs=30)
    repeated = models.balancing_copies(train).withColumn("_c", F.explode(F.sequence(F.lit(1), "copies")))
    plain = fitted.stages[-1]
    own = MultilayerPerceptronClassifier(featuresCol="scaled", labelCol="label", layers=list(plain.getLayers()), maxIter=30, seed=42)
    scaled = fitted.stages[1].transform(fitted.stages[0].transform(repeated)).select("scaled", "label").cache()
    loss = lambda model: model.transform(scaled).agg(F.avg(-F.log(F.element_at(vector_to_array("probability"), (F.col("label") + 1).cast("int"))))).first()[0]
    assert loss(plain) < loss(own.fit(scaled)) * 1.2 + 0.01


def test_training_rows_lie_evenly_on_all_cores(spark, sf_mid):
    cores = spark.sparkContext.defaultParallelism
    ready, _, _ = models.prepared_splits(spark, sf_mid)
    for frame in (ready.where(F.col("split") == "train"), models.selection_frame(spark, sf_mid)):
        sizes = [r["count"] for r in frame.groupBy(F.spark_partition_id()).count().collect()]
        assert len(sizes) == cores and max(sizes) < 1.5 * sum(sizes) / cores
