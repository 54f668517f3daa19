"""A perceptron with ReLU units, trained by Adam on gradients that the tasks add up.

The rows stay where they are, in blocks of numbers.  A step sends the weights out, every
task returns the sum of its rows' gradients, and the weights move once.  Nothing depends on how
the rows are spread, and what travels depends on the network's size alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators.models import FEATURES, class_weights, prepared_splits
from txnrisk.session import cut_lineage, fresh_dir, job_dir, ship_package

BLOCK_SCHEMA = "numbers binary, n_rows int"
ROWS = 500  # so many rows' values stay in a core's cache from layer to layer


@dataclass
class Network:
    """Weights of the layers, and the mean and deviation by which each feature is scaled."""

    features: list[str]
    mean: np.ndarray
    deviation: np.ndarray
    layers: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)

    def outputs(self, rows: np.ndarray) -> list[np.ndarray]:
        """The values of every layer for scaled rows; the last one is the fraud probability."""
        values = [rows]
        for i, (weights, bias) in enumerate(self.layers):
            total = values[-1] @ weights + bias
            values.append(np.maximum(total, 0) if i < len(self.layers) - 1 else 1 / (1 + np.exp(-np.clip(total, -60, 60))))
        return values

    def scaled(self, rows: np.ndarray) -> np.ndarray:
        """Standard scores; a missing value stands at the mean."""
        return np.nan_to_num((rows - self.mean) / self.deviation)

    def gradient(self, rows: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Weighted cross-entropy of scaled rows, and its gradients by weights and biases, summed over the rows."""
        values = self.outputs(rows)
        score = np.clip(values[-1][:, 0], 1e-12, 1 - 1e-12)
        loss = -(weights * np.where(labels == 1, np.log(score), np.log(1 - score))).sum()
        error, found = (weights * (values[-1][:, 0] - labels))[:, None], []
        for i in range(len(self.layers) - 1, -1, -1):
            found = [values[i].T @ error, error.sum(axis=0), *found]
            if i:
                error = (error @ self.layers[i][0].T).astype(rows.dtype) * (values[i] > 0)
        return float(loss), found

    def single(self) -> Network:
        """The same network with hidden layers in single precision; the probability keeps double precision."""
        hidden = [(weights.astype(np.float32), bias.astype(np.float32)) for weights, bias in self.layers[:-1]]
        return Network(self.features, self.mean, self.deviation, [*hidden, self.layers[-1]])


def _blocks(train: DataFrame, network: Network, fraud_weight: float) -> DataFrame:
    """The scaled rows with label and weight as blocks of 32-bit numbers, one for each batch of rows."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            label = batch["label"].to_numpy(dtype=float)
            rows = np.column_stack([network.scaled(batch[network.features].to_numpy(dtype=float)), label, np.where(label == 1, fraud_weight, 1.0)])
            yield pd.DataFrame({"numbers": [rows.astype(np.float32).tobytes()], "n_rows": [len(rows)]})

    return cut_lineage(train.select("label", *network.features).mapInPandas(pack, BLOCK_SCHEMA))


def fit_network(
    train: DataFrame, features: list[str] = FEATURES, hidden: tuple[int, ...] = (128, 64, 32), epochs: int = 300, rate: float = 0.005,
    patience: int = 10, tolerance: float = 1e-4, penalty: float = 1e-4, seed: int = 42,
) -> Network:
    """Train on ``train(label, *features)`` for at most ``epochs`` passes.

    Each fraud row weighs as much as the copies of it that would balance the classes.  Training ends
    early once the mean loss has not fallen by ``tolerance`` for ``patience`` passes.
    ``penalty`` is that on squared weights.
    """
    spark = ship_package(train.sparkSession)
    moments = train.agg(*[f(c).alias(f"{n}_{c}") for c in features for n, f in (("m", F.avg), ("s", F.stddev_pop))]).first()
    column = lambda n: np.array([moments[f"{n}_{c}"] or 0.0 for c in features])
    network = Network(features, column("m"), np.where(column("s") > 0, column("s"), 1.0))
    random, sizes = np.random.default_rng(seed), [len(features), *hidden, 1]
    network.layers = [(random.normal(0, np.sqrt(2 / a), (a, b)), np.zeros(b)) for a, b in zip(sizes, sizes[1:])]
    ratio, negatives, positives = class_weights(train)
    total = negatives + ratio * positives
    # As many tasks as cores: each returns one sum, whatever the number of rows.
    blocks = _blocks(train, network, ratio).coalesce(spark.sparkContext.defaultParallelism)
    params = [p for layer in network.layers for p in layer]
    first, second, best, waited = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], np.inf, 0

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        loss, sums = 0.0, [np.zeros(p.shape) for layer in light.layers for p in layer]
        for batch in batches:
            for raw, n in zip(batch["numbers"], batch["n_rows"], strict=True):
                rows = np.frombuffer(raw, np.float32).reshape(n, -1)
                for at in range(0, n, ROWS):
                    part = rows[at : at + ROWS]
                    more, found = light.gradient(part[:, :-2], part[:, -2].astype(float), part[:, -1].astype(float))
                    loss += more
                    for total_of, new in zip(sums, found, strict=True):
                        total_of += new
        yield pd.DataFrame({"loss": [loss], "sums": [np.concatenate([s.ravel() for s in sums]).tobytes()]})

    for step in range(1, epochs + 1):
        light = network.single()
        parts = blocks.mapInPandas(add_up, "loss double, sums binary").toPandas()
        if not total:
            break
        flat, at = np.sum([np.frombuffer(raw) for raw in parts["sums"]], axis=0) / total, 0
        for p, m, v in zip(params, first, second, strict=True):
            g = flat[at : at + p.size].reshape(p.shape) + (penalty * p if p.ndim > 1 else 0)
            at += p.size
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        loss = parts["loss"].sum() / total
        waited = 0 if loss < best - tolerance else waited + 1
        best = min(best, loss)
        if waited >= patience:
            break
    return network


def score_network(network: Network, rows: DataFrame) -> DataFrame:
    """``(transaction_id, label, score)``: the fraud probability of each row."""

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = network.outputs(network.scaled(batch[network.features].to_numpy(dtype=float)))[-1][:, 0]
            yield batch[["transaction_id", "label"]].assign(score=found)

    return rows.select("transaction_id", "label", *network.features).mapInPandas(score, "transaction_id string, label int, score double")


def save_network(spark: SparkSession, network: Network, folder: str) -> str:
    """Store a network with its feature names in a new folder under ``folder`` and return its path."""
    path = fresh_dir(folder)
    rows = [(i, list(weights.shape), weights.ravel().tolist(), bias.tolist()) for i, (weights, bias) in enumerate(network.layers)]
    spark.createDataFrame(rows, "layer int, shape array<int>, weights array<double>, bias array<double>").coalesce(1).write.parquet(f"{path}/layers")
    scales = list(zip(range(len(network.features)), network.features, network.mean.tolist(), network.deviation.tolist(), strict=True))
    spark.createDataFrame(scales, "place int, feature string, mean double, deviation double").coalesce(1).write.parquet(f"{path}/features")
    return path


def load_network(spark: SparkSession, path: str) -> Network:
    """The network stored at ``path``."""
    scales = spark.read.parquet(f"{path}/features").orderBy("place").collect()
    layers = spark.read.parquet(f"{path}/layers").orderBy("layer").collect()
    return Network(
        [r["feature"] for r in scales], np.array([r["mean"] for r in scales]), np.array([r["deviation"] for r in scales]),
        [(np.array(r["weights"]).reshape(r["shape"]), np.array(r["bias"])) for r in layers],
    )


def train_mlp(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Job: train the perceptron on the training split, store it and score the held-out test split."""
    ready, _, _ = prepared_splits(spark, data_dir)
    path = save_network(spark, fit_network(ready.where(F.col("split") == "train")), out_dir or job_dir(spark, "models", "relu_perceptron"))
    return score_network(load_network(spark, path), ready.where(F.col("split") == "test"))
