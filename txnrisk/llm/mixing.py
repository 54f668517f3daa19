"""Mix documents to target shares when each belongs to several domains in part.

A classifier learned from a labelled table gives every document a probability for
each domain.  Nonnegative document rates are then fitted that keep the main domain
whole and the expected tokens of every other one within its target.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.common import load, stored

FEATURES = 1 << 14
#: Share of tokens by (quality, toxic) label: the largest domain is kept whole, the others have at most their share.
TARGETS = {"1-0": 0.92, "0-0": 0.07, "1-1": 0.01, "0-1": 0.0}


def _tokens() -> Column:
    """Lower-cased words, and runs of marks as tokens of their own."""
    return F.split(F.lower(F.coalesce(F.col("text"), F.lit(""))), r"\s+|(?<=[\p{L}\p{N}])(?=[^\p{L}\p{N}\s])")


def fit_domains(labelled: DataFrame, limit: int = 12_000, seed: int = 11) -> tuple[PipelineModel | None, list[str]]:
    """A classifier of ``labelled(text, domain)`` and its domains in order.

    It learns from about ``limit`` rows at most, drawn by a hash of the text.
    Without labelled rows there is no classifier and no domain.
    """
    rows = labelled.where("domain is not null")
    counts = {r["domain"]: r["count"] for r in rows.groupBy("domain").count().collect()}
    domains = sorted(counts)
    if not domains:
        return None, []
    share = min(1.0, limit / sum(counts.values()))
    sample = rows.where(F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1_000_003)) < share * 1_000_003)
    number = F.array_position(F.array(*[F.lit(d) for d in domains]), F.col("domain")) - 1
    ready = stored(sample.select(_tokens().alias("tokens"), number.cast("double").alias("label")), "labelled")
    hashing = HashingTF(numFeatures=FEATURES, binary=True, inputCol="tokens", outputCol="features")
    regression = LogisticRegression(family="multinomial", regParam=0.001, maxIter=40, probabilityCol="shares")
    return PipelineModel([hashing, regression.fit(hashing.transform(ready))]), domains


def domain_shares(docs: DataFrame, model: PipelineModel | None) -> DataFrame:
    """``docs`` with ``n_tokens`` and ``shares``, the probability of each domain; without a model there are none."""
    kept = docs.drop("tokens", "features", "rawPrediction", "shares", "prediction", "n_tokens")
    scored = kept.withColumn("tokens", _tokens())
    shares = F.array().cast("array<double>") if model is None else vector_to_array("shares")
    scored = scored if model is None else model.transform(scored)
    return scored.select(*kept.columns, F.size("tokens").cast("long").alias("n_tokens"), shares.alias("shares"))


def fit_rates(weighted: DataFrame, targets: list[float], most: float = 1.0, rounds: int = 60, tolerance: float = 1e-3) -> DataFrame:
    """``weighted(n_tokens, shares, ...)`` with ``rate``: how often a document should be drawn.

    The domain with the largest target is kept whole and sets the total; the other
    targets are upper bounds, so a domain with less than its share is not thinned
    out and costs the others nothing.  Documents that belong to the whole domain
    by half or more stay at ``most``.  The other rates minimise the squared errors of the
    domains' expected tokens, each in proportion to the domain's size, by projected
    gradient steps from a rate of 1, between 0 and ``most``.  Without a target
    above 0 all rates are 1.
    A round is one sum over all documents with as many results as domains; the
    step comes from the domains' overlap, so it suits every size.  Every tenth
    round the rates are written, which cuts the lineage.
    """
    if not any(targets):
        return weighted.withColumn("rate", F.lit(1.0))
    k = len(targets)
    share = [F.get("shares", i) for i in range(k)]
    tokens = F.col("n_tokens").cast("double")
    overlap = weighted.agg(*[F.sum(tokens * a * b) for a in share for b in share], *[F.sum(tokens * a) for a in share]).first()
    if overlap[0] is None:
        return weighted.withColumn("rate", F.lit(1.0))
    held = np.array(overlap[k * k :]) * most
    wanted = np.array(targets, float) / sum(targets)
    whole = int(wanted.argmax())
    goal = np.minimum(held[whole] / wanted[whole] * wanted, held)
    least = F.when(share[whole] >= 0.5, float(most)).otherwise(0.0)
    scale = 1 / np.sqrt(np.maximum(held, 1e-9 * held.sum()))
    gram = np.array(overlap[: k * k]).reshape(k, k) * np.outer(scale, scale)
    step = 1 / max(np.linalg.eigvalsh(gram)[-1], 1e-300)
    current, rate, before = weighted.withColumn("rate", F.lit(1.0)), F.col("rate"), None
    for number in range(1, rounds + 1):
        expected = np.array(current.agg(*[F.sum(tokens * a * rate) for a in share]).first(), float)
        if before is not None and np.abs(expected - before).max() < tolerance * held.sum():
            break
        before, error = expected, (expected - goal) * scale
        slope = sum(a * float(g) for a, g in zip(share, step * error * scale, strict=True))
        rate = F.greatest(least, F.least(F.lit(float(most)), rate - slope))
        if number % 10 == 0:
            current, rate = stored(current.withColumn("rate", rate), "rates"), F.col("rate")
    return current.withColumn("rate", rate)


def labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(text, domain)`` of documents with a quality and a toxicity label; the domain is both, as in ``1-0``."""
    domain = F.concat_ws("-", F.col("quality").cast("string"), F.col("toxic").cast("string"))
    known = labels.where("quality is not null and toxic is not null").select("doc_id", domain.alias("domain")).distinct()
    return docs.select("doc_id", "text").join(known, "doc_id").select("text", "domain")


def mix(docs: DataFrame, labels: DataFrame, targets: dict[str, float] | None = None, keep_text: bool = True) -> DataFrame:
    """``docs`` with ``n_tokens``, ``shares``, ``rate`` and ``chosen``, for a mix within ``targets``.

    ``targets`` maps domains to shares of all tokens: the largest is kept whole, the
    others are upper bounds.  Domains that the labels lack are ignored.  ``chosen`` draws each row with its rate by a hash of id and text,
    so it is the same on every run and repeated rows go together.  A null text
    has one empty token.  Without documents the result is empty; without labelled documents
    nothing tells the domains apart, and all are chosen.
    """
    model, domains = fit_domains(labelled_documents(docs, labels))
    shares = targets or TARGETS
    scored = domain_shares(docs, model)
    scored = scored.withColumn("draw", F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_003)) / 1_000_003)
    scored = stored(scored if keep_text else scored.drop("text"), "domain_shares")
    rated = fit_rates(scored, [shares.get(d, 0.0) for d in domains])
    return rated.withColumn("chosen", F.col("draw") < F.col("rate")).drop("draw")


def document_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domain shares, rates and the resulting choice for all documents."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    return mix(docs, load(spark, data_dir, "labels"), keep_text=False)
