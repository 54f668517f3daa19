"""Language identification with a small convolutional network on raw bytes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.common import load
from txnrisk.session import ship_package

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
UNKNOWN = "und"


class ByteNet:
    """Filters of several widths over a window's bytes, their maxima, and a softmax over languages.

    The input is one-hot, so a filter is a table with one weight for each byte
    and place.  Byte 0 pads a window.
    """

    def __init__(self, languages: list[str], seed: int = 7):
        random = np.random.default_rng(seed)
        self.languages = languages
        self.tables = [random.normal(0, 0.1, (width, 256, FILTERS)).astype(np.float32) for width in WIDTHS]
        self.bias = np.zeros(len(WIDTHS) * FILTERS, np.float32)
        self.out = random.normal(0, 0.1, (len(self.bias), len(languages))).astype(np.float32)
        self.out_bias = np.zeros(len(languages), np.float32)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "pairs"}

    @cached_property
    def pairs(self) -> list[list[np.ndarray]]:
        """The filters as tables over pairs of bytes: half the look-ups for each position."""
        made = []
        for table in self.tables:
            two = [(table[k][:, None] + table[k + 1][None]).reshape(65_536, FILTERS) for k in range(0, len(table) - 1, 2)]
            made.append(two + [table[-1]] * (len(table) % 2))
        return made

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        z = np.maximum(pooled + self.bias, 0) @ self.out + self.out_bias
        e = np.exp(z - z.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)

    def predict(self, windows: np.ndarray) -> np.ndarray:
        """A probability for each language and row of ``windows`` (bytes)."""
        results = []
        for at in range(0, len(windows), 16):
            part = windows[at : at + 16].T.astype(np.intp)  # places first: maxima then run over contiguous rows
            pair = part[:-1] * 256 + part[1:]
            pooled = []
            for width, tables in zip(WIDTHS, self.pairs, strict=True):
                places = WINDOW - width + 1
                total = np.take(tables[0], pair[:places], axis=0, mode="clip")
                for k, table in enumerate(tables[1:], 1):
                    total += np.take(table, (pair if len(table) > 256 else part)[2 * k : 2 * k + places], axis=0, mode="clip")
                pooled.append(total.max(axis=0))
            results.append(self._softmax(np.hstack(pooled)))
        return np.concatenate(results) if results else np.zeros((0, len(self.languages)), np.float32)

    def fit(self, windows: np.ndarray, labels: np.ndarray, epochs: int = 12, batch: int = 128, rate: float = 0.01, seed: int = 7) -> ByteNet:
        """Train with Adam; each language weighs the same however many windows it has."""
        random = np.random.default_rng(seed)
        weights = len(labels) / np.maximum(np.bincount(labels, minlength=len(self.languages)), 1) / len(self.languages)
        params = [*self.tables, self.bias, self.out, self.out_bias]
        first, second, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
        for _ in range(epochs):
            order = random.permutation(len(windows))
            for at in range(0, len(order), batch):
                chosen = order[at : at + batch]
                x, y = windows[chosen].astype(np.intp), labels[chosen]
                tops, pooled = [], []
                for width, table in zip(WIDTHS, self.tables, strict=True):
                    total = sum(np.take(table[k], x[:, k : WINDOW - width + 1 + k], axis=0) for k in range(width))
                    tops.append(total.argmax(axis=1))
                    pooled.append(np.take_along_axis(total, tops[-1][:, None], axis=1)[:, 0])
                hidden = np.hstack(pooled)
                error = self._softmax(hidden)
                error[np.arange(len(y)), y] -= 1
                error *= (weights[y] / len(y))[:, None].astype(np.float32)
                active = np.maximum(hidden + self.bias, 0)
                back = (error @ self.out.T) * (active > 0)
                grads = []
                for n, (width, top) in enumerate(zip(WIDTHS, tops, strict=True)):
                    grad = np.zeros_like(self.tables[n])
                    for k in range(width):
                        byte = np.take_along_axis(x, top + k, axis=1)
                        np.add.at(grad[k], (byte, np.arange(FILTERS)), back[:, n * FILTERS : (n + 1) * FILTERS])
                    grads.append(grad)
                grads += [back.sum(axis=0), active.T @ error, error.sum(axis=0)]
                step += 1
                for p, g, m, v in zip(params, grads, first, second, strict=True):
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        return self


def text_windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All windows of the lower-cased texts, in order, and the number of windows of each text."""
    raw = [text.lower().encode("utf-8", "replace") for text in texts]
    counts = np.array([-(-len(b) // WINDOW) for b in raw], np.int64)
    joined = b"".join(b.ljust(n * WINDOW, b"\0") for b, n in zip(raw, counts, strict=True))
    return np.frombuffer(joined, np.uint8).reshape(-1, WINDOW), counts


def fit_language_model(labelled: DataFrame, per_language: int = 1500, seed: int = 7) -> ByteNet | None:
    """Train on excerpts of at most about ``per_language`` rows of each language of ``labelled(text, lang)``.

    An excerpt has up to 1000 characters from anywhere in the text.  The training
    windows have many lengths, so that short texts are recognised too.  Without
    labelled rows there is no model.
    """
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("text", F.col("lang").cast("string"))
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))])
    draw = lambda salt: F.pmod(F.xxhash64("text", F.lit(salt)), F.lit(1_000_003)) / 1_000_003
    begin = (draw(seed + 1) * F.greatest(F.length("text") - 1000, F.lit(0))).cast("int") + 1
    sample = rows.where(draw(seed) < share[F.col("lang")]).select("lang", F.substring("text", begin, F.lit(1000)).alias("text")).collect()
    random, languages = np.random.default_rng(seed), sorted(counts)
    windows, labels = [], []
    for row in sorted(sample):
        raw = row["text"].lower().encode("utf-8", "replace")
        for _ in range(3):
            length = int(WINDOW * 2 ** -random.uniform(0, 4))
            start = random.integers(0, max(1, len(raw) - length + 1))
            windows.append(raw[start : start + length].ljust(WINDOW, b"\0"))
            labels.append(languages.index(row["lang"]))
    x = np.frombuffer(b"".join(windows), np.uint8).reshape(-1, WINDOW)
    return ByteNet(languages, seed).fit(x, np.array(labels), seed=seed)


def identify(docs: DataFrame, model: ByteNet | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the mean probability over all windows of the whole text.

    A text that is null or has no letter, and any text without a model, is
    ``und`` with score 0.  Columns of these names are replaced; only the text is
    used for the prediction.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("lang_pred", "score")
    schema = docs.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column("text").cast(pa.string()), "")
            known = np.asarray(pc.match_substring_regex(texts, r"\pL"), dtype=bool) & (model is not None)
            names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            places = np.flatnonzero(known)
            for at in range(0, len(places), 500):
                some = places[at : at + 500]
                windows, counts = text_windows(texts.take(pa.array(some)).to_pylist())
                weights = (windows != 0).sum(axis=1)
                starts = np.cumsum(counts) - counts
                mean = np.add.reduceat(model.predict(windows) * weights[:, None], starts) / np.add.reduceat(weights, starts)[:, None]
                names[some] = np.array(model.languages, object)[mean.argmax(axis=1)]
                scores[some] = np.clip(mean.max(axis=1), 0, 1)
            columns = [*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(label, schema)


def held_out() -> Column:
    """Whether a row is kept from training: a quarter of all rows, by doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled rows that are not held out."""
    docs = load(spark, data_dir, "documents")
    model = fit_language_model(docs.where(~held_out()))
    found = identify(docs.select("doc_id", "text", held_out().alias("held_out")).select("doc_id", "held_out", "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score")
