"""Merkle manifests against trees built by hand, and proofs of single rows."""

import hashlib

import pytest
from pyspark.sql import functions as F

from txnrisk.llm import merkle


def digest(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels_of(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest(levels[-1][i : i + 3]) for i in range(0, len(levels[-1]), 3)])
    return levels


@pytest.mark.parametrize("band", [1, 2, 7])
@pytest.mark.parametrize("count", [1, 2, 3, 4, 10, 28, 100])
def test_any_rows_prove_their_root(spark, monkeypatch, band, count):
    monkeypatch.setattr(merkle, "BAND", band)
    levels = levels_of([digest([str(i)]) for i in range(count)])
    rows = spark.createDataFrame([("t", count, i, levels[0][i], "x") for i in range(count)], "tree string, leaves long, place long, leaf string, block string")
    nodes = merkle.build_trees(rows)
    assert {(r["level"], r["place"]): r["digest"] for r in nodes.collect()} == {(k, i): d for k, level in enumerate(levels) for i, d in enumerate(level)}
    proved = merkle.prove(rows.where("place % 4 = 1 or place = 0"), nodes).withColumn("folded", merkle.fold(F.col("leaf"))).collect()
    assert len(proved) == len({0, *range(1, count, 4)})
    assert all(r["folded"] == r["subroot"] == r["root"] == levels[-1][0] for r in proved)


def test_fewest_missing_nodes():
    assert merkle.missing_nodes([0, 1, 2], 3) == []
    assert merkle.missing_nodes([0], 1) == []
    assert merkle.missing_nodes([0, 1], 10) == [(0, 2), (1, 1), (1, 2), (2, 1)]
    assert merkle.missing_nodes(list(range(10)), 10) == []


def test_changed_copies_fail(spark):
    rows = [(1, "b", "x"), (2, "b", None), (2, "b", None), (None, None, "é"), (5, "", ""), (6, "b", "1:x")]
    docs = spark.createDataFrame([(*r, r[2] if r[0] != 6 else "1:y", "t") for r in rows], "id long, part string, text string, copy string, tree string")
    found = merkle.verify_copies(docs, ["id", "part", "text"], ["id", "part", "copy"], "part", "id").collect()
    assert [r["id"] for r in found if not r["verified"]] == [6]
    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaves = {part: [digest(map(value, r)) for r in rows if r[1] == part] for part in (None, "", "b")}
    roots = [levels_of(leaves[part])[-1][0] for part in (None, "", "b")]
    assert sorted(r["leaf"] for r in found) == sorted(sum(leaves.values(), []))
    assert {r["subroot"] for r in found} == set(roots)
    assert {r["root"] for r in found} == {digest(roots)}
    first = next(r for r in found if r["id"] == 1)
    assert first["proof_sha256"] == digest([*leaves["b"][1:3], levels_of(leaves["b"])[1][1], *roots[:2]])
    assert merkle.verify_copies(docs.limit(0), ["id", "part", "text"], ["id", "part", "copy"], "part", "id").count() == 0
