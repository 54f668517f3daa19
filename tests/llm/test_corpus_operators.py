"""Corpus operators against brute force and exact round trips, on texts made up for the tests."""

import hashlib
import math
import os
import random
import re
import time
import zlib
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from txnrisk.llm import archive, language, mixing, near_text, near_vectors, phrase_index, sharding, token_counts, url_trust
from txnrisk.llm.components import connected_components
from txnrisk.llm.main_text import extract_main_text, main_text

DOCS = "doc_id long, text string, lang string, size string, v string, bucket int"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def documents(spark, texts):
    """Rows with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, text, "en", "big", "x", 1) for i, text in texts], DOCS)


@pytest.fixture(scope="module")
def texts():
    rand = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    base = [[rand.choice(words) for _ in range(rand.randint(5, 120))] for _ in range(40)]
    rows = []
    for i, text in enumerate(base):
        rows.append((10 * i, " ".join(text)))
        for k in range(rand.randint(0, 6)):
            copy = list(text)
            for _ in range(rand.randint(0, max(1, len(copy) // 15))):
                copy[rand.randrange(len(copy))] = rand.choice(words)
            rows.append((10 * i + k + 1, " ".join(copy)))
    odd = [(1000, None), (1001, ""), (1002, " \n"), (1003, "One"), (1004, "one"), (1005, "ÉCOLE É"), (1006, "école é"), (None, "no id at all here")]
    return rows + odd + [rows[3], (1007, "long " * 30_000)]


def near_copies_by_hand(rows, words, percent):
    sets = {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[i] = {tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    parent = {i: i for i in sets if i is not None}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in parent:
        for b in parent:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                parent[y] = x
    return {i: (len(sets[i]), top(i)) for i in parent}


@pytest.mark.parametrize("settings", [{}, {"small": 2, "block": 2, "depth": 2}])
def test_near_copies_match_all_pairs(spark, texts, settings):
    found = near_text.near_copies(documents(spark, texts), words=4, trees=8, **settings).collect()
    assert len(found) == len(texts)
    expected = near_copies_by_hand(texts, 4, 80)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found if r["doc_id"] is not None} == expected
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_large_group_just_below_the_threshold(spark):
    """Copies of one text that are mostly too far from each other, and some pairs that are close enough."""
    rand = random.Random(9)
    base = [f"w{i}" for i in range(120)]
    rows = []
    for i in range(1500):
        copy = list(base)
        for k in rand.sample(range(120), 3):
            copy[k] = f"x{rand.randrange(10**6)}"
        rows.append((i, " ".join(copy)))
        if i % 10 == 0:
            copy[0] = "other"
            rows.append((10_000 + i, " ".join(copy)))
    shingles = [np.unique([hash(tuple(w[k : k + 4])) for k in range(117)]) for w in (text.split() for _, text in rows)]
    both = near_text.shared_counts([s.astype(np.uint64) for s in shingles])
    assert both[0, 1] == len(np.intersect1d(shingles[0], shingles[1]))
    label, linked = np.arange(len(rows)), 100 * both >= 80 * (2 * 117 - both)
    for _ in range(60):
        label = np.where(linked, label[None], len(rows)).min(axis=1)
    ids = np.array([i for i, _ in rows])
    least = {k: int(ids[label == k].min()) for k in set(label)}
    expected = {int(i): least[k] for i, k in zip(ids, label, strict=True)}
    for settings in ({}, {"block": 300}):
        found = {r["doc_id"]: r["component_id"] for r in near_text.near_copies(documents(spark, rows), words=4, **settings).collect()}
        assert 1 < len(set(expected.values())) < len(rows) - 150
        assert found == expected


def test_texts_with_one_passage_in_common_part(spark):
    rand = random.Random(4)
    passage = " ".join(f"p{i}" for i in range(60))
    rows = [(i, passage + " " + " ".join(f"w{rand.randrange(10**6)}" for _ in range(60))) for i in range(300)]
    rows += [(1000 + i, text + " end") for i, text in rows[:50]]
    found = {r["doc_id"]: r["component_id"] for r in near_text.near_copies(documents(spark, rows), depth=2, small=4).collect()}
    assert found == {i: i % 1000 for i, _ in rows}


def test_dropping_near_copies_keeps_repeated_and_missing_ids(spark):
    one, two, three = (" ".join(f"{c}{i}" for i in range(60)) for c in "abc")
    rows = [(1, one), (1, two), (1, two + " more"), (2, one), (3, three), (3, three), (None, one), (None, "no id")]
    kept = [(r["doc_id"], r["text"]) for r in corpus_pipeline.drop_near_copies(spark, documents(spark, rows), "").collect()]
    assert len(kept) == 5
    assert {(1, one), (3, three), (None, one), (None, "no id")} < set(kept)
    assert len({(1, two), (1, two + " more")} & set(kept)) == 1


def test_benchmark_text_in_rows_without_an_id(spark):
    text = " ".join(f"w{i}" for i in range(12))
    items = spark.createDataFrame([(1, text)], "item_id long, text string")
    rows = phrase_index.contamination(documents(spark, [(None, text), (None, "clean"), (1, "clean")]), items).collect()
    assert sorted((r["n_words"], r["n_hit"], r["n_items"], r["contaminated"]) for r in rows) == [(1, 0, 0, False)] * 2 + [(12, 12, 1, True)]


def test_components_of_a_chain_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 150)] + [(7, 7), (None, 3)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(51), 0), **dict.fromkeys(range(100, 150), 100)}


def test_shards_are_even_numbered_and_stable(spark, texts):
    rows = sharding.shard_rows(documents(spark, texts * 3), 3).collect()
    assert len(rows) == 3 * len(texts)
    for shard in range(3):
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in rows)))
    raw = {i: (text or "").encode() for i, text in texts}
    assert all((r["size"], r["text_crc32"]) == (len(raw[r["doc_id"]]) + 16, zlib.crc32(raw[r["doc_id"]])) for r in rows)


def test_rebalancing_moves_few_slots(spark):
    sizes = spark.range(64).selectExpr("cast(id as int) virtual_slot", "1L n_rows", "100 + id % 7 bytes")
    first = sharding.plan_map(sizes, 4, slots=64)
    old = {r["virtual_slot"]: r["shard"] for r in first.collect()}
    new = {r["virtual_slot"]: r["shard"] for r in sharding.plan_map(sizes, 5, first, slots=64).collect()}
    assert set(old) == set(new) == set(range(64))
    assert sum(old[s] != new[s] for s in old) <= 20
    loads = [sum(100 + s % 7 for s in new if new[s] == k) for k in range(5)]
    assert max(loads) - min(loads) <= 110


def test_runs_start_from_the_latest_stored_map(spark, tmp_path):
    docs = spark.range(6000).selectExpr("id doc_id", "repeat('x', cast(50 + id % 9 as int)) text")
    runs = [{r["doc_id"]: r for r in sharding.shard_rows(rows, n, 512, str(tmp_path / "maps")).collect()} for rows, n in ((docs, 4), (docs, 4), (docs.where("doc_id < 5900"), 5))]
    assert sharding.latest_map(spark, str(tmp_path / "none")) is None
    assert {r["version"] for r in sharding.latest_map(spark, str(tmp_path / "maps")).collect()} == {3}
    moved = [sum(a[i]["shard"] != b[i]["shard"] for i in b) for a, b in zip(runs, runs[1:])]
    assert moved[0] <= 120 and 900 < moved[1] < 1500
    for run, n in zip(runs, (4, 4, 5), strict=True):
        loads = [sum(r["size"] for r in run.values() if r["shard"] == shard) for shard in range(n)]
        mean = sum(loads) / n  # shards keep up to 1% more than the mean, which a new one then lacks
        assert max(loads) <= 1.02 * mean and min(loads) >= 0.95 * mean


def test_archive_round_trip(spark, tmp_path):
    big = "<p>é</p>" * 300
    pages = [(1, "http://a", big), (2, "http://b", big), (3, None, big), (4, "http://c", "x"), (5, "http://c", "x"), (6, "u", None), (7, "u", ""), (None, "u", big)]
    df = spark.createDataFrame([(*p, "extra") for p in pages], "page_id long, url string, html string, key string")
    path = archive.write_archive(df, str(tmp_path))
    found = {r["page_id"]: r for r in archive.read_records(spark, path).collect()}
    for page_id, url, html in pages:
        raw, row = (html or "").encode(), found[page_id]
        assert (row["payload_bytes"], row["payload_digest"], row["stated_digest"]) == (len(raw), *[hashlib.sha1(raw).hexdigest()] * 2)
        assert (row["record_type"], row["refers_to"]) == (("revisit", 3) if html == big and page_id != 3 else ("response", None))
        assert row["url"] == url
    records = {r["page_id"]: bytes(r["record"]) for r in archive.original_records(spark, path).collect()}
    assert all(records[i].startswith(b"WARC/1.1\r\n") and records[i].endswith((h or "").encode() + b"\r\n\r\n") for i, _, h in pages)
    assert all(b"\r\nWARC-Date: 20" in record for record in records.values())
    assert spark.read.parquet(f"{path}/payloads").count() == 3
    broken = archive.write_archive(spark.createDataFrame([(1, "http://a/\r\nb", "x")], "page_id long, url string, html string"), str(tmp_path), datetime(2024, 5, 6))
    record = bytes(archive.original_records(spark, broken).first()["record"])
    assert b"WARC-Date: 2024-05-06T00:00:00Z\r\nWARC-Target-URI: http://a/%0D%0Ab\r\n" in record


def test_busy_hosts_are_judged_like_others(spark, monkeypatch):
    urls = [f"http://h{i % 7}.org/{'es' if i % 7 < 2 else 'p'}/{i}" for i in range(60)] + [None, "no scheme", "http://H0.org/x", "http://h0.org/x"]
    pages = spark.createDataFrame([(i, url, "") for i, url in enumerate(urls)], "page_id long, url string, html string")
    rules = url_trust.rule_table(spark, [("org", "/es/", "block"), ("h5.org", "/", "allow")])
    found = []
    for busy in (1, 7, 1000):
        monkeypatch.setattr(url_trust, "BUSY_HOSTS", busy)
        found.append({r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"], round(r["trust"], 9)) for r in url_trust.judge_urls(pages, rules).collect()})
    assert found[0] == found[1] == found[2] and len(found[0]) == len(urls)
    assert found[0][62][3] == "block" and found[0][60][3] == "allow"


def test_double_vectors_are_not_rounded(spark):
    close = [math.cos(a := math.acos(0.95) - 1e-9), math.sin(a)]
    apart = [math.cos(a := math.acos(0.95) + 1e-9), -math.sin(a)]
    rows = spark.createDataFrame([(1, [1.0, 0.0]), (2, close), (3, apart)], "vec_id long, embedding array<double>")
    assert {r["vec_id"]: r["n_links"] for r in near_vectors.near_vectors(rows, recall=0.999999).collect()} == {1: 1, 2: 1, 3: 0}


def test_token_counts_match_whole_texts(spark, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    more = [(2000, "It's <|endoftext|>5 o'clock now\tÀ  é"), (2001, "x" * 5000)]
    rows = token_counts.token_counts(documents(spark, texts + more), path, limit=100).collect()
    expected = {i: len(whole.encode(text or "", add_special_tokens=False)) for i, text in texts + more}
    assert len(rows) == len(texts + more)
    assert all((r["n_tokens"], r["over_limit"]) == (expected[r["doc_id"]], expected[r["doc_id"]] > 100) for r in rows)


@pytest.mark.parametrize("changed", [0, 1])
def test_phrases_match_a_scan_of_all_texts(spark, texts, changed):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    items = [(1, texts[0][1]), (2, "école É"), (2, "école É"), (3, None), (4, "..."), (10, " ".join(words(texts[5][1])[:30])), (11, "one")]
    phrases = {(i, tuple(w[k : k + 10])) for i, text in items if (w := words(text)) for k in range(max(1, len(w) - 9))}
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = phrase_index.contamination(documents(spark, texts), benchmark, changed=changed).collect()
    assert len(rows) == len(texts)
    found = {r["doc_id"]: r for r in rows}
    for doc_id, text in texts:
        w, hit, named = words(text), set(), set()
        for item, phrase in phrases:
            for k in range(len(w) - len(phrase) + 1):
                if sum(a != b for a, b in zip(w[k : k + len(phrase)], phrase)) <= min(changed, len(phrase) - 1):
                    hit.update(range(k, k + len(phrase)))
                    named.add(str(item))
        row = found[doc_id]
        assert (row["n_words"], row["n_hit"], row["n_items"], row["contaminated"]) == (len(w), len(hit), len(named), bool(hit))
        assert row["items_sha256"] == hashlib.sha256(",".join(sorted(named)).encode()).hexdigest()


@pytest.mark.parametrize("block", [4, 1024])
def test_vector_links_match_all_pairs(spark, block):
    rand = np.random.default_rng(3)
    centres = rand.standard_normal((30, 32))
    x = np.vstack([centres, *[c + 0.15 * rand.standard_normal((7, 32)) for c in centres[:12]], centres[:5]]).astype(np.float32)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)]
    odd = [(900, None, 1), (901, [], 1), (902, [0.0] * 32, 1), (903, [1.0, None], 1), (904, [float("nan")] * 32, 1), (905, [float("inf")] * 32, 1)]
    found = near_vectors.near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, v int"), block=block).collect()
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    label = np.arange(len(x))
    for _ in range(len(x)):
        label = np.where(linked, label[None], len(x)).min(axis=1)
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found}
    assert got == {**{i: (int(linked[i].sum()) - 1, int(label[i])) for i in range(len(x))}, **{i: (0, i) for i, _, _ in odd}}


def test_language_on_held_out_texts(spark):
    rand = random.Random(1)
    parts = {"aa": ["the", "ing", "and", "wh"], "bb": ["der", "ung", "sch", "ü"]}
    make = lambda lang: " ".join("".join(rand.choices(parts[lang], k=3)) for _ in range(rand.randint(1, 60)))
    rows = [(i, make(lang := rand.choice(["aa", "bb"])), lang) for i in range(300)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_language_model(df.where("doc_id < 200"))
    odd = spark.createDataFrame([(900, None, "aa"), (901, "12 !?", "aa"), (902, "", None)], df.schema)
    found = {r["doc_id"]: r for r in language.identify(df.where("doc_id >= 200").union(odd), model).collect()}
    assert np.mean([found[i]["lang_pred"] == lang for i, _, lang in rows[200:]]) > 0.97
    assert all((found[i]["lang_pred"], found[i]["score"]) == ("und", 0.0) for i in (900, 901, 902))
    assert language.fit_language_model(df.limit(0)) is None


def test_main_text_of_hard_pages(spark):
    prose = "The cat is in the house and it was on the mat with the dog for an hour or so, as they have been."
    page = f"""<html><head><title>T</title></head><body><header>Site</header><div class="cookie-notice">We use cookies</div>
    <article><h1>Head &amp; tail</h1><p>{prose}<p>Short &lt;b&gt;<br>line<script>var a="</p>";</script></p><form>Mail</form>
    <div id="comments"><p>{prose}</p></div></article><aside>{prose}</aside><footer>End</footer></body></html>"""
    assert main_text(page) == f"Head & tail\n\n{prose}\n\nShort <b> line"
    assert main_text(f"<div>{prose}</div><ul><li><a href=x>More of this</a></li></ul>") == prose
    rows = extract_main_text(spark.createDataFrame([(1, None, None), (2, "u", "")], "page_id long, url string, html string")).collect()
    assert [(r["text"], r["n_chars"]) for r in rows] == [("", 0), ("", 0)]


def test_main_text_of_broken_tags():
    prose = "The cat is in the house and it was on the mat with the dog for an hour or so, as they have been."
    for tag in ('<b title="5" wide" lang="x">', '<b title="a > b">', "<b title='it' s'>", '<b data-x="<i>y</i>">', '<b title = "x/y"/>', "<b title=it's>"):
        assert main_text(f"<p>{tag}{prose}</p>") == prose, tag
    assert main_text(f'<p title="x>{prose}</p><p class="y">{prose}</p>') == f"{prose}\n\n{prose}"
    assert main_text(f"<p>{prose}</p><a href='x") == prose
    assert main_text(f"<div><h1>Title</h1></div><article><p>{prose}</p></article>") == f"Title\n\n{prose}"


@pytest.mark.parametrize("part", ['<a title="', "<a b='", "<a ", "<canvas>", "</i><b>", '="', "<!", "<b><p>"])
def test_main_text_takes_time_in_proportion(part):
    started = time.process_time()
    main_text("<i>" + part * 40_000)
    assert time.process_time() - started < 5


def test_url_rules_and_links(spark):
    link = '<a href="https://good.org/x">'
    pages = [(1, "http://A.example.com/en/1", ""), (2, "http://www.example.com/en/1?q", link), (3, "http://x.net/es/", ""), (4, "http://farm.io/", '<a href="http://x.net/">'),
             (5, "http://good.org/a#b", ""), (6, None, None), (7, "no scheme", ""), (8, "http://b.com", ""), (8, "http://b.com", "")]
    found = {r["page_id"]: r for r in url_trust.judge_urls(
        spark.createDataFrame(pages, "page_id long, url string, html string"), url_trust.rule_table(spark, url_trust.DEFAULT_RULES)).collect()}
    seen = {i: (r["host"], r["path"], r["rule"], r["verdict"]) for i, r in found.items()}
    assert seen == {
        1: ("a.example.com", "/en/1", "example.com/en/", "block"), 2: ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        3: ("x.net", "/es/", "net/es/", "block"), 4: ("farm.io", "/", None, "block"), 5: ("good.org", "/a", None, "allow"),
        6: ("", "", None, "allow"), 7: ("", "", None, "allow"), 8: ("b.com", "", None, "allow"),
    }


@pytest.mark.parametrize("wrapper", ['class="content has-sidebar"', 'id="page" class="no-comments"', 'class="post share-enabled"', 'class="sidebar-layout"'])
def test_main_text_inside_wrappers_with_telling_names(wrapper):
    prose = "The cat is in the house and it was on the mat with the dog for an hour or so, as they have been."
    assert main_text(f"<div {wrapper}><p>{prose}</p></div><div class=menu>Home</div>") == prose
    others = f"<div class=comments><article>{prose} Yes.</article></div><div class=related><article>{prose} More.</article></div>"
    assert main_text(f"<div {wrapper}><article><p>{prose}</p></article></div>") == prose
    assert main_text(f"<main><p>{prose}</p>{others}</main>") == prose
    assert main_text(f"<p>{prose}</p><div class=comments>{prose} {prose}</div>") == prose


def test_main_text_in_other_languages_and_short_paragraphs():
    russian = "Кошка сидела на окне и смотрела на улицу, где дети играли в мяч до самого вечера."
    chinese = "猫坐在窗台上看着街道孩子们在那里玩球直到晚上" * 4
    links = "<p><a href=x>More of this and that</a></p>"
    for text in (russian, chinese, "The cat is in the house."):
        assert main_text(f"<article><p>{text}</p>{links}<p>{text}</p></article>") == f"{text}\n\n{text}"


def test_few_blocked_pages_do_not_condemn_a_host(spark):
    pages = [(i, f"http://www.shop.net/en/{i}", "") for i in range(6)] + [(10, "http://www.shop.net/es/1", ""), (11, "http://blog.shop.net/", "")]
    pages += [(20 + i, f"http://www.farm.net/es/{i}", "") for i in range(6)] + [(30, "http://www.farm.net/en/", "")]
    rules = url_trust.rule_table(spark, url_trust.DEFAULT_RULES)
    rows = url_trust.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()
    assert {r["page_id"] for r in rows if r["verdict"] == "block"} == {10, *range(20, 26), 30}


def test_rates_keep_a_clean_corpus_whole(spark):
    clean, low, toxic = [0.97, 0.02, 0.01, 0.0], [0.05, 0.95, 0.0, 0.0], [0.0, 0.0, 0.05, 0.95]
    for n_low, kept_low in ((0, 0), (3, 3), (200, None)):
        rows = [(100, s) for s in [clean] * 400 + [low] * n_low + [toxic]]
        rated = mixing.fit_rates(spark.createDataFrame(rows, "n_tokens long, shares array<double>"), [0.92, 0.07, 0.01, 0.0]).collect()
        rates = {kind: sum(r["rate"] for r in rated if r["shares"] == s) for kind, s in (("clean", clean), ("low", low), ("toxic", toxic))}
        assert rates["clean"] == 400
        assert rates["toxic"] < 0.1
        assert rates["low"] < 35 if kept_low is None else rates["low"] > 0.95 * kept_low or not kept_low


def test_rates_meet_targets(spark):
    rand = np.random.default_rng(2)
    sure = rand.dirichlet([0.2, 0.2, 0.2], 500)
    rows = spark.createDataFrame([(int(rand.integers(10, 500)), s.tolist()) for s in sure], "n_tokens long, shares array<double>")
    rated = mixing.fit_rates(rows, [0.6, 0.3, 0.1]).collect()
    total = sum(r["n_tokens"] * r["rate"] * np.array(r["shares"]) for r in rated)
    assert all(0 <= r["rate"] <= 1 for r in rated)
    assert np.allclose(total / total.sum(), [0.6, 0.3, 0.1], atol=0.05)


def test_stages_without_languages_labels_or_documents(spark, tmp_path):
    rows = [(1, "one text of words", None), (2, "12 !?", None), (3, None, None), (4, "слова", None)]
    raw = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for docs, expected in ((raw, [1, 4]), (raw.limit(0), [])):
        for _, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, str(tmp_path))
        assert sorted(r["doc_id"] for r in docs.collect()) == expected
    one = spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int")
    assert mixing.mix(raw, one).where("chosen").count() == 4


def test_stages_keep_columns_with_any_name(spark, tmp_path):
    names = ["score", "tokens", "text_hash", "lang_pred", "rate", "features", "n_tokens", "draw", "kept_id", "bad_id", "shares", "group"]
    rows = [(i, " ".join(f"w{i}{k}" for k in range(30)), "aa", *[f"{c}{i}" for c in names]) for i in range(8)]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id long, text string, lang string, " + ", ".join(f"{c} string" for c in names))
    spark.createDataFrame([(1, 1, 0), (2, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, rows[7][1])], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for name, stage in corpus_pipeline.STAGES[:4]:
        found = stage(spark, docs, str(tmp_path))
        assert found.columns == docs.columns
        kept = [tuple(r) for r in found.collect()]
        assert set(kept) <= set(rows) and len(kept) >= (1 if name == "mixing" else 7), name


def test_empty_tables(spark, texts):
    none, items = documents(spark, texts).limit(0), spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert near_text.near_copies(none).count() == 0
    assert sharding.shard_rows(none, 4).count() == 0
    assert phrase_index.contamination(none, items).count() == 0
    assert phrase_index.contamination(documents(spark, texts), items.limit(0)).where("contaminated").count() == 0
    assert language.identify(none, None).count() == 0
    assert near_vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    assert mixing.fit_rates(none.select(F.lit(1).alias("n_tokens"), F.array(F.lit(0.5)).alias("shares")), [1.0]).count() == 0
