"""Url rules, archive audits and vector searches on small, odd tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellarlens.llm.fixity import archive_records, audit
from cellarlens.llm.nearest import nearest_neighbours
from cellarlens.llm.top_k import top_inner_products
from cellarlens.llm.url_filter import judge_urls

RULES = [("allow", "org", "/"), ("block", "a.org", "/es/"), ("block", "com", "/de/")]


@pytest.mark.parametrize("cascade_keys", [1000, 0])
def test_longest_rule_decides(spark, cascade_keys):
    urls = {"http://x.A.org/es/1?q": ("x.a.org", "/es/1", "a.org/es/", "block"), "https://ba.org/es/": ("ba.org", "/es/", "org/", "allow"),
            "http://a.com/de": ("a.com", "/de", None, "allow"), "http://a.com/de/#x": ("a.com", "/de/", "com/de/", "block"),
            "a.org/es/": ("", "", None, "allow"), None: ("", "", None, "allow"), "http://a.org?x": ("a.org", "", None, "allow")}
    urls |= {f"http://h{i}.net/p/{i}": (f"h{i}.net", f"/p/{i}", None, "allow") for i in range(500)}
    pages = spark.createDataFrame([(u, "old") for u in urls], "url string, verdict string")
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    found = judge_urls(pages, rules, max_cascade_keys=cascade_keys).collect()
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in found} == urls


@pytest.mark.parametrize("cascade_keys", [1000, 0])
def test_first_of_equally_long_rules_decides(spark, cascade_keys):
    places = [(f"h{i}", top) for i in range(10, 40) for top in "bz"]
    rules = [r for h, top in places for r in (("allow", top, f"/{h}/"), ("block", f"{h}.{top}", "/"))]
    pages = spark.createDataFrame([(f"http://{h}.{top}/{h}/",) for h, top in places], "url string")
    found = judge_urls(pages, spark.createDataFrame(rules, "verdict string, host string, path string"), max_cascade_keys=cascade_keys)
    assert {r.host: (r.rule, r.verdict) for r in found.collect()} == {
        f"{h}.{top}": (f"b/{h}/", "allow") if top == "b" else (f"{h}.z/", "block") for h, top in places}


def test_audit_finds_every_damaged_record(spark):
    pages = spark.createDataFrame([(i, f"http://h/{i}", "x" * (i % 97) if i % 5 else None) for i in range(300)], "page_id long, url string, html string")
    archive = archive_records(pages, file_bytes=8000)
    changed = F.when(F.col("page_id") == 7, F.lit(b"damaged")).otherwise(F.col("content"))
    replica = archive.filter("page_id != 50").withColumn("content", changed)
    place = {r.page_id: (r.file, r.offset) for r in archive.select("page_id", "file", "offset").collect()}
    found = audit(archive, replica, leaf_bytes=512, fanout=2).collect()
    assert {(r.file, r.offset, r.state) for r in found} == {(*place[7], "altered"), (*place[50], "missing")}
    assert audit(archive, archive).isEmpty() and audit(archive.limit(0), archive.limit(0)).isEmpty()


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(size=16).tolist()) for i in range(400)]
    rows += [(i, rows[20][1]) for i in range(400, 440)]  # ties
    odd = [(500, None), (600, [0.0] * 16), (700, [float("nan")] * 16), (800, [1.0, None]), (900, [])]
    return rows, spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")


def test_top_products_are_exact(vectors):
    rows, frame = vectors
    rows = [*rows, (600, [0.0] * 16)]
    ids, values = np.array([r[0] for r in rows]), np.floor(np.array([r[1] for r in rows]) * 1024)
    expected = set()
    for q in np.flatnonzero(ids % 20 == 0):
        order = sorted((-int(s), int(i)) for s, i in zip(values @ values[q], ids) if i != ids[q])[:10]
        expected |= {(int(ids[q]), n + 1, i, -s) for n, (s, i) in enumerate(order)}
    found = top_inner_products(frame, F.col("vec_id") % 20 == 0, block_rows=150, query_rows=10).collect()
    assert {tuple(r) for r in found} == expected


def test_nearest_neighbours_reach_recall(vectors):
    rows, frame = vectors
    ids, values = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    unit = values / np.linalg.norm(values, axis=1, keepdims=True)
    expected = set()
    for q in np.flatnonzero(ids % 20 == 0):
        order = sorted((-round(s, 12), int(i)) for s, i in zip(unit @ unit[q], ids) if i != ids[q])[:5]
        expected |= {(int(ids[q]), i) for _, i in order}
    found = nearest_neighbours(frame, F.col("vec_id") % 20 == 0, block_rows=50).collect()
    assert len({(r.query_id, r.vec_id) for r in found} & expected) >= 0.9 * len(expected)
    assert len(found) == len(expected)


def test_empty_vectors_give_no_rows(vectors):
    _, frame = vectors
    for search in (top_inner_products, nearest_neighbours):
        assert search(frame.filter("vec_id = 500"), F.lit(True)).collect() == []


def repeated(spark):
    """Vectors of which some rows occur several times, and one id has two different vectors."""
    rng = np.random.default_rng(8)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(60)]
    rows += [*rows[:10] * 6, (3, rng.normal(size=8).tolist())]
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<double>")


@pytest.mark.parametrize("block_rows", [4096, 20])
@pytest.mark.parametrize("search, scaled, k", [
    (top_inner_products, lambda v: np.floor(v * 1024), 10),
    (nearest_neighbours, lambda v: v / np.linalg.norm(v), 5),
])
def test_repeated_rows_take_one_rank(spark, search, scaled, k, block_rows):
    rows, frame = repeated(spark)
    values = [(i, scaled(np.array(v))) for i, v in rows]
    expected = {}
    for q in range(0, 60, 3):
        scores = {}
        for a in (v for i, v in values if i == q):
            for i, v in values:
                if i != q:
                    scores[i] = max(scores.get(i, -np.inf), round(float(a @ v), 9))
        expected[q] = sorted(scores, key=lambda i: (-scores[i], i))[:k]
    found = {}
    for r in sorted(search(frame, F.col("vec_id") % 3 == 0, k, block_rows=block_rows).collect()):
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert found == expected
