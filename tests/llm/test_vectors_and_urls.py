"""Vector search, vector duplicates and url verdicts on small rows that the tests build."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cifharvest.llm import forest, neighbours, urls

SCHEMA = "vec_id long, embedding array<float>, label int, key long"


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(4)
    data = rng.standard_normal((400, 16))
    data[100:180] = data[100] + 0.08 * rng.standard_normal((80, 16))
    data[200:205] = data[200]
    rows = [(i, v.tolist(), i % 2 if i < 100 else 1, 0) for i, v in enumerate(data.astype(np.float32))]
    return rows + [(400, None, 1, 0), (401, [0.0] * 16, 1, 0), (402, [float("nan")] * 16, 1, 0), (403, [1.0, None], 1, 0),
                   (404, data[100].tolist(), None, 0), (None, data[100].tolist(), 1, 0)]


def usable(rows):
    return [r for r in rows if r[0] is not None and r[1] and None not in r[1] and np.isfinite(r[1]).all() and any(r[1])]


def test_nearest_neighbours(spark, vectors):
    rows = usable(vectors)
    data = np.array([np.float32(r[1]) for r in rows], float)
    data /= np.linalg.norm(data, axis=1)[:, None]
    found = neighbours.nearest_neighbours(spark.createDataFrame(vectors, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    place, hits = {r[0]: i for i, r in enumerate(rows)}, 0
    for q in range(0, 400, 10):
        near = data @ data[q]
        near[q] = -2
        mine = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == [1, 2, 3, 4, 5]
        assert all(abs(near[place[r.vec_id]] - r.score) < 1e-9 for r in mine)
        hits += sum(near[place[r.vec_id]] >= np.sort(near)[-5] - 1e-9 for r in mine)
    assert hits >= 0.9 * 5 * 40


def test_few_rows_are_all_found(spark, vectors):
    few = spark.createDataFrame(vectors[:4], SCHEMA)
    assert neighbours.nearest_neighbours(few, F.col("vec_id") == 0).count() == 3
    assert neighbours.nearest_neighbours(few.limit(0), F.col("vec_id") == 0).count() == 0


def clustered(n):
    """Vectors around 100 centres, spread in six directions each."""
    rng = np.random.default_rng(7)
    centres, spread, at = rng.standard_normal((100, 32)), rng.standard_normal((100, 6, 32)), rng.integers(0, 100, n)
    return (centres[at] + 0.3 * np.einsum("nd,ndk->nk", rng.standard_normal((n, 6)), spread[at])).astype(np.float32)


def test_smaller_share_is_compared_in_larger_tables(spark):
    shares = []
    for n in (2_000, 20_000):
        data = clustered(n)
        rows = spark.createDataFrame(enumerate(data.tolist()), "vec_id long, embedding array<float>")
        found = neighbours.nearest_neighbours(rows, F.col("vec_id") % 50 == 0).collect()
        wide = data.astype(float) / np.linalg.norm(data.astype(float), axis=1)[:, None]
        near = wide[::50] @ wide.T
        near[np.arange(n // 50), np.arange(0, n, 50)] = -2
        true = np.argsort(-near, axis=1)[:, :5]
        assert sum(r.vec_id in true[r.query_id // 50] for r in found) >= 0.9 * true.size
        pairs = [(wide[i * 50], wide[j]) for i in range(len(true)) for j in true[i]]
        functions = neighbours._functions(pairs, neighbours.TABLES, neighbours.WIDTH, neighbours.PROBES)
        hashes = neighbours.Hashes(32, functions, neighbours.TABLES, neighbours.WIDTH)
        buckets, probes = hashes.buckets(wide), hashes.probes(wide[::50], neighbours.PROBES)
        shares.append(np.mean([np.isin(buckets, p).any(axis=1).mean() for p in probes]))
    assert shares[1] < shares[0] / 3


def test_vectors_of_each_length_are_searched(spark):
    rng = np.random.default_rng(3)
    data = [rng.standard_normal(size).tolist() for size in (8, 5, 8, 8, 5, 8, 5, 3)]
    found = neighbours.nearest_neighbours(spark.createDataFrame(enumerate(data), "vec_id long, embedding array<double>"), F.lit(True), k=2).collect()
    unit = [np.array(v) / np.linalg.norm(v) for v in data]
    want = {}
    for q, a in enumerate(unit):
        near = sorted((-(a @ b), i) for i, b in enumerate(unit) if i != q and len(b) == len(a))
        want |= {(q, rank): i for rank, (_, i) in enumerate(near[:2], 1)}
    assert {(r.query_id, r["rank"]): r.vec_id for r in found} == want


def test_near_duplicate_vectors(spark, vectors, monkeypatch):
    monkeypatch.setattr(forest, "LEAF_ROWS", 60)
    monkeypatch.setattr(forest, "BLOCK_ROWS", 50)
    rows = usable(vectors)
    data = np.array([np.float32(r[1]) for r in rows], float)
    data /= np.linalg.norm(data, axis=1)[:, None]
    label = np.array([-1 if r[2] is None else r[2] for r in rows])
    linked = (data @ data.T >= 0.93) & (label[:, None] == label) & (label >= 0)
    np.fill_diagonal(linked, False)
    group = np.arange(len(rows))
    for _ in rows:
        group = np.minimum(group, np.where(linked, group, 1 << 40).min(axis=1))
    ids = [r[0] for r in rows]
    got = {r.vec_id: r for r in forest.near_duplicate_vectors(spark.createDataFrame(vectors, SCHEMA)).collect()}
    assert len(got) == len(vectors)
    for i, n, g in zip(ids, linked.sum(axis=1), group):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (n, ids[g], i == ids[g])
    assert all(got[i].n_links == 0 and got[i].kept for i in (400, 401, 402, 403, 404, None))
    assert forest.near_duplicate_vectors(spark.createDataFrame(vectors, SCHEMA).limit(0)).count() == 0


def test_copies_stay_bounded_and_planted_links_are_found(spark, monkeypatch):
    monkeypatch.setattr(forest, "LEAF_ROWS", 100)
    copies = []
    for n in (1_000, 10_000):
        rng = np.random.default_rng(n)
        data = rng.standard_normal((n, 32))
        data /= np.linalg.norm(data, axis=1)[:, None]
        aside = rng.standard_normal((n // 10, 32))
        aside -= (aside * data[:n // 10]).sum(axis=1, keepdims=True) * data[:n // 10]
        # Each tenth vector gets a neighbour at cosine 0.95.
        data[n // 10:n // 5] = 0.95 * data[:n // 10] + (1 - 0.95 ** 2) ** 0.5 * aside / np.linalg.norm(aside, axis=1)[:, None]
        rows = spark.createDataFrame([(i, v, 1) for i, v in enumerate(data.tolist())], "vec_id long, embedding array<double>, label int")
        got = {r.vec_id: r for r in forest.near_duplicate_vectors(rows).collect()}
        assert sum(got[i + n // 10].component_id == i for i in range(n // 10)) >= 0.95 * n // 10
        leaves = forest._leaves(rows.select(F.col("vec_id").alias("rep"), "label", F.col("embedding").alias("vector")), 9)
        copies.append(leaves.count() / n)
        assert leaves.groupBy("rep").count().agg(F.max("count")).first()[0] <= forest.TREES * 2 ** forest.SPILLS
    assert copies[1] < 1.5 * copies[0]


def test_vectors_of_each_length_are_linked(spark):
    rows = [(1, [1.0, 2.0], 0), (2, [1.0, 2.1], 0), (3, [1.0, 2.0, 0.0], 0), (4, [1.0, 2.1, 0.0], 0), (5, [3.0], 0)]
    got = forest.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {(r.vec_id, r.n_links, r.component_id) for r in got} == {(1, 1, 1), (2, 1, 1), (3, 1, 3), (4, 1, 3), (5, 0, 5)}


def labelled(spark, wanted, unwanted):
    return spark.createDataFrame([(u, True) for u in wanted] + [(u, False) for u in unwanted], "url string, wanted boolean")


def test_url_parts_rules_and_verdicts(spark):
    # The hosts are invented.
    cases = {
        "HTTP://A.Example.NET/en/x?q#f": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "http://x.net/": ("x.net", "/", "net/", "block"), "http://x.net?a=/": ("x.net", "", None, "allow"),
        "http://b.org/fr/": ("b.org", "/fr/", "org/fr/", "allow"), "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    none = labelled(spark, [], [])
    pages = spark.createDataFrame([(i, u, 7.5, "x", "y") for i, u in enumerate(cases)] * 2, "page_id long, url string, rate double, suffix string, form string")
    got = urls.judge(pages, none).collect()
    assert len(got) == 2 * len(cases) and {r.url: (r.host, r.path, r.rule, r.verdict) for r in got} == cases
    assert {(r.rate, r.suffix, r.form) for r in got} == {(7.5, "x", "y")}
    assert urls.judge(pages.limit(0), none).count() == 0
    plain = [f"http://site{i % 40}.com/en/{i}" for i in range(900)]
    bad = [f"http://garden-{n}-{w}.com/en/{i}" for i, (w, n) in enumerate((w, n) for w in ("river", "stone") for n in range(60))]
    new = spark.createDataFrame([("http://cloud-99-win.com/en/7",), ("http://site3.com/en/12",)], "url string")
    assert [r.verdict for r in urls.judge(new, labelled(spark, plain, bad)).orderBy("url").collect()] == ["block", "allow"]


def test_rare_suffixes_keep_their_rates(spark):
    # The hosts are invented; only their suffixes tell them apart.
    letters = "abcdefghijklmnop"
    suffixes = [a + b for a in letters for b in letters]
    hosts = [(f"garden{n}.{s}", s[0] == "a") for s in suffixes for n in range(10, 30)]
    known = labelled(spark, [f"http://{h}/" for h, bad in hosts if not bad], [f"http://{h}/" for h, bad in hosts if bad])
    new = spark.createDataFrame([(f"http://forest{n}.{s}/",) for s in suffixes for n in (71, 72)], "url string")
    got = urls.judge(new, known).collect()
    assert {r.host: r.verdict for r in got} == {r.host: "block" if r.host.split(".")[1][0] == "a" else "allow" for r in got}


def test_verdicts_of_most_people(spark):
    rows = [(1, "http://A.b/x", "p", False, 1), (2, "http://A.b/x", "p", True, 2), (3, "http://A.b/x", "q", True, 1), (4, "http://A.b/x", "r", False, 1),
            (5, "c.d?e", "p", None, 3), (6, "c.d?e", "p", False, 2), (7, "c.d?e", "p", True, 2), (8, "c.d?e", "p", False, 1),
            (9, "draw", "p", True, 1), (10, "draw", "q", False, 1), (11, "unsure", "p", None, 1)]
    table = spark.createDataFrame(rows, "verdict_id long, url string, judge string, wanted boolean, judged_at long")
    got = {tuple(r) for r in urls.agreed_verdicts(table).select("url", "host", "wanted", "votes").collect()}
    assert got == {("http://A.b/x", "a.b", True, 3), ("c.d?e", "c.d", True, 1)}


def test_predictions_come_from_other_hosts(spark):
    def predicted(reversed_host):
        rows = [(f"http://h{i % 25}.org/{'list?p=1&q=2' if i % 3 else 'text'}/{i}", f"h{i % 25}", (i % 3 == 0) != (i % 25 == reversed_host)) for i in range(500)]
        return {r.url: r.predicted for r in urls.predict_held_out(spark.createDataFrame(rows, "url string, host string, wanted boolean")).collect()}

    plain, other = predicted(None), predicted(7)
    assert all(plain[u] == ("list" not in u) for u in plain)
    assert {u: p for u, p in plain.items() if "//h7." in u} == {u: p for u, p in other.items() if "//h7." in u}
    one = spark.createDataFrame([("http://a/", "a", True), ("http://a/b", "a", False)], "url string, host string, wanted boolean")
    assert [r.predicted for r in urls.predict_held_out(one).collect()] == [None, None]
    two = one.union(spark.createDataFrame([("http://b/", "b", True)], one.schema))
    assert {r.url: r.predicted is None for r in urls.predict_held_out(two).collect()} == {"http://a/": False, "http://a/b": False, "http://b/": False}
