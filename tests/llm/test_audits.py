"""Host rules, vector clusters and the filter audit against plain Python on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import filter_audit, host_rules, vector_clusters
from shelfwise.llm.jobs import embedding_clusters, filter_order_audit, host_judged_documents

DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept boolean, n_words string, mask string"
WORD = r"[^\x20\x09-\x0D]+"


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice("river Stone lamp garden winter bottle paper ladder".split()) + str(pick.randrange(90)) for _ in range(n))


# Made-up texts: empty, blank, repeated, non-ASCII, long, and with odd white space.
BASE = prose(1, 260)
TEXTS = [
    None, "", " \n\t", "one", BASE, BASE, prose(2, 230) + " 50%", "a b c d e f g h " * 40, "x " * 9, "line one\nline one\n\n\nline one \r\nline two\nline two",
    "ΩMEGA é b\x1cc 東京 | & <b>", prose(3, 30_000), "SHOUT " * 250, BASE + "\n" + BASE, prose(4, 40) + "\n" + prose(4, 40), "\nend\n",
]


def documents(spark, rows):
    return spark.createDataFrame([(i, t, None, s, None, False, "x", "y") for i, t, s in rows], DOCS)


def figures(text):
    text = text or ""
    words = re.findall(WORD, text)
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = {}
    for w in windows:
        times[w] = times.get(w, 0) + 1
    covered = {j for i, w in enumerate(windows) if times[w] > 1 for j in range(i, i + 8)}
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)), len(covered)]


def test_text_figures_equal_plain_python(spark):
    rows = [(i, t, "a") for i, t in enumerate(TEXTS)]
    found = host_rules.judge_documents(documents(spark, rows)).orderBy("doc_id").collect()
    assert [[r[f] for f in host_rules.FIGURES] for r in found] == [figures(t) for t in TEXTS]
    for r in found:
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)


def test_hosts_decide_about_lists(spark):
    # Made up: 'bad' repeats lines in nearly all documents, 'good' once, 'one' has a single document, and null is no host.
    listed = "\n".join([*(f"entry {i}" for i in range(20)), *(f"entry {i}" for i in range(0, 20, 2))])
    junk = "word"
    rows = [(i, listed if i < 30 else prose(i, 60), "bad") for i in range(40)]
    rows += [(100 + i, listed if i == 0 else prose(100 + i, 60), "good") for i in range(80)]
    rows += [(200 + i, junk if i < 60 else prose(i, 60), "worst") for i in range(61)]
    rows += [(300, listed, "one"), (301, listed, None), (302, junk, None), (None, listed, "bad"), (300, listed, "one")]
    found = host_rules.judge_documents(documents(spark, rows), host="source").collect()
    assert len(found) == len(rows)
    verdict = {r.source: r.host_verdict for r in found}
    assert verdict == {"bad": "suspect", "good": "trusted", "worst": "blocked", "one": verdict["one"], None: None}
    kept = {r.doc_id: r.kept for r in found if r.source != "one"}
    assert {i for i, k in kept.items() if k} == {*range(30, 40), *range(100, 180), 301}


def test_rates_follow_the_prior_of_the_hosts(spark):
    rows = [(f"h{h}", i < fails) for h, (n, fails) in enumerate([(2, 2), (50, 5), (50, 10), (50, 1), (50, 8), (1000, 100)]) for i in range(n)]
    found = {r.host: r for r in host_rules.host_rates(spark.createDataFrame(rows, "host string, bad boolean"), "host", ["bad"]).collect()}
    mean = sum(b for _, b in rows) / len(rows)
    assert mean < found["h0"].bad < 0.5  # two failures of two say little
    assert abs(found["h5"].bad - 0.1) < 0.01
    for r in found.values():
        raw = sum(b for h, b in rows if h == r.host) / r.n
        assert min(raw, mean) - 1e-9 <= r.bad <= max(raw, mean) + 1e-9


@pytest.mark.parametrize("rows", [[], [(1, None, None)], [(1, "a", "x")]])
def test_host_rules_on_hardly_any_rows(spark, rows):
    assert host_rules.judge_documents(documents(spark, rows)).count() == len(rows)


def kmeans(vectors, k, rounds, seed):
    """Plain k-means on whole numbers; ``vectors`` are (id, components)."""
    start = sorted(vectors, key=lambda v: (hashlib.sha256(f"{seed}:{v[0]}".encode()).hexdigest(), np.array(v[1], "<i4").tobytes()))[:k]
    centroids = [list(v) for _, v in start]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))
    for _ in range(rounds):
        groups = {}
        for _, v in vectors:
            groups.setdefault(near(v)[1], []).append(v)
        for i, members in groups.items():
            centroids[i] = [sum(c) // len(members) for c in zip(*members)]
    return {i: near(v)[::-1] for i, v in vectors}, centroids


@pytest.mark.parametrize("size, k, spread", [(5, 8, 1.0), (64, 3, 1.0), (3, 20, 0.002), (4, 6, 100_000.0)])
def test_clusters_equal_plain_python(spark, size, k, spread):
    pick = random.Random(size)
    vectors = [(i, [float(np.float32(pick.gauss(i % 4, 1) * spread / 8)) for _ in range(size)]) for i in range(300)]
    vectors += [(1000 + i, vectors[i % 3][1]) for i in range(30)]  # repeated vectors, so ties
    odd = [(2000, None), (2001, []), (2002, [1.0] * (size + 1)), (2003, [None] + [1.0] * (size - 1)), (2004, [math.nan] * size), (2005, [math.inf] * size)]
    table = spark.createDataFrame([(i, v, 0, "x") for i, v in vectors + odd], "vec_id long, embedding array<float>, cluster int, packed string")
    assigned, clusters = vector_clusters.cluster_vectors(table.repartition(5), size, k, rounds=6)
    want, centroids = kmeans([(i, [math.floor(1024 * x) for x in v]) for i, v in vectors], k, 6, 3)
    assert {r.vec_id: (r.cluster, r.distance) for r in assigned.collect()} == want
    found = {r.cluster: r for r in clusters.collect()}
    assert [found[c].centroid for c in range(k)] == centroids
    assert [found[c].inertia for c in range(k)] == [sum(d for c2, d in want.values() if c2 == c) for c in range(k)]


def test_clusters_of_hardly_any_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    for rows, n in ([], 0), ([(None, [1.0, 2.0]), (None, [1.0, 2.0]), (3, None)], 2):
        assigned, clusters = vector_clusters.cluster_vectors(spark.createDataFrame(rows, schema), 2, k=8)
        assert assigned.count() == n == clusters.count()
    with pytest.raises(Exception, match="too large"):
        vector_clusters.cluster_vectors(spark.createDataFrame([(1, [1e9, 0.0])], schema), 2)


def audit(rows, labels):
    """Every order run filter by filter; ``rows`` are (id, text, source)."""
    fails = []
    for i, text, _ in rows:
        text = text or ""
        words = re.findall(WORD, text)
        copied = any((t or "") == text and (math.inf if j is None else j) < (math.inf if i is None else i) for j, t, _ in rows)
        fails.append({
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search("[#$%&*|]", text)), "E": copied,
        })
    out = {}
    for part in {s or "" for _, _, s in rows}:
        mine = [(labels.get(i, (0, 0)), f) for (i, _, s), f in zip(rows, fails) if (s or "") == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left, before = mine, []
            for step, name in enumerate(order, 1):
                gone = [d for d in left if d[1][name]]
                left = [d for d in left if not d[1][name]]
                total[name] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(f[name] for _, f in before), sum(f[name] and sum(f.values()) == 1 for _, f in mine),
                    sum(y[0] == 1 for y, _ in gone), sum(y[1] == 1 for y, _ in gone),
                ]
                before = before + gone
        for (p, order, step), row in out.items():
            if p == part:
                row.append(total[order[step - 1]])
    return out


def test_filter_audit_equals_running_every_order(spark):
    rows = [(i, t, "ab"[i % 2]) for i, t in enumerate(TEXTS * 2)] + [(None, BASE, None), (None, BASE, None), (4, BASE, "a"), (90, prose(9, 300), "")]
    labels = {i: (i % 2, i % 3 == 0) for i in range(0, 30)}
    marks = [(i, q, int(t)) for i, (q, t) in labels.items()]
    table = spark.createDataFrame([*marks, marks[0], (31, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    found = filter_audit.audit_filters(filter_audit.documents_to_audit(documents(spark, rows), table), "ABCDE").collect()
    assert {(r.part, r.filter_order, r.step): [r[c] for c in filter_audit.COUNTS] for r in found} == audit(rows, labels)
    assert len(found) == 3 * 600


def test_filter_audit_of_no_documents(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(filter_audit.documents_to_audit(documents(spark, []), labels), "ABCDE").count() == 0


def test_audit_jobs_cover_their_tables(spark, small_dir):
    n = {t: spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("documents", "embeddings")}
    judged = host_judged_documents(spark, small_dir)
    assert judged.count() == n["documents"].count() and judged.where("kept").count() > 0.5 * judged.count()
    clusters = embedding_clusters(spark, small_dir)
    assert clusters.count() == n["embeddings"].where(F.size("embedding") == 64).count()
    assert clusters.agg(F.sum("distance")).first()[0] == clusters.first().inertia
    audited = filter_order_audit(spark, small_dir)
    assert audited.where("step = 5").groupBy("part").agg(F.count_distinct("kept").alias("n")).where("n > 1").isEmpty()
