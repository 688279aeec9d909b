"""Exact and near duplicates against brute force."""

from random import Random

import numpy as np
from pyspark.sql import functions as F

from feedlens.llm import exact_dedup, simhash
from feedlens.llm.components import components
from feedlens.llm.groups import with_least
from tests.llm.rows import none, odd


def brute(fps):
    """Smallest index reachable over fingerprints at most two bits apart."""
    label = list(range(len(fps)))
    for _ in fps:
        new = [min(label[j] for j in range(len(fps)) if (fps[i] ^ fps[j]).bit_count() <= 2) for i in range(len(fps))]
        if new == label:
            break
        label = new
    return label


def clusters():
    """Made-up fingerprints in chains of small steps, some in the top bit."""
    draw, out = Random(5), [0, 1 << 63, (1 << 63) | 3]
    for _ in range(12):
        fp = draw.getrandbits(64)
        for _ in range(8):
            out.append(fp)
            for _ in range(draw.choice([1, 2, 3])):
                fp ^= 1 << draw.randrange(64)
    return sorted(set(out))


def test_links_connect_what_brute_force_connects(spark):
    fps = clusters()
    signed = [f - (1 << 64) if f >> 63 else f for f in fps]
    table = spark.createDataFrame([(f,) for f in signed], "fp long")
    label = brute(fps)
    want = {frozenset(signed[j] for j in range(len(fps)) if label[j] == k) for k in set(label)}
    for crowded in (1000, 1):  # compared in pairs, and linked by shared masks
        found = {}
        for r in components(simhash.links(table, crowded)).collect():
            found.setdefault(r.component, set()).add(r.node)
        assert {frozenset(x) for x in found.values()} == {x for x in want if len(x) > 1}


def test_exploded_rows_are_not_gathered_on_the_driver(spark):
    """Spark takes them for as small as the few rows that they are made of."""
    fps = spark.range(100).selectExpr("id AS fp")
    plan = simhash.links(fps)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    least = with_least(fps.selectExpr("fp % 9 AS u", "fp AS v"), "u", "v", "v", "m")
    assert "BroadcastHashJoin" not in least._jdf.queryExecution().executedPlan().toString()


def test_fingerprint_of_few_words():
    assert simhash.fingerprint(None) == simhash.fingerprint(b" \n") == 0
    assert simhash.fingerprint(b"A b") == simhash.xxhash.xxh64_intdigest(b"a b", 42)
    assert simhash.fingerprint("É".encode()) != simhash.fingerprint("é".encode())


def test_near_duplicates_of_odd_rows(spark):
    rows = [(r.doc_id, r.component_id) for r in simhash.near_duplicates(odd(spark)).collect()]
    assert len(rows) == 11
    groups = dict(rows)
    assert groups[1] == groups[2] == groups[3] == 1
    assert groups[4] == groups[5] == groups[6] == 4
    assert simhash.near_duplicates(none(spark)).count() == 0


def test_exact_duplicates_of_odd_rows(spark):
    rows = exact_dedup.exact_duplicates(odd(spark)).collect()
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in rows}
    assert len(rows) == 11
    assert got[1] == (2, 2, False) and got[2] == (2, 2, True) and got[3] == (3, 1, True)
    assert got[4] == got[5] == (6, 4, False) and got[6] == (6, 4, True)
    assert got[7][2] and got[8][2]  # only A-Z are lower-cased
    assert got[None] == (None, 1, True)
    assert exact_dedup.exact_duplicates(none(spark)).count() == 0


def test_components_of_a_long_path(spark):
    order = np.random.default_rng(1).permutation(300).tolist()
    path = spark.createDataFrame(list(zip(order, order[1:])), "u long, v long")
    assert {(r.node, r.component) for r in components(path).collect()} == {(i, 0) for i in range(300)}


def test_components_around_a_large_hub(spark):
    """Most edges meet in one node, which is neither the smallest nor the largest."""
    hub = spark.range(20_000).selectExpr("id AS u", "10000L AS v")
    tail = spark.range(20_000, 20_010).selectExpr("id AS u", "id - 1 AS v")
    found = components(hub.unionByName(tail))
    assert found.agg(F.count("*"), F.min("component"), F.max("component"), F.countDistinct("node")).first() == (20_010, 0, 0, 20_010)


def test_near_duplicates_with_one_fingerprint_on_most_rows(spark):
    docs = spark.range(30_000).selectExpr("id AS doc_id", "IF(id % 3 > 0, 'the same words in most rows', concat('other text ', id)) AS text")
    found = simhash.near_duplicates(docs).where("doc_id % 3 > 0")
    assert found.agg(F.count("*"), F.min("component_id"), F.max("component_id")).first() == (20_000, 1, 1)
