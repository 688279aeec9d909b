"""Hard negatives against a plain search through all rows."""

import numpy as np

from feedlens.llm import hard_negatives


def brute_force(rows, anchors, positives, negatives):
    """Rows and anchors as (id, label, whole numbers)."""
    out = set()
    for own, mine, x in anchors:
        scored = sorted((-sum(a * b for a, b in zip(x, y)), i, label) for i, label, y in rows if i != own)
        same = [(i, -s) for s, i, label in scored if label == mine][:positives]
        for positive, best in same:
            fits = [(i, -s) for s, i, label in scored if label != mine and 50 * best <= -100 * s <= 95 * best][:negatives]
            out |= {(own, positive, k, i, best, s) for k, (i, s) in enumerate(fits, 1)}
    return out


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>, extra string")


def test_against_brute_force(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(0.1, 0.3, size=(900, 8)).round(1)  # coarse, so that scores tie
    x[300:500] = x[300]
    x[600] = 0  # an anchor and rows with scores of zero
    rows = [(i, int(rng.integers(4)), v.tolist(), "x") for i, v in enumerate(x)]
    whole = [(i, label, [int(np.floor(256 * a)) for a in v]) for i, label, v, _ in rows]
    vectors = table(spark, rows)
    want = brute_force(whole, whole[::30], 5, 3)
    for blocks in [(20_000, 5_000), (200, 7)]:
        found = hard_negatives.mine(vectors, vectors.where("vec_id % 30 = 0"), blocks=blocks).collect()
        assert len(found) == len(want) > 100 and {tuple(r) for r in found} == want


def test_large_numbers_are_exact(spark):
    big = float(2**19)
    rows = [(1, 0, [big, 1.0], None), (2, 0, [big, 0.5], None), (3, 1, [big * 0.75, 0.25], None), (4, 1, [big * 4, 0.0], None)]
    vectors = table(spark, rows)
    whole = [(i, label, [int(256 * a) for a in v]) for i, label, v, _ in rows[:3]]
    found = hard_negatives.mine(vectors, vectors.where("vec_id = 1"))
    assert {tuple(r) for r in found.collect()} == brute_force(whole, whole[:1], 5, 3) != set()


def test_odd_rows(spark):
    good = [(1, 0, [1.0, 0.0], "x"), (2, 0, [1.0, 0.0], "x"), (3, 1, [0.75, 0.0], "x"), (3, 1, [0.75, 0.0], "x")]
    nan, inf = float("nan"), float("inf")
    bad = [(4, None, [1.0, 0.0], "x"), (5, 1, None, "x"), (6, 1, [nan, 1.0], "x"), (7, 1, [inf, 1.0], "x"), (8, 1, [None, 1.0], "x"), (9, 1, [0.7], "x"), (None, 1, [0.7, 0.0], "x"), (10, 1, [], "x")]
    vectors = table(spark, good + bad)
    found = [tuple(r)[:4] for r in hard_negatives.mine(vectors, vectors).orderBy("anchor_id", "rank").collect()]
    assert found == [(1, 2, 1, 3), (1, 2, 2, 3), (2, 1, 1, 3), (2, 1, 2, 3)]
    assert hard_negatives.mine(vectors.limit(0), vectors.limit(0)).count() == 0
