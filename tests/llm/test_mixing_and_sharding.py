"""Quotas, mixes and shard maps."""

from pyspark.sql import functions as F

from feedlens.llm import mixing, sharding
from tests.llm.rows import none, odd


def highest_quotients(seats, votes):
    held = [0] * len(votes)
    for _ in range(seats):
        best = max(range(len(votes)), key=lambda i: (votes[i] / (2 * held[i] + 1), -i))
        held[best] += 1
    return held


def test_apportionment_gives_each_seat_to_the_highest_quotient():
    for seats, votes in [(7, [53, 24, 23]), (100, [5, 2, 1, 1, 1]), (3, [1, 1, 1, 1]), (50, [1000, 1, 1]), (0, [1])]:
        assert mixing.apportion(seats, votes) == highest_quotients(seats, votes)
    assert mixing.apportion(5, [0, 0]) == [0, 0]


def test_targets_stop_at_twice_the_size():
    assert mixing.targets([100, 100, 100], [5, 2, 1]) == [200.0, 500 / 3, 250 / 3]
    assert sum(mixing.targets([10, 1000, 50, 0], [5, 2, 1, 5])) == 1590


def test_mix_takes_what_was_planned(spark):
    rows = [(i, " ".join(["w"] * (1 + i * 37 % 400)), ["a", "b", None][i % 3]) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes = docs.select("doc_id", "source", mixing.words(F.col("text")).alias("size"))
    taken = mixing.plan_mix(sizes, shard_words=20_000).apply(sizes)
    for r in taken.groupBy("source").agg(F.sum("taken").alias("t"), F.first("target").alias("target")).collect():
        assert abs(r.t - r.target) < 0.01 * r.target
    assert taken.where("taken > 2 * size").count() == 0
    mix = mixing.mixed(docs, shard_words=20_000)
    assert mix.columns == docs.columns
    assert mix.agg(F.sum(mixing.words(F.col("text")))).first()[0] == taken.agg(F.sum("taken")).first()[0]


def test_small_source_beside_a_large_one_meets_its_target(spark):
    sizes = spark.range(2500).selectExpr("id AS doc_id", "IF(id < 500, 'small', 'zlarge') AS source", "IF(id < 500, 10L, 10000L) AS size")
    taken = mixing.plan_mix(sizes, shard_words=20_000).apply(sizes).where("source = 'small'")
    r = taken.agg(F.sum("taken").alias("t"), F.first("target").alias("target"), F.count("*").alias("n")).first()
    assert (r.n, r.target) == (500, 10_000)
    assert abs(r.t - r.target) <= mixing.BLOCK_WORDS


def test_excerpt_keeps_white_space(spark):
    text = spark.createDataFrame([("  a\n\tb  c d ",)], "text string")
    assert text.select(mixing.excerpt(F.col("text"), F.lit(3))).first()[0] == "  a\n\tb  c"


def test_odd_rows(spark):
    assert mixing.mixed(odd(spark)).columns == odd(spark).columns
    assert mixing.mixed(odd(spark)).count() > 0
    assert mixing.mixed(none(spark)).count() == 0


def test_rebalancing_moves_little_and_a_new_shard_takes_its_part():
    sizes = {s: 50 + s % 100 for s in range(400)}
    even = sharding.rebalance(sharding.first_map(4, 400), sizes, 4)
    grown = sharding.rebalance(even, sizes, 5)
    held = [sum(sizes[s] for s, shard in grown.items() if shard == k) for k in range(5)]
    assert max(held) - min(held) < 100
    moved = [s for s in even if even[s] != grown[s]]
    assert len(moved) < 0.3 * len(even)


def test_shards_are_numbered_without_gaps_and_maps_are_kept(spark, tmp_path):
    records = odd(spark).select("doc_id", F.lit(10).cast("long").alias("size"), "part", *[F.lit("x").alias(c) for c in ("slot", "shard", "number", "before")])
    rows = sharding.shard_records(records, 3, f"{tmp_path}/maps").collect()
    assert len(rows) == 11
    for shard in range(3):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    first = {r.virtual_slot: r.shard for r in sharding.load_map(spark, f"{tmp_path}/maps", 0).collect()}
    assert first == sharding.first_map(3)
    assert sharding.shard_records(records.limit(0), 3).count() == 0
