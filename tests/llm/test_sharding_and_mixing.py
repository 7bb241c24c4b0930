import random

import pytest
from pyspark.sql import functions as F

from starmart.llm import mixing, sharding


def test_shards_are_even_and_places_gapless(spark, odd_docs, no_docs):
    rnd = random.Random(1)
    docs = spark.createDataFrame([(i, "x" * int(rnd.paretovariate(1) * 50)) for i in range(3000)], "doc_id long, text string")
    docs = docs.withColumn("text", F.substring("text", 1, 5000))
    got = sharding.manifest(docs, 8).collect()
    sizes = [sum(r["size"] for r in got if r.shard == s) for s in range(8)]
    assert max(sizes) - min(sizes) <= 0.001 * sum(sizes)
    for s in range(8):
        places = sorted(r.slot for r in got if r.shard == s)
        assert places == list(range(len(places)))
    odd = sharding.manifest(odd_docs, 8)
    assert odd.count() == odd_docs.count() and odd.select("shard", "slot").distinct().count() == odd_docs.count()
    assert sharding.manifest(no_docs, 8).count() == 0


def test_new_version_moves_only_edited_slots(spark, scratch):
    rnd = random.Random(2)
    sizes = {s: rnd.randrange(1, 1000) for s in range(4096)}
    first = sharding.SlotMap.even(8).rebalanced(sizes)
    grown = first.rebalanced(sizes, 9)
    moved = sum(sizes[s] for s in sizes if first.shard_of[s] != grown.shard_of[s])
    assert grown.version == 3 and moved < 0.2 * sum(sizes.values())
    load = [sum(sizes[s] for s in sizes if grown.shard_of[s] == k) for k in range(9)]
    assert max(load) - min(load) < 0.001 * sum(load)
    assert set(grown.rebalanced(sizes, 7).shard_of) == set(range(7))
    first.save(spark, f"{scratch}/maps")
    grown.save(spark, f"{scratch}/maps")
    assert sharding.SlotMap.load(spark, f"{scratch}/maps") == grown
    assert sharding.SlotMap.load(spark, f"{scratch}/maps", 2) == first


def test_a_later_run_edits_the_stored_map(spark, scratch):
    rnd = random.Random(4)
    docs = spark.createDataFrame([(i, "x" * rnd.randrange(1, 500)) for i in range(5000)], "doc_id long, text string")
    maps = f"{scratch}/maps"

    def run(rows, shards=8):
        return {r.doc_id: (r.shard, r.map_version, r["size"]) for r in sharding.manifest(rows, shards, maps=maps).collect()}

    first = run(docs)
    assert run(docs) == first  # nothing to move, so no new version
    more = docs.union(spark.createDataFrame([(i, "y" * 400) for i in range(5000, 5200)], docs.schema))
    second = run(more)
    load = [sum(size for shard, _, size in second.values() if shard == s) for s in range(8)]
    assert max(load) - min(load) < 0.002 * sum(load) and {v for _, v, _ in second.values()} == {3}
    assert 0 < sum(second[d][0] != first[d][0] for d in first) < 0.1 * len(first)
    old, new = sharding.SlotMap.load(spark, maps, 2), sharding.SlotMap.load(spark, maps)
    moved = {s for s in range(sharding.SLOTS) if old.shard_of[s] != new.shard_of[s]}
    slots = {r.doc_id: r.slot for r in docs.select("doc_id", sharding.slot_of([docs.doc_id]).alias("slot")).collect()}
    assert all((second[d][0] != first[d][0]) == (slots[d] in moved) for d in first)


def test_raking_meets_feasible_targets():
    rnd = random.Random(3)
    cells = {(s, l, t): rnd.uniform(1, 100) for s in "abcd" for l in "xy" for t in "pqr"}
    targets = [dict(a=.1, b=.2, c=.3, d=.4), dict(x=.5, y=.5), dict(p=.2, q=.2, r=.6)]
    mix = mixing.rake(cells, targets)
    weight = {c: w * mix.factors[0][c[0]] * mix.factors[1][c[1]] * mix.factors[2][c[2]] for c, w in cells.items()}
    for d, target in enumerate(targets):
        for k, share in target.items():
            assert abs(sum(w for c, w in weight.items() if c[d] == k) / sum(weight.values()) - share) < 1e-5


def test_sample_follows_the_probabilities(spark, odd_docs, no_docs):
    rows = [(i, f"text {i} " * 20, "en" if i % 3 else "fr", "big" if i % 10 else "small") for i in range(20000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    report = mixing.report(docs)
    expected, got = report.agg(F.sum("probability"), F.sum(F.col("sampled").cast("int"))).first()
    assert abs(expected - got) < 400
    small, big = (r.p for r in report.groupBy("source").agg(F.avg("probability").alias("p")).orderBy(F.desc("source")).collect())
    assert small > big
    taken = mixing.sample(docs)  # the same draw each time
    assert taken.distinct().count() == got and taken.count() == report.agg(F.sum("copies")).first()[0]
    assert mixing.report(odd_docs).count() == odd_docs.count() and mixing.sample(odd_docs).columns == odd_docs.columns
    assert mixing.sample(no_docs).count() == 0


def test_sample_has_the_target_shares(spark):
    rows = [(i, f"text {i:05} " * 20, "en", "scarce" if i % 20 == 0 else "big") for i in range(20000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")

    def share(sampled):
        tokens = {r.source: r.t for r in sampled.groupBy("source").agg(F.sum(mixing.token_estimate(F.col("text"))).alias("t")).collect()}
        return tokens["scarce"] / sum(tokens.values())

    assert abs(share(mixing.sample(docs, targets=[{"scarce": 0.3, "big": 0.7}, None, None])) - 0.3) < 0.01
    assert abs(share(mixing.sample(docs)) - mixing.tempered({"scarce": 0.05, "big": 0.95})["scarce"]) < 0.005


def test_each_of_many_sources_has_its_own_target(spark):
    rows = [(i, "x" * 400, "en" if i % 7 else None, f"source {i % 300}" if i % 2 else "big", i) for i in range(30_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, _copy long")
    report = {r.source: r.weight for r in mixing.report(docs).groupBy("source").agg(F.sum("weight").alias("weight")).collect()}
    sizes = {r["source"]: r["count"] for r in docs.groupBy("source").count().collect()}
    shares = mixing.tempered(sizes)
    assert len(sizes) == 151 and all(abs(report[s] / 30_000 - share) < 1e-5 * share + 1e-9 for s, share in shares.items())
    targets = {f"source {i}": 1 / 300 for i in range(1, 300, 2)} | {mixing.OTHER: 0.5}
    taken = mixing.sample(docs, targets=[targets, None, None])
    got = {r["source"]: r["count"] for r in taken.groupBy("source").count().collect()}
    assert taken.columns == docs.columns and abs(got["big"] / sum(got.values()) - 0.5) < 0.01


def test_targets_that_cannot_be_met_are_reported():
    cells = {("a", "x"): 1.0, ("b", "y"): 1.0}  # every a is an x, so they can't have different shares
    with pytest.warns(UserWarning, match="misses a target"):
        mix = mixing.rake(cells, [{"a": 0.9, "b": 0.1}, {"x": 0.1, "y": 0.9}])
    assert mix.missed > 0.1
