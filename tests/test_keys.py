from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart.operators.keys import add_unknown_member, assign_surrogate_keys, lookup_key


def _rows(spark, n=500):
    # Made-up keys with repeats in the first column and nulls, to exercise the ordering.
    data = [(None if i % 97 == 0 else f"k{i % 53:03d}", i * 7 % 11, f"v{i}") for i in range(n)]
    return spark.createDataFrame(data, "a string, b long, c string")


def test_keys_equal_row_number_in_natural_order(spark):
    df = _rows(spark)
    expected = df.select(
        F.row_number().over(Window.orderBy(F.col("a").asc_nulls_first(), "b", "c")).alias("key"), "a", "b", "c")
    got = assign_surrogate_keys(df, "key", ["a", "b", "c"])
    assert sorted(got.collect()) == sorted(expected.collect())


def test_keys_do_not_depend_on_partitioning(spark):
    df = _rows(spark)
    one = assign_surrogate_keys(df.repartition(1), "key", ["a", "b", "c"], partitions=1)
    many = assign_surrogate_keys(df.repartition(13), "key", ["a", "b", "c"], partitions=7)
    assert sorted(one.collect()) == sorted(many.collect())
    keys = [r.key for r in many.collect()]
    assert sorted(keys) == list(range(1, len(keys) + 1))


def test_unknown_member_and_lookup(spark):
    dim = spark.createDataFrame([(1, "x", 2.5), (2, "y", None)], "key long, name string, measure double")
    full = add_unknown_member(dim)
    unknown = full.filter("key = -1").collect()
    assert [tuple(r) for r in unknown] == [(-1, "Unknown", -1.0)]
    facts = spark.createDataFrame([("x",), ("z",), (None,)], "name string")
    for split in (False, True):
        got = lookup_key(facts, dim, "name", "name", "key", "dimkey", split_nulls=split,
                         carry={"measure": "m"})
        assert sorted((r.name or "", r.dimkey, r.m) for r in got.collect()) == [
            ("", -1, None), ("x", 1, 2.5), ("z", -1, None)]


def test_lookup_fans_out_over_several_members(spark):
    dim = spark.createDataFrame([(1, "x"), (2, "x")], "key long, name string")
    facts = spark.createDataFrame([("x",)], "name string")
    assert sorted(r.k for r in lookup_key(facts, dim, "name", "name", "key", "k").collect()) == [1, 2]


def test_hot_values_join_apart_with_the_same_result(spark, monkeypatch):
    from starmart.operators import keys
    monkeypatch.setattr(keys, "HOT_KEY_ROWS", 10)
    # Made-up lookups: value "h" carries most rows, a few are null or unmatched.
    facts = spark.createDataFrame([("h",)] * 40 + [("a",), ("z",), (None,)], "name string")
    dim = spark.createDataFrame([(1, "h"), (2, "h"), (3, "a")], "key long, name string")
    assert keys.hot_values(facts, "name") == ["h"]
    for split_nulls in (False, True):
        got = sorted((r.name or "", r.k) for r in keys.lookup_key(
            facts, dim, "name", "name", "key", "k", split_nulls=split_nulls).collect())
        plain = sorted((r.name or "", r.k) for r in keys.lookup_key(
            facts, dim, "name", "name", "key", "k", split_hot=False, split_nulls=split_nulls).collect())
        assert got == plain
        assert got.count(("h", 1)) == 40 and got.count(("h", 2)) == 40 and ("", -1) in got


def test_hot_addresses_join_apart_with_the_same_result(spark, monkeypatch):
    from starmart.operators import keys
    from starmart.plans import dimensions as dims
    monkeypatch.setattr(keys, "HOT_KEY_ROWS", 3)
    # Made-up addresses: five rows share one, one has a null part, one is unknown.
    locations = spark.createDataFrame(
        [(1, "1 Elm", "X", 10, "S", "C"), (2, "2 Oak", "Y", 20, "S", "C"),
         (-1, "Unknown", "Unknown", -1, "Unknown", "Unknown")],
        "dimlocationid long, address string, city string, postalcode long, state_province string, country string")
    feed = spark.createDataFrame(
        [(i, "1 Elm", "X", "S", "C", 10) for i in range(5)]
        + [(9, "2 Oak", "Y", "S", "C", 20), (10, "3 Ash", "Z", "S", "C", 30), (11, None, "X", "S", "C", 10)],
        "id long, address string, city string, stateprovince string, country string, postal_code long")
    shuffled = sorted((r.id, r.dimlocationid) for r in dims._with_location(feed, locations, False).collect())
    broadcast = sorted((r.id, r.dimlocationid) for r in dims._with_location(feed, locations, True).collect())
    assert shuffled == broadcast == [(0, 1), (1, 1), (2, 1), (3, 1), (4, 1), (9, 2)]
