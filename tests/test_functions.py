from pyspark.sql import functions as F

from starmart.functions.measures import exact_mean, exact_sum, percent, ratio
from starmart.functions.names import normalize_channel_name, store_label


def test_channel_names_ignore_case_and_hyphens_but_not_spaces(spark):
    df = spark.createDataFrame([("In-Store",), ("IN-STORE",), ("instore",), ("In Store",), (None,)], "n string")
    got = [r.k for r in df.select(normalize_channel_name(F.col("n")).alias("k")).collect()]
    assert got == ["instore", "instore", "instore", "in store", None]


def test_store_labels(spark):
    names = ["Store Number 10", "Store Number 12", "12", "Ray Supply", None]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    plain = [r.k for r in df.select(store_label(F.col("n")).alias("k")).collect()]
    assert plain == ["10", "Store Number 12", "12", "Ray Supply", None]
    any_number = [r.k for r in df.select(store_label(F.col("n"), corrected=True).alias("k")).collect()]
    assert any_number == ["10", "12", "12", "Ray Supply", None]


def test_exact_measures_do_not_depend_on_order(spark):
    values = [0.1, 0.2, 0.3, 1e-7, 123456.789, -0.3, None]
    forward = spark.createDataFrame([(v,) for v in values], "x double").repartition(1)
    backward = spark.createDataFrame([(v,) for v in reversed(values)], "x double").repartition(3)
    a = forward.agg(exact_sum("x").alias("s"), exact_mean("x").alias("m")).first()
    b = backward.agg(exact_sum("x").alias("s"), exact_mean("x").alias("m")).first()
    assert (a.s, a.m) == (b.s, b.m)
    assert a.s == 123457.089
    empty = spark.createDataFrame([(None,)], "x double").agg(exact_sum("x").alias("s"), exact_mean("x").alias("m"))
    assert tuple(empty.first()) == (None, None)


def test_ratios_are_null_for_zero_or_null_divisors(spark):
    df = spark.createDataFrame([(1, 0), (1, None), (1, 4)], "a long, b long")
    got = [tuple(r) for r in df.select(ratio(F.col("a"), F.col("b")), percent(F.col("a"), F.col("b"))).collect()]
    assert got == [(None, None), (None, None), (0.25, 25.0)]
