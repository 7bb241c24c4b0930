"""Repaired references and recommended products, on small made-up rows and on whole feeds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from duckdb_check import compare, duckdb_with_feeds
from starmart.operators.keys import UNKNOWN_KEY
from starmart.plans import jobs, recommend, repairs


@pytest.fixture(scope="module")
def loaded(spark, data_root, tmp_path_factory):
    folder = f"{data_root}/sf0.001"
    wh, feeds = jobs.warehouse(spark, folder), jobs.feeds(spark, folder)
    found = repairs.unknown_references(wh, feeds).persist()
    return wh, feeds, found, repairs.load_repaired_facts(wh, feeds, found, str(tmp_path_factory.mktemp("facts")))


def test_repaired_sales_leave_the_unknown_member(loaded):
    wh, feeds, found, after = loaded

    def unknown(warehouse, key):
        return warehouse.fact_salesactual.filter(F.col(key) == UNKNOWN_KEY).count()

    # Lines of headers whose id was repaired, by plain joins.
    ids = found.filter("column_name = 'customer_id' AND member IS NOT NULL").select(F.col("value").alias("customer_id"))
    lines = feeds["stage_sales_header"].join(ids, "customer_id").join(feeds["stage_sales_detail"], "sales_header").count()
    assert lines > 0 and unknown(wh, "dimcustomerid") - unknown(after, "dimcustomerid") == lines
    assert unknown(after, "dimresellerid") <= unknown(wh, "dimresellerid") and unknown(after, "dimstoreid") == unknown(wh, "dimstoreid")


def test_repaired_targets_find_stores_resellers_and_channels(loaded):
    wh, _, found, after = loaded
    members = {r["value"]: r.member for r in found.filter("column_name = 'target_name'").collect()}
    assert members["Customer Sales"] is None
    assert all(member == name for name, member in members.items() if name.startswith("Store Number ") and member)
    stores = any(member and member.startswith("Store Number ") for member in members.values())
    for key, some in (("dimstoreid", stores), ("dimresellerid", True), ("dimchannelid", True)):
        before, now = (w.fact_srcsalestarget.filter(F.col(key) == UNKNOWN_KEY).count() for w in (wh, after))
        assert now < before if some else now == before, key


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_repairs_match_sql(spark, data_root, size):
    folder = f"{data_root}/{size}"
    ok, why = compare(spark, folder, "repair_unknown_references", duckdb_with_feeds(folder))
    assert ok, why


def test_recommendations_equal_a_direct_solution(spark):
    rng = np.random.default_rng(1)
    ids = np.arange(10, 22)
    held = {f"c{i}": sorted({int(p) for p in rng.choice(ids, rng.integers(1, 12))}) for i in range(300)}
    held |= {"all": ids.tolist(), "all but two": ids[2:].tolist()}
    rows = spark.createDataFrame(list(held.items()), "customer_id string, products array<long>").repartition(5)
    products = spark.createDataFrame([(int(i),) for i in ids] * 2, "product_id long")
    got = {}
    for r in recommend.recommend(rows, products).orderBy("customer_id", "rank").collect():
        got.setdefault(r.customer_id, []).append((r.product_id, r.score))
    table = np.array([[float(p in bought) for p in ids] for bought in held.values()])
    scores = np.zeros_like(table)
    for p in range(len(ids)):  # a ridge regression of each product on all others
        others = np.delete(table, p, axis=1)
        weights = np.linalg.solve(others.T @ others + recommend.RIDGE * np.eye(len(ids) - 1), others.T @ table[:, p])
        scores[:, p] = others @ weights + table[:, p].mean()
    for (customer, bought), row in zip(held.items(), scores):
        want = sorted(((-round(s, 9), int(p)) for s, p in zip(row, ids) if p not in bought))[:5]
        assert [s for _, s in got.get(customer, [])] == pytest.approx([-s for s, _ in want], abs=1e-8)
        assert not {p for p, _ in got.get(customer, [])} & set(bought)
    assert "all" not in got and len(got["all but two"]) == 2
    assert recommend.recommend(rows.limit(0), products).count() == 0


def test_recommendations_hit_as_often_as_the_most_bought(spark, data_root):
    folder = f"{data_root}/sf0.01"
    found = jobs.recommend_products(spark, folder).persist()
    earlier = recommend.baskets(jobs.feeds(spark, folder), "2014-10-01").persist()
    later = recommend.baskets(jobs.feeds(spark, folder), "2015-01-01").join(earlier.withColumnRenamed("products", "had"), "customer_id").select(
        "customer_id", F.explode(F.array_except("products", "had")).alias("product_id")).persist()
    counts = earlier.select(F.explode("products").alias("p")).groupBy("p").count().collect()
    order = F.array(*[F.lit(r.p) for r in sorted(counts, key=lambda r: (-r["count"], r.p))])
    plain = earlier.select("customer_id", F.explode(F.slice(F.array_except(order, "products"), 1, 5)).alias("product_id"))
    hits, most_bought = (x.join(later, ["customer_id", "product_id"]).count() for x in (found, plain))
    assert found.count() == 5 * earlier.count() and hits >= 0.8 * most_bought > 0
