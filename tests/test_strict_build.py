import pytest

from starmart.operators.quality import enforce_contract
from starmart.plans.warehouse import build_warehouse
from starmart.sources.feeds import StagingFeeds
from worked_example import feeds_rows, write_feeds


def test_enforce_contract_fails_the_write_on_a_violation(spark, tmp_path):
    ok = spark.createDataFrame([(1, "a")], "k long, t string")
    enforce_contract(ok, "t", ["k", "t"]).write.parquet(str(tmp_path / "ok"))
    # Made-up rows: one null key, one text value over the limit.
    for i, bad in enumerate(([(None, "a")], [(1, "x" * 256)])):
        df = spark.createDataFrame(bad, "k long, t string")
        with pytest.raises(Exception, match="is null|longer than 255"):
            enforce_contract(df, "t", ["k"]).write.parquet(str(tmp_path / f"bad{i}"))


def test_strict_build(spark, tmp_path):
    clean = StagingFeeds(spark, write_feeds(spark, str(tmp_path / "clean")))
    assert build_warehouse(spark, clean, str(tmp_path / "wh"), strict=True).fact_salesactual.count() == 10
    rows = feeds_rows()
    product = list(rows["stage_product"][1])
    product[8] = None  # a made-up belt without a cost, which the product dimension declares NOT NULL
    rows["stage_product"] = [rows["stage_product"][0], tuple(product)]
    costless = StagingFeeds(spark, write_feeds(spark, str(tmp_path / "costless"), rows))
    assert build_warehouse(spark, costless, str(tmp_path / "lenient")).fact_salesactual.count() == 10
    with pytest.raises(Exception, match="dim_product.productcost is null"):
        build_warehouse(spark, costless, str(tmp_path / "strict"), strict=True)
