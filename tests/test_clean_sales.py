"""Clean lines, scores, the extract and the forecast on a worked example with a repeated and a corrected line."""

import datetime as dt
import random

import pytest

from starmart.plans import jobs
from starmart.plans.clean_sales import score
from worked_example import AUDIT, feeds_rows, write_feeds


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rows = feeds_rows()
    corrected = ("2012-12-01 00:00:00", "loader", "2013-02-01 00:00:00", "clerk")
    rows["stage_sales_detail"] += [
        rows["stage_sales_detail"][0], (2, 1, 200, 2, 70.4, *corrected), (12, 12, 100, 1, 210.0, *AUDIT), (13, 13, 100, 1, 999.0, *AUDIT)]
    rows["stage_sales_header"] += [(12, "10/5/13", 1, 1, None, None, *AUDIT), (13, "10/5/14", 1, 1, None, None, *AUDIT)]
    return write_feeds(spark, str(tmp_path_factory.mktemp("clean") / "feeds"), rows)


def test_restated_sales_count_every_line_once(spark, folder):
    found = {(r.channel_name, r.year): tuple(r)[2:] for r in jobs.restate_sales(spark, folder).collect()}
    assert found == {
        ("Boutique", 2013): (741, 570, 171), ("Boutique", 2014): (1379, 1379, 0), ("On-line", 2013): (20, 20, 0),
        ("Outlet", 2013): (150, 150, 0), ("Unknown", None): (20, 20, 0)}


def test_customer_activity(spark, folder):
    assert [tuple(r) for r in jobs.customer_rfm_scores(spark, folder).collect()] == [("C1", 723, 2, 170, 1, 1, 1)]


def test_scores_follow_the_share_of_worse_customers(spark):
    draw = random.Random(7)
    values = [draw.choice([1, 2, draw.randrange(-200_000, 200_000), draw.randrange(10 ** 12)]) for _ in range(503)]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    found = df.select("v", score(df, df["v"]).alias("score")).collect()
    assert all(r.score == 1 + 5 * sum(w < r.v for w in values) // len(values) for r in found)
    assert df.limit(0).select(score(df.limit(0), df["v"])).collect() == []


def test_products_bought_together(spark, folder):
    (pair,) = jobs.products_bought_together(spark, folder).collect()
    assert tuple(pair) == pytest.approx((100, 200, 1, 1 / 10, 1 / 3, 0.4))


def test_extract_names_members_and_places(spark, folder):
    rows = jobs.export_sales_extract(spark, folder).collect()
    assert len(rows) == 14
    by_line = {r.sales_detail_id: r for r in rows}
    assert tuple(by_line[8])[:13] == (
        dt.date(2013, 1, 7), "Shirt", "Apparel", "Unknown", "Ray Supply", "Unknown", "Outlet", "Retail", "Ogdenville", "Ohio",
        "United States", 7, 8)
    assert (by_line[7].customer_id, by_line[7].city, by_line[7].store_name) == ("C1", "Springfield", "Unknown")
    assert (by_line[10].sale_date, by_line[10].channel_name, by_line[10].store_name) == (None, "Unknown", "Store Number 10")


def test_forecast_uses_earlier_sales_only(spark, folder):
    found = {(r.store_name, r.month.month): r for r in jobs.forecast_store_sales(spark, folder).collect()}
    assert len(found) == 9
    october = found["Store Number 10", 10]
    # Usual month: half of 651 / 21, as the median month is empty. Season: 1 of 10 lines in 21 months.
    assert (october.actual_amount, october.forecast_amount) == (999, pytest.approx(15.5 * 2.1))
    assert found["Store Number 10", 11].forecast_amount == 0
