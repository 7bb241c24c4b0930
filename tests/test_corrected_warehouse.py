import pytest

from starmart.plans.dimensions import DuplicateMemberError
from starmart.plans.warehouse import build_warehouse
from starmart.sources.feeds import StagingFeeds
from worked_example import feeds_rows, write_feeds


def test_corrected_build(spark, tmp_path):
    rows = feeds_rows()
    store = list(rows["stage_store"][2])
    store[0], store[2], store[4] = 4, 12, "12 Cedar St"
    rows["stage_store"] = rows["stage_store"] + [tuple(store)]
    rows["stage_target_data_channel"] = rows["stage_target_data_channel"] + [
        (2013, "Boutique", "Store Number 12", 500)]
    rows["stage_customer"] = rows["stage_customer"][:1]
    folder = write_feeds(spark, str(tmp_path / "feeds"), rows)
    feeds = StagingFeeds(spark, folder)
    compat = build_warehouse(spark, feeds, str(tmp_path / "compat"))
    fixed = build_warehouse(spark, feeds, str(tmp_path / "fixed"), corrected=True)
    assert compat.dim_date.count() == 730 and fixed.dim_date.count() == 731
    assert fixed.dim_date.filter("date_pkey = -1").first().day_name == "Unknown"
    store12 = fixed.dim_store.filter("storenumber = 12").first().dimstoreid
    assert fixed.fact_srcsalestarget.filter(f"dimstoreid = {store12}").count() == 1
    assert compat.fact_srcsalestarget.filter(f"dimstoreid = {store12}").count() == 0
    assert fixed.dim_date.filter("date = DATE'2013-11-28'").first().us_holiday_ind == "Holiday"


def test_corrected_build_refuses_customer_ids_with_two_records(spark, tmp_path):
    rows = feeds_rows()
    moved = list(rows["stage_customer"][0])
    moved[6] = "4 Birch St"
    moved[7], moved[8], moved[9], moved[10] = "Ogdenville", "Ohio", "United States", 44444
    rows["stage_customer"] = [rows["stage_customer"][0], tuple(moved)]
    feeds = StagingFeeds(spark, write_feeds(spark, str(tmp_path / "feeds"), rows))
    assert build_warehouse(spark, feeds, str(tmp_path / "compat")).dim_customer.count() == 3
    with pytest.raises(DuplicateMemberError):
        build_warehouse(spark, feeds, str(tmp_path / "fixed"), corrected=True)
