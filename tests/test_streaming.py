import os
import time

from starmart.plans import jobs
from starmart.plans.facts import build_fact_sales_actual
from starmart.plans.staging import latest_versions
from starmart.schemas import STAGING_SCHEMAS
from starmart.sources.received_sales import ReceivedSales
from starmart.streaming import dedupe, file_loads, sales_fact
from worked_example import feeds_rows, write_feeds


def _add_file(spark, folder, feed, rows, name):
    path = f"{folder}/{feed}-{name}.parquet"
    spark.createDataFrame(rows, STAGING_SCHEMAS[feed]).coalesce(1).write.parquet(path)


def test_incremental_load_appends_each_file_once(spark, tmp_path):
    lines = feeds_rows()["stage_sales_detail"]
    incoming, target = str(tmp_path / "in"), str(tmp_path / "out")
    source = file_loads.FeedSource("stage_sales_detail", f"{incoming}/stage_sales_detail*.parquet", incoming)
    _add_file(spark, incoming, "stage_sales_detail", lines[:6] + lines[:1], "a")
    file_loads.load_new_files(spark, source, f"{target}/t", f"{target}/ck")
    file_loads.load_new_files(spark, source, f"{target}/t", f"{target}/ck")
    assert spark.read.parquet(f"{target}/t").count() == 7
    _add_file(spark, incoming, "stage_sales_detail", lines[6:], "b")
    file_loads.load_new_files(spark, source, f"{target}/t", f"{target}/ck")
    file_loads.load_new_files(spark, source, f"{target}/t", f"{target}/ck")
    assert sorted(spark.read.parquet(f"{target}/t").collect(), key=repr) == sorted(
        spark.createDataFrame(lines + lines[:1], STAGING_SCHEMAS["stage_sales_detail"]).collect(), key=repr)


def test_fact_stream_holds_lines_until_their_header_arrives(spark, tmp_path):
    rows = feeds_rows()
    static = write_feeds(spark, str(tmp_path / "static"), rows)
    wh = jobs.warehouse(spark, static)
    incoming, out = str(tmp_path / "in"), str(tmp_path / "out")
    lines = file_loads.FeedSource("stage_sales_detail", f"{incoming}/stage_sales_detail*.parquet", incoming)
    heads = file_loads.FeedSource("stage_sales_header", f"{incoming}/stage_sales_header*.parquet", incoming)
    _add_file(spark, incoming, "stage_sales_detail", rows["stage_sales_detail"], "all")
    _add_file(spark, incoming, "stage_sales_header", rows["stage_sales_header"][:3], "early")
    sales_fact.append_sales_fact(spark, lines, heads, wh, f"{out}/fact", f"{out}/ck", headers_per_range=2)
    assert spark.read.parquet(f"{out}/fact").count() == 4
    early = set((tmp_path / "out/fact").rglob("*.parquet"))
    _add_file(spark, incoming, "stage_sales_header", rows["stage_sales_header"][3:], "late")
    for _ in range(2):
        sales_fact.append_sales_fact(spark, lines, heads, wh, f"{out}/fact", f"{out}/ck", headers_per_range=2)
    assert early < set((tmp_path / "out/fact").rglob("*.parquet"))
    streamed = spark.read.parquet(f"{out}/fact").drop("load")
    assert sorted(streamed.collect(), key=repr) == sorted(wh.fact_salesactual.collect(), key=repr)

    sales_fact.maintain_store_daily_totals(spark, f"{out}/fact", wh, f"{out}/totals", f"{out}/tck")
    totals = sales_fact.latest_snapshot(spark, f"{out}/totals")
    expected = sales_fact.store_daily_totals(wh.fact_salesactual, wh.dim_store)
    assert sorted(totals.collect(), key=repr) == sorted(expected.select(*totals.columns).collect(), key=repr)


def test_repeated_headers_meet_earlier_lines_once(spark, tmp_path):
    rows = feeds_rows()
    wh = jobs.warehouse(spark, write_feeds(spark, str(tmp_path / "static"), rows))
    received = ReceivedSales(spark, str(tmp_path / "received"), headers_per_range=2)
    lines, headers = rows["stage_sales_detail"], rows["stage_sales_header"]
    loads = [(lines[:5], headers[3:]), (lines[5:], headers[:1]), ([], headers[:3]), (lines[:2], [])]
    for load in (0, 1, 1, 2, 0, 3, 3):  # some are repeated after a restart
        arrived = [spark.createDataFrame(found, STAGING_SCHEMAS[feed])
                   for found, feed in zip(loads[load], ("stage_sales_detail", "stage_sales_header"))]
        sales_fact.append_arrivals(received, load, *arrived, wh, str(tmp_path / "fact"))
    everything = [spark.createDataFrame([row for load in loads for row in load[n]], STAGING_SCHEMAS[feed])
                  for n, feed in enumerate(("stage_sales_detail", "stage_sales_header"))]
    expected = build_fact_sales_actual(*everything, wh.dim_product, wh.dim_store, wh.dim_reseller, wh.dim_customer, wh.dim_channel,
                                       wh.calendar)
    got = spark.read.parquet(str(tmp_path / "fact")).drop("load")
    assert sorted(got.collect(), key=repr) == sorted(expected.collect(), key=repr)


def test_only_transactions_met_again_are_looked_up_again(spark, tmp_path, monkeypatch):
    rows = feeds_rows()
    wh = jobs.warehouse(spark, write_feeds(spark, str(tmp_path / "static"), rows))
    lines, headers = rows["stage_sales_detail"], rows["stage_sales_header"]
    used = []

    def build(found_lines, found_headers, *rest):
        used.append((found_lines.count(), found_headers.count()))
        return build_fact_sales_actual(found_lines, found_headers, *rest)

    monkeypatch.setattr(sales_fact.facts, "build_fact_sales_actual", build)
    received = ReceivedSales(spark, str(tmp_path / "received"))
    for load, arrived in enumerate([(lines, headers), (lines[:1], [])]):
        sales_fact.append_arrivals(received, load, *[spark.createDataFrame(found, STAGING_SCHEMAS[feed]) for found, feed in zip(
            arrived, ("stage_sales_detail", "stage_sales_header"))], wh, str(tmp_path / "fact"))
    assert used[-2:] == [(1, sum(header[0] == lines[0][1] for header in headers)), (0, 0)]


def test_stream_dedupe_collapses_repeats_across_batches(spark, tmp_path):
    base = feeds_rows()["stage_sales_detail"]
    corrected = (base[0][0], base[0][1], base[0][2], base[0][3], 70.0, "2012-12-01 00:00:00", "loader",
                 "2013-02-01 00:00:00", "fixer")
    incoming, out = str(tmp_path / "in"), str(tmp_path / "out")
    source = file_loads.FeedSource("stage_sales_detail", f"{incoming}/stage_sales_detail*.parquet", incoming)
    _add_file(spark, incoming, "stage_sales_detail", base, "a")
    dedupe.dedupe_line_stream(spark, source, f"{out}/tables", f"{out}/ck", ids_per_range=4)
    _add_file(spark, incoming, "stage_sales_detail", base[:3] + [corrected], "b")
    dedupe.dedupe_line_stream(spark, source, f"{out}/tables", f"{out}/ck", ids_per_range=4)
    got = dedupe.deduplicated_lines(spark, f"{out}/tables")
    everything = spark.createDataFrame(base + base[:3] + [corrected], STAGING_SCHEMAS["stage_sales_detail"])
    assert sorted(got.select(*sorted(got.columns)).collect(), key=repr) == sorted(
        latest_versions(everything).select(*sorted(got.columns)).collect(), key=repr)
    first = got.filter("sales_detail_id = 1").first()
    assert (first.sales_amount, first.versions) == (70.0, 2)

    # New ids leave the ranges of old ones untouched.
    before = set((tmp_path / "out/tables").rglob("*.parquet"))
    _add_file(spark, incoming, "stage_sales_detail", [(100, *base[0][1:])], "c")
    dedupe.dedupe_line_stream(spark, source, f"{out}/tables", f"{out}/ck", ids_per_range=4)
    after = set((tmp_path / "out/tables").rglob("*.parquet"))
    assert before < after and {p.parent.name for p in after - before} == {"id_range=25"}


def test_a_failing_file_adds_none_of_its_rows(spark, tmp_path):
    import pytest
    lines = feeds_rows()["stage_sales_detail"]
    incoming, target = tmp_path / "in", str(tmp_path / "out")
    source = file_loads.FeedSource("stage_sales_detail", f"{incoming}/stage_sales_detail*.parquet", str(incoming))
    _add_file(spark, str(incoming), "stage_sales_detail", lines[:5], "a")
    file_loads.load_new_files(spark, source, f"{target}/t", f"{target}/ck")
    # A made-up damaged file: its name matches the feed, its bytes are not Parquet.
    (incoming / "stage_sales_detail-broken.parquet").write_bytes(b"not a parquet file")
    _add_file(spark, str(incoming), "stage_sales_detail", lines[5:], "b")
    with pytest.raises(Exception):
        file_loads.load_new_files(spark, source, f"{target}/t", f"{target}/ck")
    assert spark.read.parquet(f"{target}/t").count() == 5


def test_daily_totals_survive_a_batch_without_known_stores(spark, tmp_path):
    wh = jobs.warehouse(spark, write_feeds(spark, str(tmp_path / "static")))
    fact, arriving, out = wh.fact_salesactual, str(tmp_path / "arriving"), str(tmp_path / "out")
    fact.filter("dimstoreid = -1").write.parquet(arriving)
    sales_fact.maintain_store_daily_totals(spark, arriving, wh, f"{out}/totals", f"{out}/ck")
    assert sales_fact.latest_snapshot(spark, f"{out}/totals").count() == 0
    fact.filter("dimstoreid <> -1").write.mode("append").parquet(arriving)
    sales_fact.maintain_store_daily_totals(spark, arriving, wh, f"{out}/totals", f"{out}/ck")
    totals = sales_fact.latest_snapshot(spark, f"{out}/totals")
    expected = sales_fact.store_daily_totals(fact, wh.dim_store)
    assert totals.count() > 0
    assert sorted(totals.collect(), key=repr) == sorted(expected.select(*totals.columns).collect(), key=repr)


def test_files_with_old_modification_times_are_loaded(spark, tmp_path):
    lines = feeds_rows()["stage_sales_detail"]
    incoming, out = str(tmp_path / "in"), str(tmp_path / "out")
    source = file_loads.parquet_feed_source(incoming, "stage_sales_detail")
    _add_file(spark, incoming, "stage_sales_detail", lines[:6], "a")
    file_loads.load_new_files(spark, source, f"{out}/t", f"{out}/ck")
    _add_file(spark, incoming, "stage_sales_detail", lines[6:], "b")
    a_month_ago = time.time() - 30 * 86400
    for file in (tmp_path / "in" / "stage_sales_detail-b.parquet").iterdir():
        os.utime(file, (a_month_ago, a_month_ago))
    for _ in range(2):
        file_loads.load_new_files(spark, source, f"{out}/t", f"{out}/ck")
    assert spark.read.parquet(f"{out}/t").count() == len(lines)


def test_source_leaves_out_feeds_with_a_longer_name(spark, tmp_path):
    rows = feeds_rows()
    folder = write_feeds(spark, str(tmp_path / "in"), rows)
    source = file_loads.parquet_feed_source(folder, "stage_channel")
    file_loads.load_new_files(spark, source, str(tmp_path / "t"), str(tmp_path / "ck"))
    assert spark.read.parquet(str(tmp_path / "t")).count() == len(rows["stage_channel"])
