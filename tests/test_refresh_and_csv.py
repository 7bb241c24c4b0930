"""Refreshing a warehouse with late rows, and loading CSV feeds into staging tables."""

import csv

import pytest

from starmart.plans import jobs
from starmart.plans.refresh import GrowingWarehouse
from starmart.plans.warehouse import PRIMARY_KEYS, TABLES, build_warehouse
from starmart.schemas import FEEDS, STAGING_SCHEMAS
from starmart.sources.feeds import files_with_broken_lines, read_csv_feed
from starmart.sources.staging_load import FeedLoadError
from worked_example import AUDIT, feeds_rows


def frames(spark, rows):
    return {feed: spark.createDataFrame(rows.get(feed, []), schema) for feed, schema in STAGING_SCHEMAS.items()}


def contents(warehouse):
    return {t: sorted(map(tuple, warehouse.tables[t].collect()), key=repr) for t in TABLES}


def files(folder):
    return {f: f.stat().st_mtime_ns for f in folder.rglob("*.parquet")}


def test_loads_keep_keys_correct_facts_and_leave_other_files_alone(spark, tmp_path):
    rows = feeds_rows()
    # A store that sorts before all others arrives late, and so do its address, all customers, a product's type and two headers.
    store = (0, 1, 3, "Manager 3", "0 Ash St", "Ashton", "Ohio", "United States", 10000, "555-0103", *AUDIT)
    header = (99, "1/7/13", 1, 0, None, None, *AUDIT)
    late = {"stage_store": [store], "stage_customer": rows["stage_customer"], "stage_sales_header": [rows["stage_sales_header"][0], header],
            "stage_product_type": rows["stage_product_type"][:1]}
    early = {feed: [r for r in found if r not in late.get(feed, [])] for feed, found in rows.items()}
    everything = {feed: [*early[feed], *late.get(feed, [])] for feed in early}

    growing = GrowingWarehouse(spark, str(tmp_path / "wh"), headers_per_range=2)
    before = contents(growing.load(1, frames(spark, early)))
    second = growing.load(2, frames(spark, late))
    after, written = contents(second), files(tmp_path / "wh" / "fact_salesactual")
    full = build_warehouse(spark, frames(spark, everything), str(tmp_path / "full"))
    assert all(set(before[t]) <= set(after[t]) for t in TABLES if t.startswith("dim_"))
    assert by_name(second) == by_name(full)
    assert {r.sourcestoreid: r.dimstoreid for r in second.dim_store.collect()}[0] == max(r[0] for r in before["dim_store"]) + 1
    assert contents(growing.load(2, frames(spark, late))) == after

    written = files(tmp_path / "wh" / "fact_salesactual")
    line = (1000, 99, *rows["stage_sales_detail"][0][2:])
    third = growing.load(3, frames(spark, {"stage_sales_detail": [line]}))
    changed = set(files(tmp_path / "wh" / "fact_salesactual").items()) - set(written.items())
    assert {f.parent.name for f, _ in changed} == {"header_range=49"}
    everything["stage_sales_detail"].append(line)
    assert by_name(third) == by_name(build_warehouse(spark, frames(spark, everything), str(tmp_path / "full3")))


def by_name(warehouse):
    """All rows of all tables, with each surrogate key replaced by what the member is known by."""
    members, found = {}, {}
    for table, key in PRIMARY_KEYS.items():
        if table != "dim_date":
            for row in warehouse.tables[table].collect():
                members[key, row[key]] = tuple(v for c, v in row.asDict().items() if c != key and not c.startswith("dim"))
    for table in TABLES:
        found[table] = sorted((tuple(members.get((c, v), v) for c, v in row.asDict().items()) for row in warehouse.tables[table].collect()),
                              key=repr)
    return found


def write_csv(folder, rows):
    folder.mkdir()
    for feed, schema in STAGING_SCHEMAS.items():
        with open(folder / f"{feed}.csv", "w", newline="") as f:
            out = csv.writer(f, quoting=csv.QUOTE_STRINGS, lineterminator="\n")
            out.writerow(schema.fieldNames())
            out.writerows(rows.get(feed, []))
    return str(folder)


def test_csv_texts_return_unchanged_and_bad_records_abort(spark, tmp_path):
    rows = feeds_rows()
    texts = ["a, b", 'say "x"', "back\\slash\\", "two\nlines", "  outer ", "", '"', "\\N", "é", None, '\\"', "a\r\nb"]
    rows["stage_channel"] = [(k, 1, text, *AUDIT) for k, text in enumerate(texts)]
    profile = jobs.load_csv_feeds(spark, write_csv(tmp_path / "good", rows), "csv_test").collect()
    assert {r.channel_id: r.channel for r in spark.table("csv_test.stage_channel").collect()} == dict(enumerate(texts))
    assert len(profile) == sum(len(STAGING_SCHEMAS[f]) for f in FEEDS)
    assert [tuple(r)[2:] for r in profile if (r.feed, r.column_name) == ("stage_channel", "channel")] == [
        (12, 1, 1, sum(len(t or "") for t in texts))]

    rows["stage_store"] = rows["stage_store"][:1]
    wrong = {"missing": (1, 1, "x", *AUDIT[:3]), "extra": (1, 1, "x", *AUDIT, 5), "type": (1, "one", "x", *AUDIT)}
    for name, record in wrong.items():
        rows["stage_channel"] = [record]
        with pytest.raises(FeedLoadError, match="(?i)malformed") as failure:
            jobs.load_csv_feeds(spark, write_csv(tmp_path / name, rows), "csv_test")
        assert set(failure.value.causes) == {"stage_channel"}
        assert spark.table("csv_test.stage_channel").count() == len(texts)
        assert spark.table("csv_test.stage_store").count() == 1


def test_only_files_with_quoted_line_breaks_are_read_whole(spark, tmp_path):
    folder = tmp_path / "stage product type"
    folder.mkdir()
    head = ",".join(STAGING_SCHEMAS["stage_product_type"].fieldNames())
    contents_ = {"plain": ['1,1,"a ""b"" c",d,e,f,g', "2,1,x,d,e,f,g"], "broken": ['3,1,"one\ntwo",d,e,f,g', '4,1,"""",d,e,f,g']}
    for name, lines in contents_.items():
        (folder / f"{name}.csv").write_text("\n".join([head, *lines]) + "\n")
    whole, broken = files_with_broken_lines(spark, str(folder))
    assert [f.rsplit("/", 1)[1] for f in whole] == ["plain.csv"] and [f.rsplit("/", 1)[1] for f in broken] == ["broken.csv"]
    read = read_csv_feed(spark, str(folder), "stage_product_type", multi_line=True)
    assert {r[0]: r.product_type for r in read.collect()} == {1: 'a "b" c', 2: "x", 3: "one\ntwo", 4: '"'}
