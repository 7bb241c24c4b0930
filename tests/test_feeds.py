import pytest
from pyspark.sql import functions as F

from starmart.schemas import FEEDS, STAGING_SCHEMAS
from starmart.sources.feeds import FeedSchemaError, StagingFeeds, check_feed_schema, read_csv_feed
from starmart.sources.staging_load import load_staging_feeds
from worked_example import feeds_rows, write_feeds

CHANNEL_HEADER = "channel_id,channel_category_id,channel,created_date,CRATED_BY,modified_date,modified_by\n"


def _write(folder, name, text):
    path = folder / name
    path.write_text(text)
    return path


def test_csv_feed_quotes_and_several_files(spark, tmp_path):
    _write(tmp_path, "a.csv", CHANNEL_HEADER + '1,1,"In-Store, Main",2013-01-01,me,,\n2,1,"Say ""hi""",2013-01-01,me,,\n')
    _write(tmp_path, "b.csv", CHANNEL_HEADER + "3,2,Online,2013-01-01,me,,\n")
    rows = sorted(read_csv_feed(spark, str(tmp_path), "stage_channel").collect())
    assert [(r.channel_id, r.channel) for r in rows] == [(1, "In-Store, Main"), (2, 'Say "hi"'), (3, "Online")]


@pytest.mark.parametrize("bad_line", ["x,1,Online,2013-01-01,me,,\n", "4,1\n"])
def test_csv_feed_fails_on_a_bad_record(spark, tmp_path, bad_line):
    _write(tmp_path, "a.csv", CHANNEL_HEADER + "1,1,Online,2013-01-01,me,,\n" + bad_line)
    with pytest.raises(Exception):
        read_csv_feed(spark, str(tmp_path), "stage_channel").collect()


def test_postal_code_loses_leading_zero(spark, tmp_path):
    line = "S1,1,Ann,Lee,F,a@example.com,1 Elm St,Boston,MA,US,02134,555,2013-01-01,me,,\n"
    _write(tmp_path, "a.csv", "header\n" + line)
    assert read_csv_feed(spark, str(tmp_path), "stage_customer").first().postal_code == 2134


def test_schema_check_rejects_other_columns(spark):
    df = spark.createDataFrame([(1, "x")], "channel_category_id long, name string")
    with pytest.raises(FeedSchemaError):
        check_feed_schema(df, "stage_channel_category")
    good = spark.createDataFrame([], STAGING_SCHEMAS["stage_channel_category"])
    check_feed_schema(good, "stage_channel_category")


def test_staging_load_quarantines_long_text(spark, tmp_path):
    rows = feeds_rows()
    customer = list(rows["stage_customer"][0])
    customer[2] = "A" * 256  # a made-up first name one character over the limit
    rows["stage_customer"] = rows["stage_customer"] + [tuple(customer)]
    source = write_feeds(spark, str(tmp_path / "source"), rows)
    counts = {r.feed: r for r in load_staging_feeds(spark, StagingFeeds(spark, source), str(tmp_path / "t"),
                                                    database="staging_test").collect()}
    assert set(counts) == set(FEEDS)
    c = counts["stage_customer"]
    assert (c.rows_read, c.rows_loaded, c.rows_rejected) == (3, 2, 1)
    assert counts["stage_sales_detail"].rows_loaded == 11
    quarantine = spark.table("staging_test.quarantine")
    assert quarantine.filter(F.col("feed") == "stage_customer").count() == 1
    loaded = spark.table("staging_test.stage_customer")
    assert loaded.count() == 2 and loaded.columns == STAGING_SCHEMAS["stage_customer"].fieldNames()

    again = load_staging_feeds(spark, StagingFeeds(spark, source), str(tmp_path / "t"), database="staging_test")
    assert again.filter("feed = 'stage_customer'").first().rows_loaded == 2
    assert spark.table("staging_test.stage_customer").count() == 2


def test_staging_load_with_a_wrong_feed_writes_nothing(spark, tmp_path):
    source = write_feeds(spark, str(tmp_path / "source"))
    bad = spark.createDataFrame([(1, "x")], "channel_category_id long, name string")
    bad.write.mode("overwrite").parquet(f"{source}/stage_channel_category.parquet")
    with pytest.raises(FeedSchemaError):
        load_staging_feeds(spark, StagingFeeds(spark, source), str(tmp_path / "t"))
    assert not (tmp_path / "t").exists()


def test_staging_load_of_empty_feeds(spark, tmp_path):
    source = write_feeds(spark, str(tmp_path / "source"), {"stage_channel": feeds_rows()["stage_channel"]})
    counts = {r.feed: tuple(r)[1:] for r in load_staging_feeds(spark, StagingFeeds(spark, source), str(tmp_path / "t")).collect()}
    assert counts == {feed: (3, 3, 0) if feed == "stage_channel" else (0, 0, 0) for feed in FEEDS}
