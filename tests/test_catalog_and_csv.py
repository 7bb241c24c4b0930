from starmart.plans import jobs
from starmart.plans.catalog import publish_catalog, published_relations
from starmart.plans.warehouse import TABLES, Warehouse, build_warehouse, drop_views, publish_views
from starmart.schemas import FEEDS
from starmart.sources.feeds import StagingFeeds
from worked_example import write_feeds


def test_csv_feeds_build_the_same_warehouse(spark, tmp_path):
    parquet = write_feeds(spark, str(tmp_path / "parquet"))
    csv_root = tmp_path / "csv"
    for feed in FEEDS:
        (spark.read.parquet(f"{parquet}/{feed}.parquet").write.option("header", True).option("escape", '"')
         .csv(str(csv_root / feed)))
    from_csv = build_warehouse(spark, StagingFeeds(spark, str(csv_root), fmt="csv", layout="{feed}"),
                               str(tmp_path / "wh"))
    from_parquet = jobs.warehouse(spark, parquet)
    for table in TABLES:
        a = sorted(from_csv.tables[table].collect(), key=repr)
        b = sorted(from_parquet.tables[table].select(*from_csv.tables[table].columns).collect(), key=repr)
        assert a == b, table


def test_published_catalog_outlasts_its_session(spark, tmp_path):
    wh = jobs.warehouse(spark, write_feeds(spark, str(tmp_path / "feeds")))
    publisher = spark.newSession()
    for _ in range(2):
        names = publish_catalog(Warehouse.open(publisher, wh.root), "retail_test")
        found = {r.relation_name: r for r in published_relations(spark, "retail_test").collect()}
        assert set(found) == set(names) and len(names) == 36
    reader = spark.newSession()
    for table in TABLES:
        for name in (table, f"v_{table}"):
            assert reader.table(f"retail_test.{name}").columns == wh.tables[table].columns
            assert sorted(reader.table(f"retail_test.{name}").collect(), key=repr) == sorted(wh.tables[table].collect(), key=repr)
    for view, report in jobs.REPORT_VIEWS.items():
        expected = report(wh)
        assert reader.table(f"retail_test.{view}").dtypes == expected.dtypes, view
        assert sorted(reader.sql(f"SELECT * FROM retail_test.{view}").collect(), key=repr) == sorted(expected.collect(), key=repr), view
    assert (found["dim_date"].relation_type, found["dim_date"].column_count, found["dim_date"].row_count) == ("table", 35, 730)
    assert found["v_bonus"].relation_type == "view"
    comment = [t for t in spark.catalog.listTables("retail_test") if t.name == "dim_store"][0].description
    assert comment.startswith("Stores")


def test_temporary_views(spark, tmp_path):
    views = publish_views(jobs.warehouse(spark, write_feeds(spark, str(tmp_path / "feeds"))))
    assert len(spark.table("v_dim_date").columns) == 35 and len(views) == 10
    drop_views(spark)
    assert not any(t.name == "v_dim_date" for t in spark.catalog.listTables())
