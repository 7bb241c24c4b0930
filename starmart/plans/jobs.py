"""Runnable jobs: one function per query, each taking ``(spark, staging_dir)``.

``staging_dir`` holds the twelve feeds as ``<feed>.parquet``. Report jobs
share one warehouse per session and staging folder: the first job builds and
writes the star schema under the session's scratch folder, later jobs open
the written tables. That mirrors production, where a load writes the tables
once and every report reads them. When the files of a feed change, the next job
builds anew.
"""

from __future__ import annotations

import threading
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans import analytics, clean_sales, cube, customers, forecast, history, recommend, repairs, reports, staging
from starmart.plans import calendar as cal
from starmart.plans.catalog import publish_catalog, published_relations
from starmart.plans import facts
from starmart.operators.quality import column_profile, declared_key_violations
from starmart.plans.warehouse import (
    FOREIGN_KEYS, PRIMARY_KEYS, Warehouse, build_warehouse as _build, publish_views as _publish, table_row_counts,
)
from starmart.schemas import FEEDS
from starmart.session import scratch_path
from starmart.sources import staging_load
from starmart.streaming import dedupe, file_loads, sales_fact
from starmart.sources.feeds import StagingFeeds, open_feeds


#: The views that SQL users and dashboards select from, and the report behind each.
REPORT_VIEWS = {
    "profit_avgs": reports.category_margin,
    "v_yearly_product_targets": reports.yearly_product_targets,
    "v_yearly_seller_targets": reports.yearly_seller_targets,
    "v_yearly_sales": reports.yearly_sales,
    "v_sales_comparisons": reports.sales_comparisons,
    "v_pcts": reports.target_attainment,
    "v_profits": reports.sales_with_margin,
    "v_avg_profits": reports.store_avg_margin,
    "v_bonus": reports.bonus_total,
    "v_bonus2": reports.bonus_total_by_year,
    "v_bonus_allocations": reports.bonus_allocations,
    "v_bonus_allocations2": reports.bonus_allocations_by_year,
    "v_day_sales": reports.day_sales,
    "v_day_totals": reports.day_totals,
    "v_location_sales": reports.location_sales,
    "v_category_sales": reports.category_sales,
}


@dataclass(frozen=True)
class _Build:
    """A warehouse and the feed files that it was built from."""

    files: tuple
    warehouse: Warehouse
    with_facts: bool


_BUILDS: dict[tuple[str, str], _Build] = {}
_BUILD_LOCKS: dict[tuple[str, str], threading.Lock] = {}
_LOCK = threading.Lock()


def _key(spark: SparkSession, staging_dir: str) -> tuple[str, str]:
    return spark.sparkContext.applicationId, staging_dir.rstrip("/")


def _build_lock(key: tuple[str, str]) -> threading.Lock:
    with _LOCK:
        return _BUILD_LOCKS.setdefault(key, threading.Lock())


def _feed_files(spark: SparkSession, staging_dir: str) -> tuple:
    """Modification time, bytes and number of files of each feed, as the feed's file system reports them."""
    found, context = open_feeds(spark, staging_dir), spark.sparkContext
    state = []
    for feed in FEEDS:
        path = context._jvm.org.apache.hadoop.fs.Path(found.path(feed))
        system = path.getFileSystem(context._jsc.hadoopConfiguration())
        size = system.getContentSummary(path)
        state.append((system.getFileStatus(path).getModificationTime(), size.getLength(), size.getFileCount()))
    return tuple(state)


def _built(spark: SparkSession, staging_dir: str, with_facts: bool, again: bool = False) -> Warehouse:
    key = _key(spark, staging_dir)
    with _build_lock(key):
        files, last = _feed_files(spark, staging_dir), _BUILDS.get(key)
        if again or last is None or last.files != files or with_facts and not last.with_facts:
            wh = _build(spark, open_feeds(spark, staging_dir), scratch_path(spark, "warehouse"), with_facts=with_facts)
            last = _BUILDS[key] = _Build(files, wh, with_facts)
    return last.warehouse


def rebuild_warehouse(spark: SparkSession, staging_dir: str) -> Warehouse:
    """Build the star schema from the feeds now and make it the session's warehouse."""
    return _built(spark, staging_dir, with_facts=True, again=True)


def warehouse(spark: SparkSession, staging_dir: str) -> Warehouse:
    """The session's warehouse for ``staging_dir``, built on first use and whenever a feed's files have changed."""
    return _built(spark, staging_dir, with_facts=True)


def dimensions(spark: SparkSession, staging_dir: str) -> Warehouse:
    """Like ``warehouse``, for jobs that read no fact: facts are built only if another job needs them."""
    return _built(spark, staging_dir, with_facts=False)


def feeds(spark: SparkSession, staging_dir: str) -> StagingFeeds:
    return open_feeds(spark, staging_dir)


# ------------------------------------------------------------- the builds


def build_warehouse(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Build all ten tables in dependency order, publish their views, report row counts."""
    wh = rebuild_warehouse(spark, staging_dir)
    _publish(wh)
    return table_row_counts(wh)


def publish_views(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Create or replace the ten ``v_<table>`` views; one row per view with its width and rows."""
    wh = warehouse(spark, staging_dir)
    names = _publish(wh)
    rows = [
        spark.table(view).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(view).alias("view_name"), F.lit(len(spark.table(view).columns)).alias("column_count"),
            "row_count")
        for view in names
    ]
    return reduce(DataFrame.unionByName, rows)


def build_dim_location(spark: SparkSession, staging_dir: str) -> DataFrame:
    return dimensions(spark, staging_dir).dim_location


def build_dim_store(spark: SparkSession, staging_dir: str) -> DataFrame:
    return dimensions(spark, staging_dir).dim_store


def build_dim_reseller(spark: SparkSession, staging_dir: str) -> DataFrame:
    return dimensions(spark, staging_dir).dim_reseller


def build_dim_customer(spark: SparkSession, staging_dir: str) -> DataFrame:
    return dimensions(spark, staging_dir).dim_customer


def build_dim_channel(spark: SparkSession, staging_dir: str) -> DataFrame:
    return dimensions(spark, staging_dir).dim_channel


def build_dim_product(spark: SparkSession, staging_dir: str) -> DataFrame:
    return dimensions(spark, staging_dir).dim_product


def build_dim_date(spark: SparkSession, staging_dir: str) -> DataFrame:
    return dimensions(spark, staging_dir).dim_date


def build_fact_product_sales_target(spark: SparkSession, staging_dir: str) -> DataFrame:
    return warehouse(spark, staging_dir).fact_productsalestarget


def build_fact_seller_sales_target(spark: SparkSession, staging_dir: str) -> DataFrame:
    return warehouse(spark, staging_dir).fact_srcsalestarget


def build_fact_sales_actual(spark: SparkSession, staging_dir: str) -> DataFrame:
    return warehouse(spark, staging_dir).fact_salesactual


def resolve_target_channels(spark: SparkSession, staging_dir: str) -> DataFrame:
    targets = feeds(spark, staging_dir)["stage_target_data_channel"]
    return facts.target_channel_resolution(targets, dimensions(spark, staging_dir).dim_channel)


def resolve_target_stores(spark: SparkSession, staging_dir: str) -> DataFrame:
    targets = feeds(spark, staging_dir)["stage_target_data_channel"]
    return facts.target_store_resolution(targets, dimensions(spark, staging_dir).dim_store)


def reconcile_row_counts(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Staged lines against fact rows: orphans dropped and rows added by fan-out.

    Each input is aggregated once; the one-row results are stacked and folded
    into a single row (no cross join).
    """
    f = feeds(spark, staging_dir)
    fact = warehouse(spark, staging_dir).fact_salesactual
    staged = f["stage_sales_detail"].agg(F.count(F.lit(1)).alias("staged"))
    orphans = staging.orphan_sales_lines(f).agg(F.count(F.lit(1)).alias("orphan"))
    rows = fact.agg(F.count(F.lit(1)).alias("fact"), F.count_distinct("salesdetailid").alias("ids"))
    metrics = (
        staged.select(F.lit("staged").alias("k"), F.col("staged").alias("v"))
        .unionByName(orphans.select(F.lit("orphan").alias("k"), F.col("orphan").alias("v")))
        .unionByName(rows.select(F.inline(F.array(
            F.struct(F.lit("fact").alias("k"), F.col("fact").alias("v")),
            F.struct(F.lit("ids").alias("k"), F.col("ids").alias("v"))))))
    )

    def pick(k: str):
        return F.sum(F.when(F.col("k") == k, F.col("v")))

    return metrics.agg(
        pick("staged").alias("staged_lines"),
        pick("orphan").alias("orphan_lines"),
        pick("fact").alias("fact_rows"),
        (pick("fact") - (pick("staged") - pick("orphan"))).alias("extra_rows"),
        pick("ids").alias("distinct_line_ids"),
    )


# -------------------------------------------------------------- calendar


def _header(spark: SparkSession, staging_dir: str) -> DataFrame:
    return feeds(spark, staging_dir)["stage_sales_header"]


def calendar_day_attributes(spark: SparkSession, staging_dir: str) -> DataFrame:
    return cal.calendar_day_attributes(_header(spark, staging_dir))


def calendar_weeks(spark: SparkSession, staging_dir: str) -> DataFrame:
    return cal.calendar_weeks(_header(spark, staging_dir))


def calendar_periods(spark: SparkSession, staging_dir: str) -> DataFrame:
    return cal.calendar_periods(_header(spark, staging_dir))


def calendar_fiscal_periods(spark: SparkSession, staging_dir: str) -> DataFrame:
    return cal.calendar_fiscal_periods(_header(spark, staging_dir))


def calendar_us_holidays(spark: SparkSession, staging_dir: str) -> DataFrame:
    return cal.calendar_us_holidays(_header(spark, staging_dir))


def calendar_company_holidays(spark: SparkSession, staging_dir: str) -> DataFrame:
    return cal.calendar_company_holidays(_header(spark, staging_dir))


def build_dim_date_corrected(spark: SparkSession, staging_dir: str) -> DataFrame:
    return cal.calendar_corrected(_header(spark, staging_dir))


# --------------------------------------------------------------- staging


def header_detail_join(spark: SparkSession, staging_dir: str) -> DataFrame:
    return staging.header_detail_join(feeds(spark, staging_dir))


def header_totals(spark: SparkSession, staging_dir: str) -> DataFrame:
    return staging.header_totals(feeds(spark, staging_dir))


def orphan_sales_lines(spark: SparkSession, staging_dir: str) -> DataFrame:
    return staging.orphan_sales_lines(feeds(spark, staging_dir))


def parse_sale_dates(spark: SparkSession, staging_dir: str) -> DataFrame:
    return staging.parse_sale_dates(feeds(spark, staging_dir))


def late_arriving_sales(spark: SparkSession, staging_dir: str) -> DataFrame:
    return staging.late_arriving_sales(feeds(spark, staging_dir))


def _written(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as a table under the scratch folder."""
    path = scratch_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def dedupe_sales_lines(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Latest correction of every line id, written as a table under the scratch folder."""
    return _written(spark, staging.dedupe_sales_lines(feeds(spark, staging_dir)), "deduplicated-lines")


def products_bought_together(spark: SparkSession, staging_dir: str) -> DataFrame:
    return staging.products_bought_together(feeds(spark, staging_dir))


def restate_sales(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Write the clean lines as a table and compare their amounts with those of the sales fact."""
    lines = _written(spark, clean_sales.clean_lines(feeds(spark, staging_dir)), "clean-lines")
    return clean_sales.restate_sales(warehouse(spark, staging_dir), lines)


def build_customer_history(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Every address of every customer with its period and the sales made there, written as a table."""
    staged = feeds(spark, staging_dir)
    return _written(spark, history.customer_history(staged["stage_customer"], clean_sales.clean_lines(staged)), "customer-history")


def link_customer_accounts(spark: SparkSession, staging_dir: str) -> DataFrame:
    """The person behind each customer id."""
    return customers.link_accounts(feeds(spark, staging_dir)["stage_customer"])


def repair_unknown_references(spark: SparkSession, staging_dir: str) -> DataFrame:
    """The references that name no member and their repairs, written as a table; both facts are loaded again with them."""
    wh, staged = warehouse(spark, staging_dir), feeds(spark, staging_dir)
    found = _written(spark, repairs.unknown_references(wh, staged), "repairs")
    repairs.load_repaired_facts(wh, staged, found, scratch_path(spark, "repaired-facts"))
    return found


def recommend_products(spark: SparkSession, staging_dir: str, before: str = "2014-10-01") -> DataFrame:
    """Five products for each customer, learned from all purchases before a day."""
    staged = feeds(spark, staging_dir)
    return recommend.recommend(_written(spark, recommend.baskets(staged, before), "baskets"), staged["stage_product"])


def build_sales_cube(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Sales totals for every combination of year, store, channel and product category, written as a table."""
    return _written(spark, cube.sales_cube(warehouse(spark, staging_dir)), "sales-cube")


def customer_rfm_scores(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Recency, frequency and amount scores of every known customer who bought."""
    return clean_sales.customer_rfm_scores(
        _written(spark, clean_sales.customer_activity(feeds(spark, staging_dir)), "customer-activity"))


def duplicate_customer_records(spark: SparkSession, staging_dir: str) -> DataFrame:
    return staging.duplicate_customer_records(feeds(spark, staging_dir))


def check_column_contracts(spark: SparkSession, staging_dir: str) -> DataFrame:
    return staging.check_column_contracts(feeds(spark, staging_dir))


def check_primary_keys(spark: SparkSession, staging_dir: str) -> DataFrame:
    return staging.check_primary_keys(feeds(spark, staging_dir))


def check_foreign_keys(spark: SparkSession, staging_dir: str) -> DataFrame:
    return staging.check_foreign_keys(feeds(spark, staging_dir))


# --------------------------------------------------------------- reports


def _report(fn):
    def job(spark: SparkSession, staging_dir: str) -> DataFrame:
        return fn(warehouse(spark, staging_dir))

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job



def category_margin(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Mean unit profit margin of the products in each category."""
    return reports.category_margin(dimensions(spark, staging_dir))


yearly_product_targets = _report(reports.yearly_product_targets)
yearly_seller_targets = _report(reports.yearly_seller_targets)
yearly_seller_targets_summed = _report(reports.yearly_seller_targets_summed)
yearly_sales = _report(reports.yearly_sales)
sales_comparisons = _report(reports.sales_comparisons)
target_attainment = _report(reports.target_attainment)
target_attainment_corrected = _report(reports.target_attainment_corrected)
bonus_total = _report(reports.bonus_total)
bonus_total_by_year = _report(reports.bonus_total_by_year)
bonus_allocations = _report(reports.bonus_allocations)
bonus_allocations_by_year = _report(reports.bonus_allocations_by_year)
bonus_allocations_corrected = _report(reports.bonus_allocations_corrected)
sales_with_margin = _report(reports.sales_with_margin)
store_avg_margin = _report(reports.store_avg_margin)
day_sales = _report(reports.day_sales)
day_totals = _report(reports.day_totals)
daily_quantities = _report(reports.daily_quantities)
category_sales = _report(reports.category_sales)
location_sales = _report(reports.location_sales)
location_seller_sales = _report(reports.location_seller_sales)

customer_yearly_sales = _report(analytics.customer_yearly_sales)
reseller_yearly_sales = _report(analytics.reseller_yearly_sales)
new_customers_by_month = _report(analytics.new_customers_by_month)
approx_distinct_customers_by_store_year = _report(analytics.approx_distinct_customers_by_store_year)
store_yearly_profit = _report(analytics.store_yearly_profit)
store_year_over_year = _report(analytics.store_year_over_year)
cumulative_store_sales = _report(analytics.cumulative_store_sales)
category_share_by_store = _report(analytics.category_share_by_store)
weekday_sales_all_stores = _report(analytics.weekday_sales_all_stores)
top_products_by_store = _report(analytics.top_products_by_store)
product_yearly_profit = _report(analytics.product_yearly_profit)
price_realization = _report(analytics.price_realization)
approx_line_amount_quantiles = _report(analytics.approx_line_amount_quantiles)
channel_category_yearly_sales = _report(analytics.channel_category_yearly_sales)
monthly_sales_by_channel = _report(analytics.monthly_sales_by_channel)
basket_size_by_channel = _report(analytics.basket_size_by_channel)
negative_profit_lines = _report(analytics.negative_profit_lines)
state_monthly_sales = _report(analytics.state_monthly_sales)
holiday_sales_comparison = _report(analytics.holiday_sales_comparison)
fiscal_week_sales = _report(analytics.fiscal_week_sales)
product_target_attainment = _report(analytics.product_target_attainment)
store_target_attainment = _report(analytics.store_target_attainment)
reseller_target_attainment = _report(analytics.reseller_target_attainment)
unknown_member_share = _report(analytics.unknown_member_share)


def channel_target_attainment(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Realized sales amount of each channel against its summed yearly seller targets."""
    return analytics.channel_target_attainment(
        warehouse(spark, staging_dir), feeds(spark, staging_dir)["stage_target_data_channel"])


customer_retention_by_year = _report(analytics.customer_retention_by_year)
reseller_location_sales = _report(analytics.reseller_location_sales)
forecast_store_sales = _report(forecast.forecast_store_sales)


def export_sales_extract(spark: SparkSession, staging_dir: str) -> DataFrame:
    """All sales with names instead of keys, written as one wide table."""
    return _written(spark, reports.sales_extract(warehouse(spark, staging_dir)), "sales-extract")



def publish_report_views(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Create or replace a view for each of sixteen reports; one row per view with its width and rows."""
    wh = warehouse(spark, staging_dir)
    counts = []
    for view, report in REPORT_VIEWS.items():
        report(wh).createOrReplaceTempView(view)
        published = spark.table(view)
        counts.append(published.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(view).alias("view_name"), F.lit(len(published.columns)).alias("column_count"), "row_count"))
    return reduce(DataFrame.unionByName, counts)


def publish_permanent_catalog(spark: SparkSession, staging_dir: str, database: str = "retail") -> DataFrame:
    """Publish all tables, their views and the reports in a lasting database; one row for each, as another session reads it."""
    publish_catalog(warehouse(spark, staging_dir), database)
    return published_relations(spark, database)


def check_warehouse_keys(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Violations of every primary and foreign key of the built tables, one row per key."""
    return declared_key_violations(warehouse(spark, staging_dir).tables, PRIMARY_KEYS, FOREIGN_KEYS)


# ------------------------------------------------------ loads and streams


def load_staging_feeds(spark: SparkSession, staging_dir: str, database: str = "staging") -> DataFrame:
    """Load the twelve feeds into the staging tables of ``database``; per-feed counts."""
    return staging_load.load_staging_feeds(spark, feeds(spark, staging_dir), scratch_path(spark, "staging"), database)


def load_csv_feeds(spark: SparkSession, csv_dir: str, database: str = "staging") -> DataFrame:
    """Load ``<csv_dir>/<feed>.csv`` into the staging tables of ``database``; one row for each loaded column.

    A malformed record aborts the load of its feed, whose staging table stays as it was; the job fails once the others are loaded.
    """
    source = StagingFeeds(spark, csv_dir, "csv", "{feed}.csv", multi_line=True)
    staging_load.load_staging_feeds(spark, source, scratch_path(spark, "staging"), database)
    return reduce(DataFrame.unionByName, [column_profile(spark.table(f"{database}.{feed}"), feed) for feed in FEEDS])


def _load_new(spark: SparkSession, staging_dir: str, feed: str) -> DataFrame:
    root = scratch_path(spark, f"incremental-{feed}")
    source = file_loads.parquet_feed_source(staging_dir, feed)
    for _ in range(2):
        file_loads.load_new_files(spark, source, f"{root}/table", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/table")


def load_new_sales_files(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Append newly arrived line files to a staging table; run twice, the second run adds nothing."""
    return _load_new(spark, staging_dir, "stage_sales_detail")


def load_new_header_files(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Append newly arrived header files to a staging table; run twice, the second run adds nothing."""
    return _load_new(spark, staging_dir, "stage_sales_header")


def _fact_stream(spark: SparkSession, staging_dir: str, root: str) -> str:
    wh = warehouse(spark, staging_dir)
    lines = file_loads.parquet_feed_source(staging_dir, "stage_sales_detail")
    headers = file_loads.parquet_feed_source(staging_dir, "stage_sales_header")
    for _ in range(2):
        sales_fact.append_sales_fact(spark, lines, headers, wh, f"{root}/fact", f"{root}/fact-checkpoint")
    return f"{root}/fact"


def stream_sales_fact_append(spark: SparkSession, staging_dir: str) -> DataFrame:
    """The sales fact maintained by streaming lines and headers (run, then restarted)."""
    path = _fact_stream(spark, staging_dir, scratch_path(spark, "fact-stream"))
    return spark.read.parquet(path).select(*facts.FACT_SALES_COLUMNS)


def stream_store_daily_totals(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Daily store totals maintained from the streamed fact, late rows included."""
    root = scratch_path(spark, "daily-totals")
    fact_path = _fact_stream(spark, staging_dir, root)
    wh = warehouse(spark, staging_dir)
    for _ in range(2):
        sales_fact.maintain_store_daily_totals(spark, fact_path, wh, f"{root}/totals", f"{root}/totals-checkpoint")
    return sales_fact.latest_snapshot(spark, f"{root}/totals")


def stream_dedupe_sales_lines(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Lines deduplicated by id as their files stream in, latest correction kept."""
    root = scratch_path(spark, "dedupe-stream")
    source = file_loads.parquet_feed_source(staging_dir, "stage_sales_detail")
    for _ in range(2):
        dedupe.dedupe_line_stream(spark, source, f"{root}/tables", f"{root}/checkpoint")
    return dedupe.deduplicated_lines(spark, f"{root}/tables")
