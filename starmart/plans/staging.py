"""Queries over the staging feeds themselves: joins, totals, dates, checks.

These answer questions about the raw feeds before (or instead of) the
warehouse build: which lines have no header, what each transaction adds up
to, which dates fail to parse, which records repeat or conflict, and which
references dangle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import dates as D
from starmart.functions.measures import exact_sum
from starmart.operators.quality import column_contract_violations, key_violations, orphan_reference_counts
from starmart.session import tasks_for
from starmart.sources.feeds import StagingFeeds

LINE_COLUMNS = ["sales_detail_id", "sales_header", "product_id", "sales_quantity", "sales_amount"]
HEADER_COLUMNS = ["sales_header", "date", "channel_id", "store_id", "customer_id", "reseller_id"]


def header_detail_join(feeds: StagingFeeds) -> DataFrame:
    """Each line with its header's raw date, channel and parties (repeated headers multiply lines)."""
    lines = feeds["stage_sales_detail"].select(*LINE_COLUMNS)
    heads = feeds["stage_sales_header"].select(*HEADER_COLUMNS)
    return lines.join(heads, "sales_header", "inner").select(*LINE_COLUMNS, *HEADER_COLUMNS[1:])


def orphan_sales_lines(feeds: StagingFeeds) -> DataFrame:
    """Line rows whose header id appears in no header row."""
    lines = feeds["stage_sales_detail"].select(*LINE_COLUMNS)
    heads = feeds["stage_sales_header"].select("sales_header").filter(F.col("sales_header").isNotNull())
    return lines.join(heads, "sales_header", "left_anti").select(*LINE_COLUMNS)


def header_totals(feeds: StagingFeeds) -> DataFrame:
    """Per header id over all its staged lines: rows, distinct lines, units, amount, null amounts."""
    return feeds["stage_sales_detail"].groupBy("sales_header").agg(
        F.count(F.lit(1)).alias("line_rows"),
        F.count_distinct("sales_detail_id").alias("distinct_lines"),
        F.sum("sales_quantity").alias("total_quantity"),
        exact_sum("sales_amount").alias("total_amount"),
        F.count_if(F.col("sales_amount").isNull()).alias("null_amounts"),
    )


def parse_sale_dates(feeds: StagingFeeds) -> DataFrame:
    """Each header row's raw date text with the parsed date and whether it parsed."""
    parsed = feeds["stage_sales_header"].select(
        "sales_header", F.col("date").alias("raw_date"), D.parse_sale_date("date").alias("sale_date")
    )
    return parsed.withColumn("date_ok", F.col("sale_date").isNotNull())


def late_arriving_sales(feeds: StagingFeeds, max_lag_days: int = 7) -> DataFrame:
    """Header rows recorded more than ``max_lag_days`` after their (parsed) sale date."""
    created = F.try_to_date(F.substring("created_date", 1, 10), "yyyy-MM-dd")
    rows = feeds["stage_sales_header"].select(
        "sales_header", D.parse_sale_date("date").alias("sale_date"), created.alias("created_day")
    ).withColumn("lag_days", F.datediff("created_day", "sale_date"))
    return rows.filter(F.col("sale_date").isNotNull() & (F.col("lag_days") > max_lag_days))


def latest_versions(lines: DataFrame) -> DataFrame:
    """One row per non-null line id: its latest correction and its number of distinct versions.

    The kept row has the greatest ``modified_date`` (text order, null lowest),
    then the greatest ``created_date``; remaining ties go to the greatest
    whole row, so the choice is repeatable. Rows are shuffled once, by id, and
    repeats removed there; choice and count then read the same sorted rows.
    """
    others = [c for c in lines.columns if c not in ("sales_detail_id", "modified_date", "created_date")]
    distinct = lines.filter(F.col("sales_detail_id").isNotNull()).repartition("sales_detail_id").distinct()
    by_id = Window.partitionBy("sales_detail_id")
    latest = by_id.orderBy(*[F.desc_nulls_last(c) for c in ("modified_date", "created_date", *others)])
    ranked = distinct.withColumns({"_rank": F.row_number().over(latest), "versions": F.count(F.lit(1)).over(by_id)})
    return ranked.filter("_rank = 1").select(
        "sales_detail_id", "sales_header", "product_id", "sales_quantity", "sales_amount", "modified_date", "versions",
    )


def dedupe_sales_lines(feeds: StagingFeeds) -> DataFrame:
    return latest_versions(feeds["stage_sales_detail"])


def duplicate_customer_records(feeds: StagingFeeds) -> DataFrame:
    """Customer ids with two or more distinct records (which become several members)."""
    address = ["address", "city", "postal_code", "stateprovince", "country"]
    record = F.struct(*address, "firstname", "lastname", "gender")
    per_id = feeds["stage_customer"].groupBy("customer_id").agg(
        F.count_distinct(record).alias("records"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*address)).alias("addresses"),
    )
    return per_id.filter(F.col("records") >= 2)


def products_bought_together(feeds: StagingFeeds) -> DataFrame:
    """Pairs of products that share a transaction, how often, and how much more often than chance.

    Each transaction's products are gathered once and paired where they lie, and pairs are counted before they leave their
    task. Larger feeds are dealt out to more tasks, none of which needs more memory.
    """
    lines = feeds["stage_sales_detail"]
    baskets = lines.filter(
        (F.col("sales_quantity") > 0) & F.col("product_id").isNotNull() & F.col("sales_header").isNotNull()
    ).select("sales_header", "product_id").repartition(tasks_for(lines.sparkSession, lines.count()), "sales_header").groupBy(
        "sales_header").agg(F.sort_array(F.collect_set("product_id")).alias("products"))
    pairs = baskets.select("products", F.posexplode("products").alias("place", "product_a")).select(
        "product_a", F.explode(F.slice("products", F.col("place") + 2, F.size("products"))).alias("product_b")).groupBy(
        "product_a", "product_b").agg(F.count(F.lit(1)).alias("transactions"))
    held = baskets.select(F.explode("products").alias("product_id")).groupBy("product_id").agg(F.count(F.lit(1)).alias("held"))
    everything = baskets.agg(F.count(F.lit(1))).scalar()
    counted = pairs.join(held.toDF("product_a", "held_a"), "product_a").join(held.toDF("product_b", "held_b"), "product_b")
    both, alone_a, alone_b = (F.col(c).cast("double") for c in ("transactions", "held_a", "held_b"))
    return counted.select(
        "product_a", "product_b", "transactions", (both / alone_a).alias("share_of_a"), (both / alone_b).alias("share_of_b"),
        (both * everything / (alone_a * alone_b)).alias("lift"))


# ----------------------------------------------------------------- checks

# Staging columns that feed NOT NULL warehouse columns, per feed.
CONTRACT_COLUMNS: dict[str, list[str]] = {
    "stage_customer": ["address", "city", "postal_code", "stateprovince", "country", "customer_id",
                       "firstname", "lastname", "gender"],
    "stage_store": ["address", "city", "postal_code", "stateprovince", "country", "store_id", "store_number",
                    "store_manager"],
    "stage_reseller": ["address", "city", "postal_code", "stateprovince", "country", "reseller_id",
                       "reseller_name", "contact", "phone_number", "email_address"],
    "stage_product": ["product_id", "product", "price", "cost", "wholesale_price"],
    "stage_sales_detail": ["sales_detail_id", "sales_quantity", "sales_amount"],
}

# Natural key of each feed that should hold one member (or one row) per key.
NATURAL_KEYS: dict[str, str] = {
    "stage_customer": "customer_id",
    "stage_store": "store_id",
    "stage_reseller": "reseller_id",
    "stage_product": "product_id",
    "stage_channel": "channel_id",
    "stage_sales_header": "sales_header",
    "stage_sales_detail": "sales_detail_id",
}

# Parent-child links the warehouse relies on: (child, column, parent, column).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("stage_channel", "channel_category_id", "stage_channel_category", "channel_category_id"),
    ("stage_product", "product_type", "stage_product_type", "product_type_id"),
    ("stage_product_type", "product_category_id", "stage_product_category", "product_category_id"),
    ("stage_sales_detail", "sales_header", "stage_sales_header", "sales_header"),
    ("stage_sales_detail", "product_id", "stage_product", "product_id"),
    ("stage_target_data_product", "product_id", "stage_product", "product_id"),
    ("stage_sales_header", "channel_id", "stage_channel", "channel_id"),
    ("stage_sales_header", "store_id", "stage_store", "store_id"),
    ("stage_sales_header", "customer_id", "stage_customer", "customer_id"),
    ("stage_sales_header", "reseller_id", "stage_reseller", "reseller_id"),
]


def check_column_contracts(feeds: StagingFeeds) -> DataFrame:
    """Nulls and over-long text per feed column that feeds a NOT NULL warehouse column."""
    parts = [column_contract_violations(feeds[f], f, cols) for f, cols in CONTRACT_COLUMNS.items()]
    return reduce(DataFrame.unionByName, parts)


def check_primary_keys(feeds: StagingFeeds) -> DataFrame:
    """Null or repeated natural keys, per feed."""
    parts = [key_violations(feeds[f], f, key) for f, key in NATURAL_KEYS.items()]
    return reduce(DataFrame.unionByName, parts)


def check_foreign_keys(feeds: StagingFeeds) -> DataFrame:
    """References naming no parent row, per link."""
    tables = {name: feeds[name] for link in FOREIGN_KEYS for name in (link[0], link[2])}
    return orphan_reference_counts(tables, tables, FOREIGN_KEYS)
