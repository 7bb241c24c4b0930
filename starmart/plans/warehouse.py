"""Building, writing and opening the star schema.

``build_warehouse`` runs the builds in dependency order and writes each
table once as Parquet under one root folder: dimensions first (their keys
are fixed on write), then the calendar, then the facts, which read the
written dimensions so that every fact key is -1 or a key of the dimension
written in the same build. The sales fact is partitioned by sale year, so a
report that filters on a year reads only that year's files, and sorted by
store within each file (the write sorts by year anyway), so a filter on a few
stores skips most row groups by their min/max statistics.

Rows the load leaves out (invalid addresses, targets without a value, lines
without a unit price or cost) are written beside the tables under
``rejects/``.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import key_year
from starmart.plans import dimensions as dims
from starmart.plans import facts
from starmart.operators.quality import enforce_contract
from starmart.plans.calendar import DEFAULT_CALENDAR, DIM_DATE_COLUMNS, CalendarSpec, build_dim_date
from starmart.session import deleting_copies, tasks_for
from starmart.sources.feeds import StagingFeeds

DIMENSIONS = ("dim_location", "dim_store", "dim_reseller", "dim_customer", "dim_channel", "dim_product",
              "dim_date")
FACTS = ("fact_productsalestarget", "fact_srcsalestarget", "fact_salesactual")
TABLES = DIMENSIONS + FACTS

# Columns each table declares NOT NULL; a strict build fails on a violation.
NOT_NULL: dict[str, list[str]] = {
    "dim_location": ["dimlocationid", "address", "city", "postalcode", "state_province", "country"],
    "dim_store": ["dimstoreid", "sourcestoreid", "storename", "storenumber", "storemanager"],
    "dim_reseller": ["dimresellerid", "resellerid", "resellername", "contactname", "phonenumber", "email"],
    "dim_customer": ["dimcustomerid", "customerid", "customerfullname", "customerfirstname", "customerlastname",
                     "customergender"],
    "dim_channel": ["dimchannelid", "channelid", "channelcategoryid", "channelname", "channelcategory"],
    "dim_product": ["dimproductid", "productid", "producttypeid", "productcategoryid", "productname", "producttype",
                    "productcategory", "productretailprice", "productwholesaleprice", "productcost",
                    "productretailprofit", "productwholesaleunitprofit", "productprofitmarginunitpercent"],
    "dim_date": [c for c in DIM_DATE_COLUMNS
                 if c not in ("sql_timestamp", "current_row_ind", "effective_date", "expiration_date")],
    "fact_productsalestarget": ["producttargetsalesquantity"],
    "fact_srcsalestarget": ["salestargetamount"],
    "fact_salesactual": ["salesdetailid", "salesamount", "salesquantity", "saleunitprice", "saleextendedcost",
                         "saletotalprofit"],
}

PRIMARY_KEYS = {
    "dim_location": "dimlocationid", "dim_store": "dimstoreid", "dim_reseller": "dimresellerid", "dim_customer": "dimcustomerid",
    "dim_channel": "dimchannelid", "dim_product": "dimproductid", "dim_date": "date_pkey",
}
# Columns that refer to the primary key of the same name; the two date keys refer to the calendar's.
FOREIGN_KEYS = {
    "dim_store": ("dimlocationid",), "dim_reseller": ("dimlocationid",), "dim_customer": ("dimlocationid",),
    "fact_productsalestarget": ("dimproductid", "dimtargetdateid"),
    "fact_srcsalestarget": ("dimstoreid", "dimresellerid", "dimchannelid", "dimtargetdateid"),
    "fact_salesactual": ("dimproductid", "dimstoreid", "dimresellerid", "dimcustomerid", "dimchannelid", "dimsaledateid",
                         "dimlocationid"),
}

# Year partition column of the sales fact; -1 holds lines without a calendar date.
SALE_YEAR = "sale_year"

# Dimensions up to this many members are broadcast to the fact build's and
# the reports' tasks; a lookup projection is a key and one or two narrow
# columns, so this bounds a broadcast to a few tens of megabytes.
BROADCAST_MAX_ROWS = 1_000_000


@dataclass
class Warehouse:
    """The written tables of one build, opened as DataFrames."""

    spark: SparkSession
    root: str
    calendar: CalendarSpec = DEFAULT_CALENDAR
    tables: dict[str, DataFrame] = field(default_factory=dict)
    row_counts: dict[str, int] = field(default_factory=dict)
    # Small facts about the written tables (such as member keys of named
    # stores), computed once per warehouse since the tables never change.
    memo: dict[tuple, object] = field(default_factory=dict)

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def __getattr__(self, name: str) -> DataFrame:
        tables = self.__dict__.get("tables", {})
        if name in tables:
            return tables[name]
        raise AttributeError(name)

    @property
    def fact_sales(self) -> DataFrame:
        """The sales fact with its fourteen columns and the ``sale_year`` partition column."""
        return self.tables["fact_salesactual_partitioned"]

    def rejects(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/rejects/{name}")

    @classmethod
    def open(cls, spark: SparkSession, root: str, calendar: CalendarSpec = DEFAULT_CALENDAR,
             row_counts: dict[str, int] | None = None, tables: tuple[str, ...] = TABLES) -> Warehouse:
        wh = cls(spark, root.rstrip("/"), calendar)
        for table in tables:
            wh.tables[table] = spark.read.parquet(wh.path(table))
        if "fact_salesactual" in wh.tables:
            fact = wh.tables["fact_salesactual"]
            wh.tables["fact_salesactual_partitioned"] = fact
            wh.tables["fact_salesactual"] = fact.select(*facts.FACT_SALES_COLUMNS)
        wh.row_counts = dict(row_counts or {})
        return wh

    def count(self, table: str) -> int:
        if table not in self.row_counts:
            self.row_counts[table] = self.tables[table].count()
        return self.row_counts[table]


def _write(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def build_warehouse(spark: SparkSession, feeds: StagingFeeds | Mapping[str, DataFrame], root: str,
                    calendar: CalendarSpec = DEFAULT_CALENDAR,
                    store_labels: dict[str, str] | None = None, parallelism: int = 4,
                    corrected: bool = False, strict: bool = False, with_facts: bool = True) -> Warehouse:
    """Build and write all ten tables under ``root``; return them opened.

    Without ``with_facts`` only the seven dimensions are built.

    ``strict`` checks every written row against the tables' declared NOT NULL
    columns and the text limit, failing the build on the first violation
    (for instance a sales line whose product has no cost); by default such
    rows are kept and reported under ``rejects/``.

    ``corrected`` builds the corrected variant: the corrected calendar (with
    an Unknown day), any 'Store Number N' target label resolving to store N,
    and a failed build when a customer id has several records.

    Builds that do not depend on each other are submitted as concurrent
    Spark jobs (up to ``parallelism`` at a time), so small dimension jobs
    share the cluster instead of queueing behind each other: first the
    location, channel, product and calendar dimensions, then the parties
    that need locations, then the three facts.
    """
    root = root.rstrip("/")
    if corrected:
        calendar = replace(calendar, corrected=True)
    counts: dict[str, int] = {}
    customer, store, reseller = feeds["stage_customer"], feeds["stage_store"], feeds["stage_reseller"]

    def checked(name: str, df: DataFrame) -> DataFrame:
        return enforce_contract(df, name, NOT_NULL[name]) if strict else df

    def write_dim(name: str, build) -> DataFrame:
        with deleting_copies(spark):
            _write(checked(name, build()), f"{root}/{name}")
        written = spark.read.parquet(f"{root}/{name}")
        counts[name] = written.count()
        return written

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        first = {
            "dim_location": pool.submit(write_dim, "dim_location",
                                        lambda: dims.build_dim_location(customer, store, reseller)),
            "dim_channel": pool.submit(write_dim, "dim_channel", lambda: dims.build_dim_channel(
                feeds["stage_channel"], feeds["stage_channel_category"])),
            "dim_product": pool.submit(write_dim, "dim_product", lambda: dims.build_dim_product(
                feeds["stage_product"], feeds["stage_product_type"], feeds["stage_product_category"])),
            "dim_date": pool.submit(write_dim, "dim_date", lambda: build_dim_date(spark, calendar)),
            "addresses": pool.submit(_write, dims.rejected_addresses(customer, store, reseller),
                                     f"{root}/rejects/addresses"),
        }
        location = first["dim_location"].result()
        small_locations = counts["dim_location"] <= BROADCAST_MAX_ROWS
        second = {
            "dim_store": pool.submit(write_dim, "dim_store",
                                     lambda: dims.build_dim_store(store, location, small_locations)),
            "dim_reseller": pool.submit(write_dim, "dim_reseller",
                                        lambda: dims.build_dim_reseller(reseller, location, small_locations)),
            "dim_customer": pool.submit(write_dim, "dim_customer", lambda: dims.build_dim_customer(
                customer, location, unique_ids=corrected, broadcast_locations=small_locations)),
        }
        built = {name: f.result() for name, f in {**first, **second}.items() if name.startswith("dim_")}

        if not with_facts:
            first["addresses"].result()
            return Warehouse.open(spark, root, calendar, counts, DIMENSIONS)

        def small(name: str) -> bool:
            return counts[name] <= BROADCAST_MAX_ROWS

        plan = facts.LookupPlan(
            product=small("dim_product"), store=small("dim_store"), reseller=small("dim_reseller"),
            customer=small("dim_customer"), channel=small("dim_channel"),
        )
        product_targets = feeds["stage_target_data_product"]
        seller_targets = feeds["stage_target_data_channel"]
        sales = facts.build_fact_sales_actual(
            feeds["stage_sales_detail"], feeds["stage_sales_header"], built["dim_product"], built["dim_store"],
            built["dim_reseller"], built["dim_customer"], built["dim_channel"], calendar, plan,
            tasks_for(spark, feeds["stage_sales_detail"].count()),
        )
        year = F.coalesce(key_year(F.col("dimsaledateid")), F.lit(-1))
        writes = [
            (checked("fact_productsalestarget", facts.build_fact_product_sales_target(
                product_targets, built["dim_product"], calendar, plan.product)),
             f"{root}/fact_productsalestarget", None),
            (facts.rejected_product_targets(product_targets), f"{root}/rejects/product_targets", None),
            (checked("fact_srcsalestarget", facts.build_fact_seller_sales_target(
                seller_targets, built["dim_store"], built["dim_reseller"], built["dim_channel"], calendar,
                store_labels, any_store_number=corrected, plan=plan)),
             f"{root}/fact_srcsalestarget", None),
            (facts.rejected_seller_targets(seller_targets), f"{root}/rejects/seller_targets", None),
            (checked("fact_salesactual", sales).withColumn(SALE_YEAR, year)
             .sortWithinPartitions(SALE_YEAR, "dimstoreid"),
             f"{root}/fact_salesactual", SALE_YEAR),
        ]
        for f in [pool.submit(_write, df, path, part) for df, path, part in writes]:
            f.result()
        first["addresses"].result()
    wh = Warehouse.open(spark, root, calendar, counts)
    _write(facts.rejected_sales_lines(wh.fact_salesactual), f"{root}/rejects/sales_lines")
    return wh


def table_row_counts(wh: Warehouse) -> DataFrame:
    """One row per written table with its row count (Unknown members included)."""
    counts = [
        wh.tables[t].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
        for t in TABLES
    ]
    return reduce(DataFrame.unionByName, counts)


TABLE_COMMENTS = {
    "dim_location": "Distinct five-part addresses of customers, stores and resellers",
    "dim_store": "Stores at a known location, named Store Number <n>",
    "dim_reseller": "Resellers at a known location",
    "dim_customer": "Distinct customer records at a known location",
    "dim_channel": "Sales channels with their category",
    "dim_product": "Products with type, category and unit profit measures",
    "dim_date": "Day calendar with holiday, week and fiscal attributes",
    "fact_productsalestarget": "Yearly unit targets per product, keyed to 1 January",
    "fact_srcsalestarget": "Yearly sales-amount targets per store, reseller and channel",
    "fact_salesactual": "One row per sales line with a header, partitioned by sale year",
}


def drop_views(spark: SparkSession) -> None:
    """Drop the published ``v_<table>`` views."""
    for table in TABLES:
        spark.catalog.dropTempView(f"v_{table}")


def publish_views(wh: Warehouse) -> list[str]:
    """Create or replace one view per table, exposing every row and every declared column."""
    names = []
    for table in TABLES:
        df = wh.tables[table]
        view = f"v_{table}"
        df.select(*df.columns).createOrReplaceTempView(view)
        names.append(view)
    return names
