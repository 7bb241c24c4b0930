"""A warehouse that grows load by load.

Each load brings the new rows of the feeds. Dimensions only gain members: their
rows are never written again, so members keep their keys, and only new ones are numbered. The
sales fact is corrected where something changed: in the ranges of transactions that received a line or a header, or that
name a member who has just arrived. All other files stay as they are.

After every load the tables equal a full build over all rows received, apart from
the numbering of the keys.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import key_year
from starmart.operators.keys import UNKNOWN_KEY, assign_surrogate_keys, unknown_member
from starmart.plans import dimensions as dims
from starmart.plans import facts
from starmart.plans.calendar import DEFAULT_CALENDAR, CalendarSpec, build_dim_date
from starmart.plans.warehouse import BROADCAST_MAX_ROWS, SALE_YEAR, TABLES, Warehouse
from starmart.session import deleting_copies
from starmart.sources.received_sales import HEADERS, HEADERS_PER_RANGE, LINES, RANGE, ReceivedSales

#: Small feeds whose earlier rows matter again when a row they refer to arrives, or one that refers to them.
KEPT_FEEDS = ("stage_channel", "stage_channel_category", "stage_product", "stage_product_type", "stage_product_category",
              "stage_target_data_channel", "stage_target_data_product")

#: How transactions and lines name their parties: dimension, its id column, the feed's column.
HEADER_PARTIES = (("dim_channel", "channelid", "channel_id"), ("dim_store", "sourcestoreid", "store_id"),
                  ("dim_reseller", "resellerid", "reseller_id"), ("dim_customer", "customerid", "customer_id"))
LINE_PARTIES = (("dim_product", "productid", "product_id"),)


@dataclass
class GrowingWarehouse:
    """The warehouse under ``root`` and the feed rows that it keeps there."""

    spark: SparkSession
    root: str
    calendar: CalendarSpec = DEFAULT_CALENDAR
    store_labels: dict[str, str] | None = None
    headers_per_range: int = HEADERS_PER_RANGE
    parallelism: int = 4

    def __post_init__(self) -> None:
        self.sales = ReceivedSales(self.spark, f"{self.root}/received", self.headers_per_range)

    def load(self, number: int, arrived: Mapping[str, DataFrame]) -> Warehouse:
        """Bring all ten tables up to date with the rows that ``arrived`` in each feed.

        Loads are numbered from 1 in their order. The last one may be repeated, for instance after a failure: it
        then replaces what it wrote and changes nothing else.
        """
        with ThreadPoolExecutor(self.parallelism) as pool:  # most jobs of a load are small
            def together(*jobs: Callable[[], None]) -> None:
                for running in [pool.submit(job) for job in jobs]:
                    running.result()

            together(lambda: self.sales.add(number, arrived[LINES], arrived[HEADERS]), *[partial(
                arrived[feed].write.mode("overwrite").parquet, f"{self.root}/received/{feed}/load={number}") for feed in KEPT_FEEDS])
            self._grow_dimensions(number, arrived, together)
            wh = self.tables(number, dims.MEMBER_ORDER)
            plan = facts.LookupPlan(**{name.removeprefix("dim_"): wh.count(name) <= BROADCAST_MAX_ROWS
                                       for name in ("dim_product", "dim_store", "dim_reseller", "dim_customer", "dim_channel")})
            product_targets = facts.build_fact_product_sales_target(
                self._kept("stage_target_data_product"), wh.dim_product, self.calendar, plan.product)
            seller_targets = facts.build_fact_seller_sales_target(
                self._kept("stage_target_data_channel"), wh.dim_store, wh.dim_reseller, wh.dim_channel, self.calendar,
                self.store_labels, plan=plan)
            together(
                lambda: self._correct_sales(number, wh, plan),
                lambda: product_targets.write.mode("overwrite").parquet(f"{self.root}/fact_productsalestarget/load={number}"),
                lambda: seller_targets.write.mode("overwrite").parquet(f"{self.root}/fact_srcsalestarget/load={number}"))
        return self.tables(number)

    def tables(self, number: int, names=TABLES) -> Warehouse:
        """The tables after load ``number``, the last one."""
        wh = Warehouse(self.spark, self.root, self.calendar)
        for name in names:
            if name == "fact_salesactual":
                rows = self.spark.read.parquet(f"{self.root}/{name}").drop(RANGE)
                wh.tables["fact_salesactual_partitioned"] = rows
                wh.tables[name] = rows.select(*facts.FACT_SALES_COLUMNS)
            elif name.startswith("fact_"):
                wh.tables[name] = self.spark.read.parquet(f"{self.root}/{name}/load={number}")
            elif name == "dim_date":
                wh.tables[name] = self.spark.read.parquet(f"{self.root}/{name}")
            else:
                wh.tables[name] = self._members(name).filter(F.col("load") <= number).drop("load")
        return wh

    def _kept(self, feed: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/received/{feed}").drop("load")

    def _members(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}")

    def _grow_dimensions(self, number: int, arrived: Mapping[str, DataFrame], together: Callable[..., None]) -> None:
        customer, store, reseller = (arrived[f"stage_{party}"] for party in ("customer", "store", "reseller"))

        def earlier(name: str) -> DataFrame | None:
            if number == 1:
                return None
            key, _ = dims.MEMBER_ORDER[name]
            return self._members(name).filter((F.col("load") < number) & (F.col(key) != UNKNOWN_KEY)).drop("load", key)

        def new(name: str, members: DataFrame, repeats_count: bool = False) -> DataFrame:
            before = earlier(name)
            if before is None:
                return members
            before = before.select(*members.columns)
            return members.exceptAll(before) if repeats_count else members.subtract(before)

        # Addresses and customers are distinct records, so only those that came before are left out. Stores and resellers are
        # members row by row. Channels and products may also become members because their category or type arrived.
        together(
            lambda: self._append(number, "dim_location", new("dim_location", dims.location_members(customer, store, reseller))),
            lambda: self._append(number, "dim_channel", new("dim_channel", dims.channel_members(
                self._kept("stage_channel"), self._kept("stage_channel_category")), repeats_count=True)),
            lambda: self._append(number, "dim_product", new("dim_product", dims.product_members(
                *(self._kept(f"stage_{feed}") for feed in ("product", "product_type", "product_category"))), repeats_count=True)),
            *[lambda: build_dim_date(self.spark, self.calendar).write.mode("overwrite").parquet(f"{self.root}/dim_date")][number - 1:])
        located = self.tables(number, ["dim_location"])
        small = located.count("dim_location") <= BROADCAST_MAX_ROWS
        location = located.dim_location
        together(
            lambda: self._append(number, "dim_store", dims.store_members(store, location, small)),
            lambda: self._append(number, "dim_reseller", dims.reseller_members(reseller, location, small)),
            lambda: self._append(number, "dim_customer", new("dim_customer", dims.customer_members(customer, location, small))))

    def _append(self, number: int, name: str, members: DataFrame) -> None:
        """Number new members after all earlier ones and write them beside those."""
        key, order = dims.MEMBER_ORDER[name]
        with deleting_copies(self.spark):
            numbered = assign_surrogate_keys(members, key, order)
            if number == 1:
                numbered = numbered.unionByName(unknown_member(numbered))
            else:
                highest = self._members(name).filter(F.col("load") < number).agg(F.max(key)).first()[0]
                numbered = numbered.withColumn(key, F.col(key) + F.lit(max(highest, 0)))
            numbered.write.mode("overwrite").parquet(f"{self.root}/{name}/load={number}")

    def _named_ranges(self, number: int, feed: str, parties) -> set[int]:
        """The ranges with earlier rows that name a member of this load."""
        named, members = [], None
        for name, member_id, column in parties:
            ids = self._members(name).filter((F.col("load") == number) & (F.col(dims.MEMBER_ORDER[name][0]) != UNKNOWN_KEY)).select(
                F.lit(column).alias("party"), F.col(member_id).cast("string").alias("id")).distinct()
            members = ids if members is None else members.union(ids)
            named.append(F.struct(F.lit(column).alias("party"), F.col(column).cast("string").alias("id")))
        rows = self.sales.read(feed).filter(F.col("load") < number).select(RANGE, F.inline(F.array(*named))).filter("id is not null").distinct()
        return {r[0] for r in rows.join(members, ["party", "id"], "left_semi").select(RANGE).distinct().collect()}

    def _correct_sales(self, number: int, wh: Warehouse, plan: facts.LookupPlan) -> None:
        """Write the fact anew for every range in which the load may have changed a row.

        Rows only ever gain keys or company, so each partition that had rows has some again and is replaced whole.
        """
        touched = self.sales.ranges(LINES, number) | self.sales.ranges(HEADERS, number)
        if number > 1:
            touched |= self._named_ranges(number, HEADERS, HEADER_PARTIES) | self._named_ranges(number, LINES, LINE_PARTIES)
        rows = facts.build_fact_sales_actual(
            self.sales.read(LINES, touched), self.sales.read(HEADERS, touched), wh.dim_product, wh.dim_store, wh.dim_reseller,
            wh.dim_customer, wh.dim_channel, self.calendar, plan)
        year = F.coalesce(key_year(F.col("dimsaledateid")), F.lit(-1))
        (rows.withColumn(SALE_YEAR, year).withColumn(RANGE, self.sales.range_of("salesheaderid"))
         .sortWithinPartitions(SALE_YEAR, RANGE, "dimstoreid")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(SALE_YEAR, RANGE)
         .parquet(f"{self.root}/fact_salesactual"))
