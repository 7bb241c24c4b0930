"""Streaming maintenance of the sales fact and of daily store totals.

Lines and headers arrive in any order. All that have arrived are kept in tables by range
of header id. Each batch joins its lines to the headers received so far and its headers to
the lines received before, which yields every pair exactly once, when the later of the two arrives; it reads only
the ranges that it has rows in, and of earlier rows only the ids unless they are met again. There is no join state in
memory, and no line waits too long.

Daily store totals read the appended fact files as a stream (the sink's
metadata log tells them which files are committed). Each micro-batch adds
its own totals to the previous snapshot and writes the next one; the totals
are bounded by stores times calendar days, not by the number of lines, and a
replayed batch rewrites the same snapshot from the same predecessor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import key_to_date
from starmart.operators.keys import UNKNOWN_KEY
from starmart.plans import facts
from starmart.plans.warehouse import BROADCAST_MAX_ROWS, Warehouse
from starmart.schemas import STAGING_SCHEMAS
from starmart.session import copy_path, deleting_copies, folder_names, path_exists
from starmart.sources.received_sales import HEADERS, HEADERS_PER_RANGE, LINES, ReceivedSales
from starmart.streaming.file_loads import FeedSource, feed_stream

FACT_SCHEMA_DDL = (
    "dimproductid bigint, dimstoreid bigint, dimresellerid bigint, dimcustomerid bigint, dimchannelid bigint, "
    "dimsaledateid int, dimlocationid bigint, salesheaderid bigint, salesdetailid bigint, salesamount bigint, "
    "salesquantity bigint, saleunitprice double, saleextendedcost double, saletotalprofit double, load bigint"
)


def lookup_plan(wh: Warehouse) -> facts.LookupPlan:
    def small(name: str) -> bool:
        return wh.count(name) <= BROADCAST_MAX_ROWS

    return facts.LookupPlan(product=small("dim_product"), store=small("dim_store"),
                            reseller=small("dim_reseller"), customer=small("dim_customer"),
                            channel=small("dim_channel"))


def append_arrivals(received: ReceivedSales, load: int, lines: DataFrame, headers: DataFrame, wh: Warehouse, target: str) -> None:
    """Append the sales that the lines and headers of one load complete, as ``target``/load=<load>.

    Loads have ascending numbers. A repeated load changes nothing: what it wrote before stays as it is.
    """
    spark, folder = received.spark, f"{target}/load={load}"
    if path_exists(spark, f"{folder}/_SUCCESS"):
        return
    received.add(load, lines, headers)
    plan, ranges = lookup_plan(wh), {feed: received.ranges(feed, load) for feed in (LINES, HEADERS)}

    def arrived(feed: str) -> DataFrame:
        return received.read(feed, ranges[feed]).filter(F.col("load") == load)

    def completed(new: str, other: str) -> tuple[DataFrame, DataFrame]:
        """The other feed's earlier rows that belong to this load's rows of one feed, and the header ids of those.

        Ids are compared first, as most transactions arrive whole: only the few rows that are met again are read in full.
        """
        earlier = received.read(other, ranges[new]).filter(F.col("load") < load)
        path = copy_path(spark, "met-headers")
        arrived(new).select("sales_header").distinct().join(
            earlier.select("sales_header").distinct(), "sales_header", "left_semi").write.parquet(path)
        met = spark.read.schema("sales_header bigint").parquet(path)
        met = F.broadcast(met) if met.count() <= BROADCAST_MAX_ROWS else met
        return earlier.join(met, "sales_header", "left_semi"), met

    def sales(lines: DataFrame, headers: DataFrame) -> DataFrame:
        return facts.build_fact_sales_actual(lines, headers, wh.dim_product, wh.dim_store, wh.dim_reseller, wh.dim_customer,
                                             wh.dim_channel, wh.calendar, plan)

    with deleting_copies(spark):
        earlier_headers, _ = completed(LINES, HEADERS)
        earlier_lines, met = completed(HEADERS, LINES)
        sales(arrived(LINES), arrived(HEADERS).unionByName(earlier_headers)).unionByName(
            sales(earlier_lines, arrived(HEADERS).join(met, "sales_header", "left_semi"))).write.mode("overwrite").parquet(folder)


def append_sales_fact(spark: SparkSession, lines: FeedSource, headers: FeedSource, wh: Warehouse,
                      target: str, checkpoint: str, headers_per_range: int = HEADERS_PER_RANGE) -> None:
    """Append the fact rows of all newly arrived lines and headers to ``target``, then return.

    ``checkpoint`` must stay with ``target``: it records the files read and holds the lines and headers received.
    """
    received = ReceivedSales(spark, f"{checkpoint}/received", headers_per_range)
    feeds = {LINES: lines, HEADERS: headers}

    def arriving(feed: str) -> DataFrame:
        """The feed's rows, each in a column named after the feed, so that both feeds fit one stream."""
        return feed_stream(spark, feeds[feed]).select(*[
            F.struct(*STAGING_SCHEMAS[name].fieldNames()).alias(name) if name == feed
            else F.lit(None).cast(STAGING_SCHEMAS[name]).alias(name) for name in feeds])

    def append(batch: DataFrame, batch_id: int) -> None:
        new_lines, new_headers = (batch.filter(F.col(feed).isNotNull()).select(f"{feed}.*") for feed in feeds)
        append_arrivals(received, batch_id, new_lines, new_headers, wh, target)

    query = (
        arriving(LINES).unionByName(arriving(HEADERS))
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(append)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def store_daily_totals(fact: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Lines, units and amount per known store name and sale date (batch or stream)."""
    stores = F.broadcast(dim_store.select("dimstoreid", F.col("storename").alias("store_name")))
    dated = fact.filter((F.col("dimstoreid") != UNKNOWN_KEY) & (F.col("dimsaledateid") != UNKNOWN_KEY))
    return dated.join(stores, "dimstoreid").groupBy("store_name", key_to_date("dimsaledateid").alias("sale_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("salesquantity").alias("total_quantity"),
        F.sum("salesamount").alias("total_amount"),
    )


def maintain_store_daily_totals(spark: SparkSession, fact_path: str, wh: Warehouse, target: str,
                                checkpoint: str) -> None:
    """Fold newly appended fact files into the running daily totals under ``target``.

    Each micro-batch totals its own rows and adds them to the previous
    batch's snapshot, writing snapshot ``batch_id``. The totals are bounded by
    stores times days, so they need no state store; a batch replayed after a
    failure rebuilds the same snapshot from the same predecessor, so nothing
    is counted twice. Rows count towards their sale date however late they
    arrive.
    """
    fact = spark.readStream.schema(FACT_SCHEMA_DDL).parquet(fact_path)
    stores = wh.dim_store

    def fold(batch: DataFrame, batch_id: int) -> None:
        increment = store_daily_totals(batch, stores)
        previous = _snapshot(spark, target, batch_id - 1, increment.schema)
        if previous is not None:
            increment = previous.unionByName(increment).groupBy("store_name", "sale_date").agg(
                F.sum("lines").alias("lines"),
                F.sum("total_quantity").alias("total_quantity"),
                F.sum("total_amount").alias("total_amount"),
            )
        increment.write.mode("overwrite").parquet(f"{target}/snapshot={batch_id:012d}")

    query = (
        fact.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(fold)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _snapshot(spark: SparkSession, target: str, batch_id: int, schema) -> DataFrame | None:
    """Snapshot ``batch_id`` of the daily totals (possibly empty); None before the first batch.

    Batch ids are consecutive, so every batch after the first must find its
    predecessor; a missing one fails the batch rather than dropping totals.
    """
    if batch_id < 0:
        return None
    path = f"{target}/snapshot={batch_id:012d}"
    if not path_exists(spark, path):
        raise RuntimeError(f"daily totals snapshot {path} is missing")
    return spark.read.schema(schema).parquet(path)


def latest_snapshot(spark: SparkSession, target: str) -> DataFrame:
    """The most recent snapshot written by ``maintain_store_daily_totals``; only its files are opened."""
    return spark.read.parquet(f"{target}/{max(folder_names(spark, target, 'snapshot='))}")
