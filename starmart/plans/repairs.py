"""References that miss their member only by spelling, and the facts loaded with them repaired.

Two texts are alike if they are equal in lower case without spaces and hyphens. A value
that matches no member is repaired if exactly one member text is like it. Values with
several such members stay as they are: nothing says which one is meant.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import key_year
from starmart.functions.names import normalize_channel_name, store_label
from starmart.operators.keys import lookup_key
from starmart.plans import facts
from starmart.plans.warehouse import BROADCAST_MAX_ROWS, SALE_YEAR, Warehouse


def loose_form(text: Column) -> Column:
    """The text in lower case without spaces and hyphens."""
    return F.translate(F.lower(text), " -", "")


def _values(feed: DataFrame, column: str) -> DataFrame:
    """Each value of a column once, with the number of rows that carry it."""
    return feed.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("row_count"))


def _without(values: DataFrame, members: DataFrame, value: Column, member: Column) -> DataFrame:
    """The values that match no member."""
    return values.withColumn("_form", value).join(members.select(member.alias("_form")), "_form", "left_anti").drop("_form")


def _matched_by_spelling(column: str, values: DataFrame, names: DataFrame) -> DataFrame:
    """``values`` with the number of different ``names`` like them, and the name if it is the only one."""
    forms = names.toDF("name").filter(F.col("name").isNotNull()).distinct().groupBy(loose_form(F.col("name")).alias("_form")).agg(
        F.count(F.lit(1)).alias("candidates"), F.min("name").alias("name"))
    return values.withColumn("_form", loose_form(F.col("value"))).join(forms, "_form", "left").select(
        F.lit(column).alias("column_name"), "value", "row_count", F.coalesce("candidates", F.lit(0)).alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("name")).alias("member"))


def unknown_references(wh: Warehouse, feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Every value by which a sale or a target names no customer, reseller, channel or store, and the member it probably means."""
    header, targets = feeds["stage_sales_header"], feeds["stage_target_data_channel"]
    customers, resellers = facts.known(wh.dim_customer, "dimcustomerid"), facts.known(wh.dim_reseller, "dimresellerid")
    channels, stores = facts.known(wh.dim_channel, "dimchannelid"), facts.known(wh.dim_store, "dimstoreid")
    value = F.col("value")
    target_names = _without(_values(targets, "target_name"), stores, store_label(value), F.col("storenumber").cast("string"))
    return reduce(DataFrame.unionByName, [
        _matched_by_spelling("customer_id", _without(_values(header, "customer_id"), customers, value, F.col("customerid")),
                             customers.select("customerid")),
        _matched_by_spelling("reseller_id", _without(_values(header, "reseller_id"), resellers, value, F.col("resellerid")),
                             resellers.select("resellerid")),
        _matched_by_spelling("channel_name", _without(_values(targets, "channel_name"), channels, normalize_channel_name(value),
                                                      normalize_channel_name(F.col("channelname"))), channels.select("channelname")),
        _matched_by_spelling("target_name", _without(target_names, resellers, value, F.col("resellername")),
                             stores.select("storename").union(resellers.select("resellername"))),
    ])


def repaired(feed: DataFrame, repairs: DataFrame, column: str) -> DataFrame:
    """The feed with the member in place of each repaired value; ``<column>_repaired`` tells where."""
    found = repairs.filter((F.col("column_name") == column) & F.col("member").isNotNull())
    small = found.count() <= BROADCAST_MAX_ROWS
    looked_up = lookup_key(feed, found, column, "value", "candidates", "_found", broadcast=small, split_nulls=not small,
                           carry={"member": "_member"})
    return looked_up.withColumns({
        column: F.coalesce("_member", column), f"{column}_repaired": F.col("_member").isNotNull()}).drop("_found", "_member")


def load_repaired_facts(wh: Warehouse, feeds: Mapping[str, DataFrame], repairs: DataFrame, root: str) -> Warehouse:
    """Write the sales fact and the seller target fact with repaired references under ``root``.

    ``repairs`` is the written table of ``unknown_references``. Returns the warehouse with these facts in place of its own.
    """
    plan = facts.LookupPlan(**{d: wh.count(f"dim_{d}") <= BROADCAST_MAX_ROWS for d in ("product", "store", "reseller", "customer", "channel")})
    headers = repaired(repaired(feeds["stage_sales_header"], repairs, "customer_id"), repairs, "reseller_id")
    sales = facts.build_fact_sales_actual(feeds["stage_sales_detail"], headers, wh.dim_product, wh.dim_store, wh.dim_reseller,
                                          wh.dim_customer, wh.dim_channel, wh.calendar, plan)
    targets = repaired(repaired(feeds["stage_target_data_channel"], repairs, "channel_name"), repairs, "target_name")
    name = F.col("target_name")
    label = F.when(F.col("target_name_repaired"), store_label(name, corrected=True)).otherwise(store_label(name))
    seller_targets = facts.build_fact_seller_sales_target(
        targets, wh.dim_store, wh.dim_reseller, wh.dim_channel, wh.calendar, plan=plan, label=label)
    seller_targets.write.parquet(f"{root}/fact_srcsalestarget")
    sales.withColumn(SALE_YEAR, F.coalesce(key_year("dimsaledateid"), F.lit(-1))).sortWithinPartitions(SALE_YEAR, "dimstoreid").write.partitionBy(
        SALE_YEAR).parquet(f"{root}/fact_salesactual")
    sales = wh.spark.read.parquet(f"{root}/fact_salesactual")
    counts = {table: n for table, n in wh.row_counts.items() if table.startswith("dim_")}
    return replace(wh, row_counts=counts, memo={}, tables={
        **wh.tables, "fact_srcsalestarget": wh.spark.read.parquet(f"{root}/fact_srcsalestarget"),
        "fact_salesactual": sales.select(*facts.FACT_SALES_COLUMNS), "fact_salesactual_partitioned": sales})
