"""Fact builds: yearly product targets, yearly seller targets, sales lines.

Every dimension lookup is a left join, so no source row is lost to a missing
member: a miss (or a null id) gets the Unknown key -1, and an id matching
several members yields one row per member. Sale dates need no join at all:
the calendar is a pure function of the date, so the date key is computed from
the parsed date and checked against the calendar's range.

The sales fact resolves the header-level keys (date, channel, store,
reseller, customer, location) on the headers, which are several times fewer
than the lines, before the one large-to-large join of lines to headers.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import dates as D
from starmart.functions.names import normalize_channel_name, store_label
from starmart.operators.keys import UNKNOWN_KEY, lookup_key
from starmart.plans.calendar import DEFAULT_CALENDAR, CalendarSpec

FACT_SALES_COLUMNS = [
    "dimproductid", "dimstoreid", "dimresellerid", "dimcustomerid", "dimchannelid", "dimsaledateid",
    "dimlocationid", "salesheaderid", "salesdetailid", "salesamount", "salesquantity", "saleunitprice",
    "saleextendedcost", "saletotalprofit",
]


@dataclass(frozen=True)
class LookupPlan:
    """Which dimensions are small enough to broadcast to every task.

    The warehouse fills this from the written dimensions' row counts; a
    dimension that is not broadcast is joined by shuffle, with adaptive
    execution free to switch to a broadcast when the runtime size allows.
    """

    product: bool = True
    store: bool = True
    reseller: bool = True
    customer: bool = False
    channel: bool = True


def target_date_key(year: Column, spec: CalendarSpec = DEFAULT_CALENDAR) -> Column:
    """Key of 1 January of ``year`` when that day is in the calendar, else -1."""
    years = spec.first_day_of_years()
    return F.when(year.isin(*years), (year * 10000 + 101).cast("int")).otherwise(F.lit(UNKNOWN_KEY)).cast("int")


def build_fact_product_sales_target(targets: DataFrame, dim_product: DataFrame,
                                    spec: CalendarSpec = DEFAULT_CALENDAR,
                                    broadcast_product: bool = True) -> DataFrame:
    """Yearly unit targets keyed to the product member and 1 January of the year.

    Rows without a target quantity are left out (see ``rejected_product_targets``).
    """
    rows = targets.filter(F.col("sales_quantity_target").isNotNull())
    keyed = lookup_key(rows, dim_product.filter(F.col("dimproductid") != UNKNOWN_KEY), "product_id",
                       "productid", "dimproductid", "dimproductid", broadcast=broadcast_product)
    return keyed.select(
        "dimproductid",
        target_date_key(F.col("year"), spec).alias("dimtargetdateid"),
        F.col("sales_quantity_target").alias("producttargetsalesquantity"),
    )


def rejected_product_targets(targets: DataFrame) -> DataFrame:
    return targets.filter(F.col("sales_quantity_target").isNull()).withColumn(
        "reason", F.lit("null target quantity")
    )


def build_fact_seller_sales_target(targets: DataFrame, dim_store: DataFrame, dim_reseller: DataFrame,
                                   dim_channel: DataFrame, spec: CalendarSpec = DEFAULT_CALENDAR,
                                   store_labels: Mapping[str, str] | None = None,
                                   any_store_number: bool = False, plan: LookupPlan = LookupPlan(),
                                   label: Column | None = None) -> DataFrame:
    """Yearly sales-amount targets resolved to store, reseller, channel and year.

    The one target name is tried as a reseller name (exactly) and,
    independently, as a store label; the channel matches when both names,
    lower-cased without hyphens, are equal. A row yields one fact row per
    combination of matches, -1 standing for a lookup that found nothing. Rows
    without an amount are left out (see ``rejected_seller_targets``).
    ``any_store_number`` reads the number of every 'Store Number N' label
    instead of only the labels in ``store_labels``. ``label``, a column over
    the targets, gives the store number text itself.
    """
    if label is None:
        label = store_label(F.col("target_name"), store_labels, corrected=any_store_number)
    rows = targets.filter(F.col("target_sales_amount").isNotNull()).select(
        "year",
        "target_sales_amount",
        "target_name",
        normalize_channel_name(F.col("channel_name")).alias("_channel_norm"),
        label.alias("_store_label"),
    )
    channels = dim_channel.filter(F.col("dimchannelid") != UNKNOWN_KEY).withColumn(
        "_norm", normalize_channel_name(F.col("channelname"))
    )
    stores = dim_store.filter(F.col("dimstoreid") != UNKNOWN_KEY).withColumn(
        "_number_text", F.col("storenumber").cast("string")
    )
    resellers = dim_reseller.filter(F.col("dimresellerid") != UNKNOWN_KEY)
    keyed = lookup_key(rows, channels, "_channel_norm", "_norm", "dimchannelid", "dimchannelid",
                       broadcast=plan.channel)
    keyed = lookup_key(keyed, resellers, "target_name", "resellername", "dimresellerid", "dimresellerid",
                       broadcast=plan.reseller)
    keyed = lookup_key(keyed, stores, "_store_label", "_number_text", "dimstoreid", "dimstoreid", broadcast=plan.store)
    return keyed.select(
        "dimstoreid",
        "dimresellerid",
        "dimchannelid",
        target_date_key(F.col("year"), spec).alias("dimtargetdateid"),
        F.col("target_sales_amount").cast("double").alias("salestargetamount"),
    )


def rejected_seller_targets(targets: DataFrame) -> DataFrame:
    return targets.filter(F.col("target_sales_amount").isNull()).withColumn(
        "reason", F.lit("null target amount")
    )


def known(dim: DataFrame, key: str) -> DataFrame:
    """The members of ``dim``, without its Unknown row."""
    return dim.filter(F.col(key) != UNKNOWN_KEY)


def resolved_headers(header: DataFrame, dim_store: DataFrame, dim_reseller: DataFrame,
                     dim_customer: DataFrame, dim_channel: DataFrame,
                     spec: CalendarSpec = DEFAULT_CALENDAR, plan: LookupPlan = LookupPlan()) -> DataFrame:
    """Header rows with their date, channel, store, reseller, customer and location keys."""
    parsed = header.select(
        "sales_header", "channel_id", "store_id", "customer_id", "reseller_id",
        D.parse_sale_date("date").alias("_sale_date"),
    )
    h = parsed.select(
        "sales_header", "channel_id", "store_id", "customer_id", "reseller_id",
        D.in_range_key("_sale_date", spec.start, spec.end).alias("dimsaledateid"),
    )
    h = lookup_key(h, known(dim_channel, "dimchannelid"), "channel_id", "channelid", "dimchannelid",
                   "dimchannelid", broadcast=plan.channel)
    h = lookup_key(h, known(dim_store, "dimstoreid"), "store_id", "sourcestoreid", "dimstoreid", "dimstoreid",
                   broadcast=plan.store, split_nulls=not plan.store, carry={"dimlocationid": "_store_loc"})
    h = lookup_key(h, known(dim_reseller, "dimresellerid"), "reseller_id", "resellerid", "dimresellerid",
                   "dimresellerid", broadcast=plan.reseller, split_nulls=not plan.reseller,
                   carry={"dimlocationid": "_reseller_loc"})
    h = lookup_key(h, known(dim_customer, "dimcustomerid"), "customer_id", "customerid", "dimcustomerid",
                   "dimcustomerid", broadcast=plan.customer, split_nulls=not plan.customer,
                   carry={"dimlocationid": "_customer_loc"})
    location = F.coalesce("_store_loc", "_reseller_loc", "_customer_loc", F.lit(UNKNOWN_KEY))
    return h.select(
        "sales_header", "dimstoreid", "dimresellerid", "dimcustomerid", "dimchannelid", "dimsaledateid",
        location.alias("dimlocationid"),
    )


def build_fact_sales_actual(detail: DataFrame, header: DataFrame, dim_product: DataFrame,
                            dim_store: DataFrame, dim_reseller: DataFrame, dim_customer: DataFrame,
                            dim_channel: DataFrame, spec: CalendarSpec = DEFAULT_CALENDAR,
                            plan: LookupPlan = LookupPlan(), tasks: int | None = None) -> DataFrame:
    """One row per (line, header) pair with equal header id, seven keys and measures.

    ``tasks`` is the number of partitions in which lines and headers meet; without it the session's settings decide.

    salesamount is the line amount rounded half away from zero; unit price
    = amount / quantity (null for quantity 0); extended cost = product cost
    * quantity (null without a product or cost); profit = amount - extended
    cost, all from the unrounded amount.
    """
    lines = detail.select("sales_detail_id", "sales_header", "product_id", "sales_quantity", "sales_amount")
    heads = resolved_headers(header, dim_store, dim_reseller, dim_customer, dim_channel, spec, plan)

    def with_product(rows: DataFrame) -> DataFrame:
        return lookup_key(rows, known(dim_product, "dimproductid"), "product_id", "productid", "dimproductid", "dimproductid",
                          broadcast=plan.product, split_nulls=not plan.product, carry={"productcost": "_cost"})

    if not plan.product:
        lines = with_product(lines)
    if tasks:
        lines, heads = lines.repartition(tasks, "sales_header"), heads.repartition(tasks, "sales_header")
    joined = lines.join(heads, "sales_header", "inner")
    if plan.product:  # once lines and headers have met, so that product keys and costs needn't be shuffled
        joined = with_product(joined)
    amount, quantity = F.col("sales_amount"), F.col("sales_quantity")
    extended_cost = F.col("_cost") * quantity
    return joined.select(
        "dimproductid", "dimstoreid", "dimresellerid", "dimcustomerid", "dimchannelid", "dimsaledateid",
        "dimlocationid",
        F.col("sales_header").alias("salesheaderid"),
        F.col("sales_detail_id").alias("salesdetailid"),
        F.round(amount, 0).cast("long").alias("salesamount"),
        quantity.alias("salesquantity"),
        F.when(quantity != 0, amount / quantity).alias("saleunitprice"),
        extended_cost.alias("saleextendedcost"),
        (amount - extended_cost).alias("saletotalprofit"),
    )


def rejected_sales_lines(fact: DataFrame) -> DataFrame:
    """Fact rows whose unit price or extended cost is null, with the reason."""
    reason = F.when(F.col("saleunitprice").isNull() & F.col("saleextendedcost").isNull(),
                    "null unit price and cost").when(F.col("saleunitprice").isNull(), "null unit price") \
        .otherwise("null extended cost")
    return fact.filter(F.col("saleunitprice").isNull() | F.col("saleextendedcost").isNull()).withColumn(
        "reason", reason
    )


def target_channel_resolution(targets: DataFrame, dim_channel: DataFrame) -> DataFrame:
    """How each channel spelling of the target feed resolves: one row per spelling.

    Columns: channel_name, normalized, channel_id (-1 when no member matches)
    and target_rows.
    """
    spellings = targets.groupBy("channel_name").agg(F.count(F.lit(1)).alias("target_rows")).withColumn(
        "normalized", normalize_channel_name(F.col("channel_name")))
    members = known(dim_channel, "dimchannelid").select(
        normalize_channel_name(F.col("channelname")).alias("_norm"), F.col("channelid").alias("channel_id")).groupBy("_norm").agg(
        F.min("channel_id").alias("channel_id"))  # names that normalize alike resolve to the first channel
    joined = spellings.join(members, spellings["normalized"] == members["_norm"], "left")
    return joined.select("channel_name", "normalized",
                         F.coalesce("channel_id", F.lit(UNKNOWN_KEY)).alias("channel_id"), "target_rows")


def target_store_resolution(targets: DataFrame, dim_store: DataFrame,
                            labels: Mapping[str, str] | None = None) -> DataFrame:
    """How each target name resolves to store members: one row per name.

    Columns: target_name, label (the store number text the name stands for),
    matched_stores (members whose number equals the label) and target_rows.
    """
    names = targets.groupBy("target_name").agg(F.count(F.lit(1)).alias("target_rows")).withColumn(
        "label", store_label(F.col("target_name"), labels))
    per_number = known(dim_store, "dimstoreid").groupBy(
        F.col("storenumber").cast("string").alias("_number")).agg(F.count(F.lit(1)).alias("_stores"))
    joined = names.join(per_number, names["label"] == per_number["_number"], "left")
    return joined.select("target_name", "label", F.coalesce("_stores", F.lit(0)).alias("matched_stores"),
                         "target_rows")
