"""Further sales analyses over the star schema.

Customer, reseller, store, product and channel performance, target
attainment against realized sales, price realization, loss-making lines,
holiday and fiscal-week patterns, and the share of fact rows that fell back
to Unknown members. Like the reports, each is a function of an opened
``Warehouse`` returning a lazy DataFrame.

Aggregations run map-side first (partial aggregates), so a store or product
that carries a large share of all lines costs a shuffle of its partial sums,
not of its lines. Windows only ever run over already aggregated rows whose
partitions are bounded (days of a year, products of a store).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.measures import RATIO_SCALE, exact_mean, exact_sum, percent, ratio
from starmart.operators.keys import UNKNOWN_KEY
from starmart.plans.facts import FACT_SALES_COLUMNS, known, target_channel_resolution, target_date_key
from starmart.plans.reports import (
    channels, day_of_sale, dim, locations, products, resellers, sales, stores,
)
from starmart.plans.warehouse import BROADCAST_MAX_ROWS, SALE_YEAR, Warehouse

FACT_KEY_COLUMNS = [c for c in FACT_SALES_COLUMNS if c.startswith("dim")]


def _store_sales(wh: Warehouse) -> DataFrame:
    """Dated sales of known stores with the store's name and number."""
    return sales(wh).filter(F.col("dimstoreid") != UNKNOWN_KEY).join(stores(wh), "dimstoreid")


def _yearmonth(key: str = "dimsaledateid"):
    text = F.col(key).cast("string")
    return F.concat(F.substring(text, 1, 4), F.lit("-"), F.substring(text, 5, 2))


def _sale_date(key: str = "dimsaledateid"):
    return F.to_date(F.col(key).cast("string"), "yyyyMMdd")


# ---------------------------------------------------------------- parties


def customer_yearly_sales(wh: Warehouse) -> DataFrame:
    """Transactions, lines, units and amount per customer id and year."""
    customers = dim(wh, "dim_customer").select("dimcustomerid", F.col("customerid").alias("customer_id"))
    return (
        sales(wh).filter(F.col("dimcustomerid") != UNKNOWN_KEY)
        .groupBy("dimcustomerid", "year")
        .agg(
            F.count_distinct("salesheaderid").alias("headers"),
            F.count(F.lit(1)).alias("lines"),
            F.sum("salesquantity").alias("total_quantity"),
            F.sum("salesamount").alias("total_amount"),
        )
        .join(customers, "dimcustomerid")
        .groupBy("customer_id", "year")
        .agg(
            F.max("headers").alias("headers"),  # members with the same id share their transactions
            *[F.sum(c).alias(c) for c in ("lines", "total_quantity", "total_amount")],
        )
    )


def reseller_yearly_sales(wh: Warehouse) -> DataFrame:
    """Transactions, units, amount and realized profit per reseller and year."""
    return (
        sales(wh).filter(F.col("dimresellerid") != UNKNOWN_KEY)
        .join(resellers(wh), "dimresellerid")
        .groupBy("reseller_id", "reseller_name", "year")
        .agg(
            F.count_distinct("salesheaderid").alias("headers"),
            F.sum("salesquantity").alias("total_quantity"),
            F.sum("salesamount").alias("total_amount"),
            exact_sum("saletotalprofit").alias("total_profit"),
        )
    )


def new_customers_by_month(wh: Warehouse) -> DataFrame:
    """Customer ids by the month of their first purchase, with that month's amount.

    Months are keyed as integers (yyyymm) so both aggregations keep
    fixed-width buffers and run as hash aggregates.
    """
    customers = dim(wh, "dim_customer").select("dimcustomerid", F.col("customerid").alias("customer_id"))
    monthly = (
        sales(wh).filter(F.col("dimcustomerid") != UNKNOWN_KEY)
        .groupBy("dimcustomerid", (F.col("dimsaledateid") / 100).cast("int").alias("_month"))
        .agg(F.sum("salesamount").alias("_amount"))
        .join(customers, "dimcustomerid")
        .groupBy("customer_id", "_month")
        .agg(F.sum("_amount").alias("_amount"))
    )
    first = monthly.groupBy("customer_id").agg(
        F.min("_month").alias("_month"), F.min_by("_amount", "_month").alias("_amount"))
    per_month = first.groupBy("_month").agg(
        F.count(F.lit(1)).alias("new_customers"), F.sum("_amount").alias("first_month_amount"))
    month = F.col("_month").cast("string")
    return per_month.select(
        F.concat(F.substring(month, 1, 4), F.lit("-"), F.substring(month, 5, 2)).alias("yearmonth"),
        "new_customers", "first_month_amount",
    )


# Log2 of the buckets of a distinct-count sketch: 16 KB a group, about 0.8% error.
SKETCH_BITS = 14


def approx_distinct_customers_by_store_year(wh: Warehouse, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Estimated distinct customer ids per known store and year, from one pass over the sales.

    Lines are summed per store, customer member and year before the ids are
    looked up, so a frequent customer is one row in the join.
    """
    customers = dim(wh, "dim_customer").select("dimcustomerid", F.col("customerid").alias("customer_id"))
    buyers = sales(wh).filter((F.col("dimstoreid") != UNKNOWN_KEY) & (F.col("dimcustomerid") != UNKNOWN_KEY)).groupBy(
        "dimstoreid", "dimcustomerid", "year").agg(F.count(F.lit(1)).alias("_lines"))
    return buyers.join(customers, "dimcustomerid").join(stores(wh), "dimstoreid").groupBy("store_name", "year").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", sketch_bits)).cast("double").alias("approx_customers"),
        F.sum("_lines").alias("lines"))



def store_yearly_profit(wh: Warehouse) -> DataFrame:
    """Amount, extended cost, realized profit and margin per known store number and year."""
    return (
        _store_sales(wh)
        .groupBy("store_number", "store_name", "year")
        .agg(
            F.sum("salesamount").alias("total_amount"),
            exact_sum("saleextendedcost").alias("total_cost"),
            exact_sum("saletotalprofit").alias("total_profit"),
        )
        .withColumn("profit_percent", percent(F.col("total_profit"), F.col("total_amount")))
    )


def store_year_over_year(wh: Warehouse, base_year: int = 2013, next_year: int = 2014) -> DataFrame:
    """Amount and profit of each known store in two years, and the amount's growth."""
    rows = _store_sales(wh).filter(F.col(SALE_YEAR).isin(base_year, next_year))

    def in_year(year: int, c: str):
        return F.when(F.col("year") == year, F.col(c))

    totals = rows.groupBy("store_name").agg(
        F.coalesce(F.sum(in_year(base_year, "salesamount")), F.lit(0)).alias(f"amount_{base_year}"),
        F.coalesce(F.sum(in_year(next_year, "salesamount")), F.lit(0)).alias(f"amount_{next_year}"),
        F.coalesce(exact_sum(in_year(base_year, "saletotalprofit")), F.lit(0.0)).alias(f"profit_{base_year}"),
        F.coalesce(exact_sum(in_year(next_year, "saletotalprofit")), F.lit(0.0)).alias(f"profit_{next_year}"),
    )
    growth = percent(F.col(f"amount_{next_year}") - F.col(f"amount_{base_year}"), F.col(f"amount_{base_year}"))
    return totals.withColumn("growth_percent", growth)


def cumulative_store_sales(wh: Warehouse) -> DataFrame:
    """Daily amount of each known store with its running year-to-date total."""
    daily = _store_sales(wh).groupBy("store_name", "year", "dimsaledateid").agg(
        F.sum("salesamount").alias("day_amount")
    )
    ytd = Window.partitionBy("store_name", "year").orderBy("dimsaledateid").rowsBetween(
        Window.unboundedPreceding, 0)
    return daily.select(
        "store_name", _sale_date().alias("sale_date"), "day_amount",
        F.sum("day_amount").over(ytd).alias("ytd_amount"),
    )


def category_share_by_store(wh: Warehouse) -> DataFrame:
    """Each product category's share of every known store's yearly amount."""
    per_category = (
        _store_sales(wh)
        .join(products(wh), "dimproductid")
        .groupBy("store_name", "year", "product_category")
        .agg(F.sum("salesamount").alias("category_amount"))
    )
    store_year = Window.partitionBy("store_name", "year")
    return per_category.withColumn(
        "amount_share", ratio(F.col("category_amount"), F.sum("category_amount").over(store_year))
    )


def weekday_sales_all_stores(wh: Warehouse) -> DataFrame:
    """Units, amount and units per sale day by weekday, known store and year."""
    return (
        _store_sales(wh)
        .join(day_of_sale(wh, "day_name"), "dimsaledateid")
        .groupBy("store_name", "year", "day_name")
        .agg(
            F.sum("salesquantity").alias("total_quantity"),
            F.sum("salesamount").alias("total_amount"),
            F.count_distinct("dimsaledateid").alias("sale_days"),
        )
        .withColumn("quantity_per_day", ratio(F.col("total_quantity"), F.col("sale_days")))
    )


def top_products_by_store(wh: Warehouse, top: int = 5) -> DataFrame:
    """The ``top`` products by units of each known store and year (ties: lower product id first)."""
    units = (
        _store_sales(wh)
        .join(products(wh), "dimproductid")
        .groupBy("store_name", "year", "product_id", "product_name")
        .agg(F.sum("salesquantity").alias("units"))
    )
    rank = Window.partitionBy("store_name", "year").orderBy(F.desc_nulls_last("units"), "product_id")
    ranked = units.withColumn("product_rank", F.row_number().over(rank))
    return ranked.filter(F.col("product_rank") <= top).select(
        "store_name", "year", "product_rank", "product_id", "product_name", "units"
    )


# ------------------------------------------------------ products, channels


def product_yearly_profit(wh: Warehouse) -> DataFrame:
    """Units, amount and realized profit per product member and year (Unknown included)."""
    return (
        sales(wh)
        .join(products(wh), "dimproductid")
        .groupBy("product_id", "product_name", "product_category", "year")
        .agg(
            F.sum("salesquantity").alias("total_quantity"),
            F.sum("salesamount").alias("total_amount"),
            exact_sum("saletotalprofit").alias("total_profit"),
        )
    )


def price_realization(wh: Warehouse) -> DataFrame:
    """How realized unit prices of each known product compare with its list price."""
    rows = (
        wh.fact_salesactual
        .filter((F.col("dimproductid") != UNKNOWN_KEY) & (F.col("salesquantity") > 0)
                & F.col("saleunitprice").isNotNull())
        .join(products(wh), "dimproductid")
    )
    return rows.groupBy("product_id").agg(
        F.first("productretailprice").alias("list_price"),
        F.count(F.lit(1)).alias("lines"),
        exact_mean("saleunitprice").alias("avg_unit_price"),
        ratio(exact_sum(F.col("saleunitprice") * F.col("salesquantity"), RATIO_SCALE),
              F.sum("salesquantity")).alias("weighted_unit_price"),
        F.count_if(F.col("saleunitprice") < F.col("productretailprice")).alias("below_list_lines"),
    )


def approx_line_amount_quantiles(wh: Warehouse, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line amounts per product category."""
    q = F.percentile_approx("salesamount", [0.5, 0.9, 0.99], accuracy)
    return (
        wh.fact_salesactual.join(products(wh), "dimproductid")
        .groupBy("product_category")
        .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
        .select("product_category", "lines", *[F.col("_q")[i].cast("long").alias(n)
                                               for i, n in enumerate(["p50", "p90", "p99"])])
    )


def channel_category_yearly_sales(wh: Warehouse) -> DataFrame:
    """Amount and profit per channel category and year, with the category's share of the year."""
    per_category = (
        sales(wh)
        .join(channels(wh), "dimchannelid")
        .groupBy("channel_category", "year")
        .agg(F.sum("salesamount").alias("total_amount"), exact_sum("saletotalprofit").alias("total_profit"))
    )
    return per_category.withColumn(
        "amount_share", ratio(F.col("total_amount"), F.sum("total_amount").over(Window.partitionBy("year")))
    )


def monthly_sales_by_channel(wh: Warehouse) -> DataFrame:
    """Monthly amount, units, realized profit and lines per sales channel."""
    return (
        sales(wh)
        .join(channels(wh), "dimchannelid")
        .groupBy(_yearmonth().alias("yearmonth"), "channel_name", "channel_category")
        .agg(
            F.sum("salesamount").alias("total_amount"),
            F.sum("salesquantity").alias("total_quantity"),
            exact_sum("saletotalprofit").alias("total_profit"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def basket_size_by_channel(wh: Warehouse) -> DataFrame:
    """Lines and units per transaction, by channel and year."""
    baskets = (
        sales(wh)
        .join(channels(wh), "dimchannelid")
        .groupBy("channel_name", "year", "salesheaderid")
        .agg(F.count(F.lit(1)).alias("_lines"), F.sum("salesquantity").alias("_units"))
    )
    return baskets.groupBy("channel_name", "year").agg(
        F.count(F.lit(1)).alias("headers"),
        ratio(F.sum("_lines"), F.count(F.lit(1))).alias("avg_lines"),
        F.max("_lines").alias("max_lines"),
        ratio(F.sum("_units"), F.count(F.lit(1))).alias("avg_units"),
    )


def negative_profit_lines(wh: Warehouse) -> DataFrame:
    """Lines with negative realized profit per channel and year: count, returns and total loss."""
    return (
        sales(wh).filter(F.col("saletotalprofit") < 0)
        .join(channels(wh), "dimchannelid")
        .groupBy("channel_name", "year")
        .agg(
            F.count(F.lit(1)).alias("loss_lines"),
            F.count_if(F.col("salesquantity") < 0).alias("returns"),
            exact_sum("saletotalprofit").alias("total_loss"),
        )
    )


def _located_sales(wh: Warehouse) -> DataFrame:
    """Dated sales with the city, state and country of their location.

    With too many locations to broadcast, the few of stores and resellers, where
    most sales lie, still are; only sales at customers' addresses are shuffled.
    """
    rows, places = sales(wh), locations(wh)
    if max(wh.count(t) for t in ("dim_store", "dim_reseller")) > BROADCAST_MAX_ROWS or wh.count("dim_location") <= BROADCAST_MAX_ROWS:
        return rows.join(places, "dimlocationid")
    sellers = wh.dim_store.select("dimlocationid").union(wh.dim_reseller.select("dimlocationid")).distinct()
    near = F.broadcast(places.join(F.broadcast(sellers), "dimlocationid", "left_semi"))
    far = rows.join(F.broadcast(sellers), "dimlocationid", "left_anti")
    return rows.join(near, "dimlocationid").unionByName(far.join(places, "dimlocationid"))


def state_monthly_sales(wh: Warehouse) -> DataFrame:
    """Monthly amount, profit and transactions by the sale's location state and country."""
    return (
        _located_sales(wh)
        .groupBy("country", "state_province", _yearmonth().alias("yearmonth"))
        .agg(
            F.sum("salesamount").alias("total_amount"),
            exact_sum("saletotalprofit").alias("total_profit"),
            F.count_distinct("salesheaderid").alias("headers"),
        )
    )


# ---------------------------------------------------------------- calendar


def holiday_sales_comparison(wh: Warehouse) -> DataFrame:
    """Sales on US and company holidays against other days, per year."""
    return (
        sales(wh)
        .join(day_of_sale(wh, "us_holiday_ind", "company_holiday_ind"), "dimsaledateid")
        .groupBy("year", "us_holiday_ind", "company_holiday_ind")
        .agg(
            F.count_distinct("dimsaledateid").alias("days"),
            F.count(F.lit(1)).alias("lines"),
            F.sum("salesamount").alias("total_amount"),
            exact_sum("saletotalprofit").alias("total_profit"),
        )
        .withColumn("amount_per_day", ratio(F.col("total_amount"), F.col("days")))
    )


def fiscal_week_sales(wh: Warehouse) -> DataFrame:
    """Amount, units, lines and transactions per fiscal year and fiscal week."""
    return (
        sales(wh)
        .join(day_of_sale(wh, "fiscal_year", "fiscal_week_num"), "dimsaledateid")
        .groupBy("fiscal_year", "fiscal_week_num")
        .agg(
            F.sum("salesamount").alias("total_amount"),
            F.sum("salesquantity").alias("total_quantity"),
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("salesheaderid").alias("headers"),
        )
    )


# ------------------------------------------------------------------ targets


def product_target_attainment(wh: Warehouse) -> DataFrame:
    """Units sold against each product member's yearly unit target."""
    targets = (
        wh.fact_productsalestarget
        .filter((F.col("dimproductid") != UNKNOWN_KEY) & (F.col("dimtargetdateid") != UNKNOWN_KEY))
        .groupBy("dimproductid", (F.col("dimtargetdateid") / 10000).cast("int").alias("year"))
        .agg(F.sum("producttargetsalesquantity").alias("target_quantity"))
    )
    sold = sales(wh).groupBy("dimproductid", "year").agg(F.sum("salesquantity").alias("_sold"))
    return (
        targets.join(sold, ["dimproductid", "year"], "left")
        .join(products(wh), "dimproductid")
        .select(
            "product_id", "year", "target_quantity",
            F.coalesce(F.col("_sold"), F.lit(0)).alias("sold_quantity"),
        )
        .withColumn("attainment_percent", percent(F.col("sold_quantity"), F.col("target_quantity")))
    )


def _seller_targets(wh: Warehouse, key: str) -> DataFrame:
    return (
        wh.fact_srcsalestarget
        .filter((F.col(key) != UNKNOWN_KEY) & (F.col("dimtargetdateid") != UNKNOWN_KEY))
        .withColumn("year", (F.col("dimtargetdateid") / 10000).cast("int"))
    )


def store_target_attainment(wh: Warehouse) -> DataFrame:
    """Realized amount of every store name against its summed yearly target."""
    targets = (
        _seller_targets(wh, "dimstoreid").join(stores(wh), "dimstoreid")
        .groupBy("store_name", "year").agg(F.sum("salestargetamount").alias("target_amount"))
    )
    actual = _store_sales(wh).groupBy("store_name", "year").agg(F.sum("salesamount").alias("_amount"))
    return (
        targets.join(actual, ["store_name", "year"], "left")
        .select("store_name", "year", "target_amount",
                F.coalesce(F.col("_amount"), F.lit(0)).alias("sales_amount"))
        .withColumn("attainment_percent", percent(F.col("sales_amount"), F.col("target_amount")))
    )


def reseller_target_attainment(wh: Warehouse) -> DataFrame:
    """Realized amount of each reseller member against its summed yearly target."""
    targets = _seller_targets(wh, "dimresellerid").groupBy("dimresellerid", "year").agg(
        F.sum("salestargetamount").alias("target_amount"))
    actual = sales(wh).filter(F.col("dimresellerid") != UNKNOWN_KEY).groupBy("dimresellerid", "year").agg(
        F.sum("salesamount").alias("_amount"))
    return (
        targets.join(actual, ["dimresellerid", "year"], "left")
        .join(resellers(wh), "dimresellerid")
        .select("reseller_id", "reseller_name", "year", "target_amount",
                F.coalesce(F.col("_amount"), F.lit(0)).alias("sales_amount"))
        .withColumn("attainment_percent", percent(F.col("sales_amount"), F.col("target_amount")))
    )


# ------------------------------------------------------------------ quality


def unknown_member_share(wh: Warehouse) -> DataFrame:
    """Share of fact rows keyed to an Unknown member, per key column and sale year.

    One aggregation counts all seven keys per year in a single scan; only its
    small result is unpivoted into one row per key column.
    """
    fact = sales(wh, dated=False)
    counts = fact.groupBy(F.col("year").alias("sale_year")).agg(
        F.count(F.lit(1)).alias("fact_rows"),
        *[F.count_if(F.col(k) == UNKNOWN_KEY).alias(k) for k in FACT_KEY_COLUMNS],
    )
    long = counts.unpivot(["sale_year", "fact_rows"], FACT_KEY_COLUMNS, "key_column", "unknown_rows")
    return long.select(
        "key_column", "sale_year", "fact_rows", "unknown_rows",
        ratio(F.col("unknown_rows"), F.col("fact_rows")).alias("unknown_share"),
    )


def channel_target_attainment(wh: Warehouse, seller_targets: DataFrame) -> DataFrame:
    """Realized sales amount of each channel against its summed yearly seller targets.

    Every row of the target feed names a channel; rows whose channel spelling
    resolves to a member are summed per channel and year and set against the
    channel's dated sales that year (0 when none). The feed is read rather than
    the target fact, which repeats a target for every seller that its name matches.
    """
    spellings = target_channel_resolution(seller_targets, wh.dim_channel).select("channel_name", "channel_id")
    members = known(wh.dim_channel, "dimchannelid").select("dimchannelid", F.col("channelid").alias("channel_id"))
    targets = (
        seller_targets.filter(target_date_key(F.col("year"), wh.calendar) != UNKNOWN_KEY)
        .join(spellings, "channel_name").join(members, "channel_id")
        .groupBy("dimchannelid", F.col("year").cast("int").alias("year"))
        .agg(F.sum("target_sales_amount").cast("double").alias("target_amount"))
    )
    actual = sales(wh).filter(F.col("dimchannelid") != UNKNOWN_KEY).groupBy("dimchannelid", "year").agg(
        F.sum("salesamount").alias("_amount"))
    return (
        targets.join(actual, ["dimchannelid", "year"], "left")
        .join(channels(wh), "dimchannelid")
        .select("channel_name", "year", "target_amount",
                F.coalesce(F.col("_amount"), F.lit(0)).alias("sales_amount"))
        .withColumn("attainment_percent", percent(F.col("sales_amount"), F.col("target_amount")))
    )


def customer_retention_by_year(wh: Warehouse) -> DataFrame:
    """Per known store and year: distinct customer ids, and how many buy there again the next year.

    Both results on returning are null for the calendar's last year, whose next year isn't known.

    Each (store, customer) pair gathers the set of years it bought in (at most
    the calendar's years), so one scan answers "bought again next year"
    without joining the sales to themselves.
    """
    customers = dim(wh, "dim_customer").select("dimcustomerid", F.col("customerid").alias("customer_id"))
    years = (
        sales(wh).filter((F.col("dimstoreid") != UNKNOWN_KEY) & (F.col("dimcustomerid") != UNKNOWN_KEY))
        .select("dimstoreid", "dimcustomerid", "year").distinct()
        .join(customers, "dimcustomerid").join(stores(wh), "dimstoreid")
        .groupBy("store_name", "customer_id")
        .agg(F.collect_set("year").alias("_years"))
    )
    per_year = years.select("store_name", "_years", F.explode("_years").alias("year")).withColumn(
        "_returns", F.array_contains("_years", F.col("year") + 1))
    return (
        per_year.groupBy("store_name", "year")
        .agg(F.count(F.lit(1)).alias("customers"), F.count_if(F.col("_returns")).alias("_retained"))
        .withColumn("retained_next_year", F.when(F.col("year") < int(str(wh.calendar.end)[:4]), F.col("_retained"))).drop("_retained")
        .withColumn("retention_rate", ratio(F.col("retained_next_year"), F.col("customers")))
    )


def reseller_location_sales(wh: Warehouse) -> DataFrame:
    """Realized amount and profit of reseller sales by the reseller's own state, country and year."""
    reseller_places = (
        dim(wh, "dim_reseller").filter(F.col("dimresellerid") != UNKNOWN_KEY)
        .select("dimresellerid", F.col("dimlocationid").alias("_reseller_location"))
        .join(locations(wh), F.col("_reseller_location") == F.col("dimlocationid"))
        .select("dimresellerid", "country", "state_province")
    )
    return (
        sales(wh).filter(F.col("dimresellerid") != UNKNOWN_KEY)
        .join(reseller_places, "dimresellerid")
        .groupBy("country", "state_province", "year")
        .agg(
            F.count_distinct("dimresellerid").alias("resellers"),
            F.sum("salesamount").alias("total_amount"),
            exact_sum("saletotalprofit").alias("total_profit"),
        )
    )
