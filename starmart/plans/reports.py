"""The warehouse's reports: targets, sales, margins, bonuses, weekdays, locations.

Each report is a function of an opened ``Warehouse`` returning a lazy
DataFrame. Reports read the written tables, so Spark prunes to the columns
they use, and a report restricted to dated sales filters on the sales fact's
``sale_year`` partition column, which drops the undated partition unread.
Dimensions are joined by broadcast when their member count allows.

"Reported stores" are the members named 'Store Number N' for the given store
numbers (10 and 21 by default); stores sharing a number share a name and
merge in every report that groups by name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import key_to_date, key_year
from starmart.functions.measures import MONEY_SCALE, RATIO_SCALE, exact_mean, exact_sum, percent, ratio
from starmart.operators.keys import UNKNOWN_KEY, UNKNOWN_TEXT
from starmart.plans.warehouse import BROADCAST_MAX_ROWS, SALE_YEAR, Warehouse

REPORTED_STORES = (10, 21)
BONUS_YEAR = 2013
BONUS_POOL = 2_000_000.0


# ------------------------------------------------------------------ helpers


def dim(wh: Warehouse, name: str) -> DataFrame:
    """A dimension, marked for broadcast when its member count is small enough."""
    table = wh.tables[name]
    return F.broadcast(table) if wh.count(name) <= BROADCAST_MAX_ROWS else table


def calendar(wh: Warehouse) -> DataFrame:
    """The calendar; its size is fixed by its day range, so it is always broadcast."""
    return F.broadcast(wh.dim_date)


def sales(wh: Warehouse, dated: bool = True) -> DataFrame:
    """Sales fact rows with an integer ``year`` (null when undated).

    ``dated`` keeps rows whose sale date is in the calendar; the filter is on
    the partition column, so undated files are never read.
    """
    fact = wh.fact_sales
    if dated:
        fact = fact.filter(F.col(SALE_YEAR) != UNKNOWN_KEY)
    return fact.withColumn("year", F.when(F.col(SALE_YEAR) != UNKNOWN_KEY, F.col(SALE_YEAR).cast("int")))


def store_names(numbers: Sequence[int]) -> list[str]:
    return [f"Store Number {n}" for n in numbers]


# Largest number of member keys turned into a literal filter on the fact scan.
MAX_PUSHED_KEYS = 1000


def reported_stores(wh: Warehouse, stores: Sequence[int] = REPORTED_STORES) -> DataFrame:
    """Store members named after the reported store numbers (a handful of rows)."""
    named = wh.dim_store.filter(F.col("storename").isin(store_names(stores)))
    return F.broadcast(named.select("dimstoreid", F.col("storename").alias("store_name")))


def reported_store_keys(wh: Warehouse, stores: Sequence[int] = REPORTED_STORES) -> list[int] | None:
    """Member keys of the reported stores, when few enough to push into the fact scan.

    The list is bounded by the number of store members carrying the reported
    names; beyond ``MAX_PUSHED_KEYS`` the reports rely on the join alone.
    """
    memo_key = ("reported_store_keys", tuple(stores))
    if memo_key not in wh.memo:
        named = wh.dim_store.filter(F.col("storename").isin(store_names(stores))).select("dimstoreid")
        keys = [r.dimstoreid for r in named.limit(MAX_PUSHED_KEYS + 1).collect()]
        wh.memo[memo_key] = keys if len(keys) <= MAX_PUSHED_KEYS else None
    return wh.memo[memo_key]


def products(wh: Warehouse) -> DataFrame:
    """Product members, Unknown included, under report column names."""
    return dim(wh, "dim_product").select(
        "dimproductid",
        F.col("productid").alias("product_id"),
        F.col("productname").alias("product_name"),
        F.col("productcategory").alias("product_category"),
        "productretailprice",
        "productretailprofit",
        "productprofitmarginunitpercent",
    )


def stores(wh: Warehouse) -> DataFrame:
    return dim(wh, "dim_store").select(
        "dimstoreid", F.col("storename").alias("store_name"), F.col("storenumber").alias("store_number")
    )


def resellers(wh: Warehouse) -> DataFrame:
    return dim(wh, "dim_reseller").select(
        "dimresellerid", F.col("resellerid").alias("reseller_id"), F.col("resellername").alias("reseller_name")
    )


def channels(wh: Warehouse) -> DataFrame:
    return dim(wh, "dim_channel").select(
        "dimchannelid", F.col("channelname").alias("channel_name"),
        F.col("channelcategory").alias("channel_category"),
    )


def locations(wh: Warehouse) -> DataFrame:
    return dim(wh, "dim_location").select(
        "dimlocationid", "city", "state_province", "country"
    )


def day_of_sale(wh: Warehouse, *columns: str) -> DataFrame:
    """Calendar attributes keyed by the sales fact's date key."""
    return calendar(wh).select(F.col("date_pkey").alias("dimsaledateid"), *columns)


# ------------------------------------------------------ products and targets


def category_margin(wh: Warehouse, corrected: bool = False) -> DataFrame:
    """Mean unit margin of the products of each category, highest first.

    Every product member counts once, so the Unknown member forms a category
    'Unknown' with margin -1; ``corrected`` leaves it out.
    """
    members = wh.dim_product
    if corrected:
        members = members.filter(F.col("dimproductid") != UNKNOWN_KEY)
    return (
        members.groupBy(F.col("productcategory").alias("product_category"))
        .agg(exact_mean("productprofitmarginunitpercent").alias("avg_margin"))
        .orderBy(F.desc_nulls_last("avg_margin"), "product_category")
    )


def yearly_product_targets(wh: Warehouse) -> DataFrame:
    """Distinct (year, unit target, product name) of the product targets inside the calendar."""
    targets = wh.fact_productsalestarget.filter(F.col("dimtargetdateid") != UNKNOWN_KEY)
    return (
        targets.join(products(wh), "dimproductid")
        .select(
            key_year("dimtargetdateid").alias("target_year"),
            F.col("producttargetsalesquantity").alias("target_quantity"),
            "product_name",
        )
        .distinct()
        .orderBy("product_name", "target_year", "target_quantity")
    )


def _store_targets(wh: Warehouse, stores_: Sequence[int]) -> DataFrame:
    targets = wh.fact_srcsalestarget.filter(F.col("dimtargetdateid") != UNKNOWN_KEY)
    return targets.join(reported_stores(wh, stores_), "dimstoreid").select(
        key_year("dimtargetdateid").alias("target_year"),
        "store_name",
        F.col("salestargetamount").alias("target_amount"),
    )


def yearly_seller_targets(wh: Warehouse, stores_: Sequence[int] = REPORTED_STORES) -> DataFrame:
    """Distinct (year, store, amount) targets of the reported stores.

    The channel is dropped and equal rows collapse, so two equal targets give
    one row while two different targets of a store and year stay two rows.
    """
    return _store_targets(wh, stores_).distinct().orderBy("store_name", "target_year", "target_amount")


def yearly_seller_targets_summed(wh: Warehouse, stores_: Sequence[int] = REPORTED_STORES) -> DataFrame:
    """Total yearly target of each reported store, summed over all its target rows."""
    return _store_targets(wh, stores_).groupBy("target_year", "store_name").agg(
        F.sum("target_amount").alias("target_amount"), F.count(F.lit(1)).alias("target_rows")
    )


# ------------------------------------------------------------ sales by store


def _reported_sales(wh: Warehouse, stores_: Sequence[int], dated: bool = True) -> DataFrame:
    """Sales of the reported stores; their keys also filter the fact scan itself."""
    fact = sales(wh, dated)
    keys = reported_store_keys(wh, stores_)
    if keys is not None:
        fact = fact.filter(F.col("dimstoreid").isin(keys))
    return fact.join(reported_stores(wh, stores_), "dimstoreid")


def yearly_sales(wh: Warehouse, stores_: Sequence[int] = REPORTED_STORES) -> DataFrame:
    """Units sold per year, product name and reported store; products sharing a name merge."""
    return (
        _reported_sales(wh, stores_)
        .join(products(wh), "dimproductid")
        .groupBy("year", "product_name", "store_name")
        .agg(F.sum("salesquantity").alias("yearly_quantity"))
        .select("year", "yearly_quantity", "product_name", "store_name")
        .orderBy("product_name", "year", "store_name")
    )


def _list_profit(wh: Warehouse, stores_: Sequence[int]) -> DataFrame:
    """Per reported store and year: units sold times list retail profit of every member with the sold name."""
    sold = yearly_sales(wh, stores_)
    by_name = products(wh).select("product_name", "productretailprofit")
    return (
        sold.join(by_name, "product_name")
        .groupBy(F.col("year").alias("target_year"), "store_name")
        .agg(exact_sum(F.col("yearly_quantity") * F.col("productretailprofit")).alias("sales_profits"))
    )


def sales_comparisons(wh: Warehouse, stores_: Sequence[int] = REPORTED_STORES) -> DataFrame:
    """Each reported store's yearly list profit on units sold beside each of its yearly targets."""
    targets = yearly_seller_targets(wh, stores_)
    return targets.join(_list_profit(wh, stores_), ["target_year", "store_name"]).select(
        "sales_profits", "target_year", "store_name", "target_amount"
    )


def target_attainment(wh: Warehouse, stores_: Sequence[int] = REPORTED_STORES) -> DataFrame:
    """List profit as a percentage of the store's mean target over all years.

    With n target rows of a store and their total T, percentage =
    n * profit / T * 100: the store's targets are pooled across years.
    """
    per_store = yearly_seller_targets(wh, stores_).groupBy("store_name").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("target_amount").alias("_total")
    )
    comparisons = sales_comparisons(wh, stores_)
    pct = ratio(F.col("_n") * F.col("sales_profits"), F.col("_total")) * 100
    return comparisons.join(per_store, "store_name").select(
        pct.alias("percentage"), "sales_profits", "target_year", "store_name", "target_amount"
    )


def target_attainment_corrected(wh: Warehouse, stores_: Sequence[int] = REPORTED_STORES) -> DataFrame:
    """List profit as a percentage of the same year's summed target."""
    summed = yearly_seller_targets_summed(wh, stores_)
    return summed.join(_list_profit(wh, stores_), ["target_year", "store_name"]).select(
        "target_year", "store_name", "sales_profits", "target_amount",
        percent(F.col("sales_profits"), F.col("target_amount")).alias("percentage"),
    )


# ------------------------------------------------------------------ bonuses


def _total_performance(attainment: DataFrame) -> DataFrame:
    return attainment.groupBy(F.col("target_year").alias("year")).agg(
        exact_sum("percentage", RATIO_SCALE).alias("total_performance")
    )


def bonus_total_by_year(wh: Warehouse, stores_: Sequence[int] = REPORTED_STORES) -> DataFrame:
    """Sum of the reported stores' attainment percentages in each target year."""
    return _total_performance(target_attainment(wh, stores_))


def bonus_total(wh: Warehouse, year: int = BONUS_YEAR, stores_: Sequence[int] = REPORTED_STORES) -> DataFrame:
    """One row: the sum of attainment percentages in ``year`` (null when there are none)."""
    rows = target_attainment(wh, stores_).filter(F.col("target_year") == year)
    return rows.agg(exact_sum("percentage", RATIO_SCALE).alias("total_performance"))


def _allocate(attainment: DataFrame, pool: float) -> DataFrame:
    """Split ``pool`` per year in proportion to each row's percentage.

    The year's total is a window over the attainment rows, a handful per
    year, so the fact behind them is scanned once.
    """
    in_year = Window.partitionBy("target_year")
    total = F.sum(F.col("percentage").cast(f"decimal(38,{RATIO_SCALE})")).over(in_year).cast("double")
    share = ratio(F.col("percentage"), F.col("total_performance"))
    return attainment.withColumn("total_performance", total).select(
        "store_name", F.col("target_year").alias("year"), "percentage", "total_performance",
        share.alias("share"), (share * pool).alias("bonus"),
    )


def bonus_allocations_by_year(wh: Warehouse, pool: float = BONUS_POOL,
                              stores_: Sequence[int] = REPORTED_STORES) -> DataFrame:
    """Each year's pool split in proportion to attainment; unrounded, negatives kept."""
    return _allocate(target_attainment(wh, stores_), pool)


def bonus_allocations(wh: Warehouse, year: int = BONUS_YEAR, pool: float = BONUS_POOL,
                      stores_: Sequence[int] = REPORTED_STORES) -> DataFrame:
    """The pool of one year split in proportion to attainment."""
    rows = bonus_allocations_by_year(wh, pool, stores_).filter(F.col("year") == year)
    return rows.select("store_name", "percentage", "total_performance", "share", "bonus")


def bonus_allocations_corrected(wh: Warehouse, pool: float = BONUS_POOL,
                                stores_: Sequence[int] = REPORTED_STORES) -> DataFrame:
    """Each year's pool split by corrected attainment."""
    return _allocate(target_attainment_corrected(wh, stores_), pool)


# ---------------------------------------------------------- margins by line


def sales_with_margin(wh: Warehouse, stores_: Sequence[int] = REPORTED_STORES) -> DataFrame:
    """The reported stores' sales lines, any date, with the product's unit margin."""
    lines = wh.fact_salesactual
    keys = reported_store_keys(wh, stores_)
    if keys is not None:
        lines = lines.filter(F.col("dimstoreid").isin(keys))
    lines = lines.join(reported_stores(wh, stores_).select("dimstoreid"), "dimstoreid")
    margins = products(wh).select("dimproductid", F.col("productprofitmarginunitpercent").alias("margin_percent"))
    fact_columns = wh.fact_salesactual.columns
    return lines.join(margins, "dimproductid", "left").select("margin_percent", *fact_columns)


def store_avg_margin(wh: Warehouse, stores_: Sequence[int] = REPORTED_STORES) -> DataFrame:
    """Mean margin per sales line of each reported store and year, not weighted."""
    margins = products(wh).select("dimproductid", F.col("productprofitmarginunitpercent").alias("margin_percent"))
    return (
        _reported_sales(wh, stores_)
        .join(margins, "dimproductid", "left")
        .groupBy("year", "store_name")
        .agg(exact_mean("margin_percent").alias("avg_margin"))
        .select("avg_margin", "year", "store_name")
    )


# ---------------------------------------------------------------- weekdays


def day_sales(wh: Warehouse, stores_: Sequence[int] = REPORTED_STORES) -> DataFrame:
    """Units per product name, weekday, year and reported store, highest first."""
    return (
        _reported_sales(wh, stores_)
        .join(products(wh), "dimproductid")
        .join(day_of_sale(wh, "day_name"), "dimsaledateid")
        .groupBy("product_name", "day_name", "year", "store_name")
        .agg(F.sum("salesquantity").alias("daily_sales"))
        .orderBy(F.desc_nulls_last("daily_sales"), "product_name", "day_name", "year", "store_name")
    )


def day_totals(wh: Warehouse, stores_: Sequence[int] = REPORTED_STORES) -> DataFrame:
    """Mean of day_sales across the products sold on each weekday, store and year."""
    return (
        day_sales(wh, stores_)
        .groupBy("day_name", "store_name", "year")
        .agg(F.try_divide(F.sum("daily_sales").cast("double"), F.count("daily_sales").cast("double"))
             .alias("daily_average"))
        .orderBy(F.desc_nulls_last("daily_average"), "day_name", "store_name", "year")
    )


def daily_quantities(wh: Warehouse, stores_: Sequence[int] = REPORTED_STORES) -> DataFrame:
    """Distinct line quantities by date, product name and reported store, largest first."""
    return (
        _reported_sales(wh, stores_)
        .join(products(wh), "dimproductid")
        .join(day_of_sale(wh, "full_date_desc"), "dimsaledateid")
        .select("full_date_desc", F.col("salesquantity").alias("sales_quantity"), "product_name", "store_name")
        .distinct()
        .orderBy(F.desc_nulls_last("sales_quantity"), "full_date_desc", "product_name", "store_name")
    )


# ------------------------------------------------------------ by category


def category_sales(wh: Warehouse, stores_: Sequence[int] = REPORTED_STORES) -> DataFrame:
    """Realized profit by product category, year and reported store, highest first."""
    return (
        _reported_sales(wh, stores_)
        .join(products(wh), "dimproductid")
        .groupBy("product_category", "year", "store_name")
        .agg(exact_sum("saletotalprofit").alias("total_profit"))
        .select("product_category", "total_profit", "year", "store_name")
        .orderBy(F.desc_nulls_last("total_profit"), "product_category", "year", "store_name")
    )


# ------------------------------------------------------------- by location


def _profit_by_place(rows: DataFrame, *parties: str) -> DataFrame:
    """Profit per party, location and year, so that joins see a few sums instead of every line of a busy store."""
    profit = F.sum(F.col("saletotalprofit").cast(f"decimal(38,{MONEY_SCALE})"))
    return rows.groupBy(*parties, "dimlocationid", "year").agg(profit.alias("saletotalprofit"))


def location_sales(wh: Warehouse) -> DataFrame:
    """Realized profit of every known store by city, state and year, highest first."""
    return (
        _profit_by_place(sales(wh).filter(F.col("dimstoreid") != UNKNOWN_KEY), "dimstoreid")
        .join(stores(wh), "dimstoreid")
        .join(locations(wh), "dimlocationid")
        .groupBy("store_name", "city", "state_province", "year")
        .agg(exact_sum("saletotalprofit").alias("total_profit"))
        .select("total_profit", "store_name", "city", "state_province", "year")
        .orderBy(F.desc_nulls_last("total_profit"), "store_name", "city", "state_province", "year")
    )


def location_seller_sales(wh: Warehouse) -> DataFrame:
    """Realized profit by store, reseller, city, state and year of sales with a known store or reseller."""
    known_party = (F.col("dimstoreid") != UNKNOWN_KEY) | (F.col("dimresellerid") != UNKNOWN_KEY)
    return (
        _profit_by_place(sales(wh).filter(known_party), "dimstoreid", "dimresellerid")
        .join(stores(wh), "dimstoreid")
        .join(resellers(wh), "dimresellerid")
        .join(locations(wh), "dimlocationid")
        .groupBy("store_name", "reseller_name", "city", "state_province", "year")
        .agg(exact_sum("saletotalprofit").alias("total_profit"))
        .select("total_profit", "store_name", "reseller_name", "city", "state_province", "year")
        .orderBy(F.desc_nulls_last("total_profit"), "store_name", "reseller_name", "city", "state_province",
                 "year")
    )


# ------------------------------------------------------------------- extract


def sales_extract(wh: Warehouse) -> DataFrame:
    """Every row of the sales fact with names instead of keys.

    A sale lies where its store is, else its reseller, else its customer, so
    those members bring their address along and the fact is never joined to
    the locations. Customers too many to broadcast are joined first, while a
    sale is still a few numbers, and only to the sales that have one; the
    sales themselves are not sorted for it.
    """
    places = locations(wh)

    def located(table: str, key: str, **columns: str) -> DataFrame:
        members = wh.tables[table].filter(F.col(key) != UNKNOWN_KEY).join(places, "dimlocationid", "left").select(
            key, *[F.col(c).alias(n) for n, c in columns.items()],
            F.struct("city", "state_province", "country").alias(f"{key}_place"))
        return F.broadcast(members) if wh.count(table) <= BROADCAST_MAX_ROWS else members

    def name(key: str, column: str) -> Column:
        return F.when(F.col(key) < 0, UNKNOWN_TEXT).otherwise(F.col(column)).alias(column)

    fact = wh.fact_salesactual.drop("saleunitprice", "saleextendedcost", "dimlocationid")
    customer = located("dim_customer", "dimcustomerid", customer_id="customerid")
    if wh.count("dim_customer") <= BROADCAST_MAX_ROWS:
        fact = fact.join(customer, "dimcustomerid", "left")
    else:
        anonymous = F.col("dimcustomerid") == UNKNOWN_KEY
        fact = fact.filter(~anonymous).join(customer.hint("shuffle_hash"), "dimcustomerid", "left").unionByName(
            fact.filter(anonymous), allowMissingColumns=True)
    product = dim(wh, "dim_product").select("dimproductid", F.col("productname").alias("product_name"),
                                            F.col("productcategory").alias("product_category"))
    rows = (
        fact.join(product, "dimproductid", "left").join(channels(wh), "dimchannelid", "left")
        .join(located("dim_store", "dimstoreid", store_name="storename"), "dimstoreid", "left")
        .join(located("dim_reseller", "dimresellerid", reseller_name="resellername"), "dimresellerid", "left")
    )
    place = F.coalesce("dimstoreid_place", "dimresellerid_place", "dimcustomerid_place")
    return rows.select(
        key_to_date("dimsaledateid").alias("sale_date"), "product_name", "product_category",
        name("dimstoreid", "store_name"), name("dimresellerid", "reseller_name"), name("dimcustomerid", "customer_id"),
        "channel_name", "channel_category",
        *[F.when(place.isNull(), UNKNOWN_TEXT).otherwise(place[c]).alias(c) for c in ("city", "state_province", "country")],
        F.col("salesheaderid").alias("sales_header"), F.col("salesdetailid").alias("sales_detail_id"),
        F.col("salesamount").alias("sales_amount"), F.col("salesquantity").alias("sales_quantity"),
        F.col("saletotalprofit").alias("total_profit"))
