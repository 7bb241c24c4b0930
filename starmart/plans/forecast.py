"""Forecasting the monthly sales of stores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import key_to_date
from starmart.operators.keys import UNKNOWN_KEY
from starmart.plans.reports import sales, stores
from starmart.plans.warehouse import Warehouse


def forecast_store_sales(wh: Warehouse, first_month: str = "2014-10-01", months: int = 3) -> DataFrame:
    """Forecast and actual sales amount of each store for some months from ``first_month`` on.

    The forecast is the store's usual month times the season: the lines that
    all stores sold in the same month a year before, against their average
    month. A usual month lies half-way between the mean and the median, so one
    large order moves it less. Only sales before ``first_month`` enter it. A
    store's months without sales count as zero.
    """
    first = F.lit(first_month).cast("date")
    start = F.trunc(F.lit(wh.calendar.start).cast("date"), "month")
    last = F.add_months(first, months - 1)
    is_past = F.col("month") < first

    by_member = sales(wh).filter(F.col("dimstoreid") != UNKNOWN_KEY).groupBy(
        "dimstoreid", F.trunc(key_to_date("dimsaledateid"), "month").alias("month")).agg(
        F.sum("salesamount").alias("amount"), F.count(F.lit(1)).alias("lines"))
    sold = by_member.join(stores(wh), "dimstoreid").select("store_name", "month", "amount", "lines")
    every_month = sold.filter(is_past).select("store_name").distinct().select(
        "store_name", F.explode(F.sequence(start, last, F.expr("interval 1 month"))).alias("month"),
        F.lit(0).cast("long").alias("amount"), F.lit(0).cast("long").alias("lines"))
    monthly = sold.unionByName(every_month).groupBy("store_name", "month").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).alias("amount"), F.sum("lines").alias("lines"))

    past = monthly.filter(is_past)
    usual = past.groupBy("store_name").agg(((F.avg("amount") + F.median("amount")) / 2).alias("usual"))
    total = past.agg(F.sum("lines") / F.count_distinct("month")).scalar()
    season = past.groupBy(F.add_months("month", 12).alias("month")).agg((F.sum("lines") / total).alias("season"))
    wanted = monthly.filter(F.col("month").between(first, last)).withColumnRenamed("amount", "actual_amount")
    found = wanted.join(F.broadcast(season), "month", "left").alias("w").join(
        usual.alias("u"), F.col("w.store_name").eqNullSafe(F.col("u.store_name")))
    return found.select("w.store_name", "month", "actual_amount",
                        (F.col("usual") * F.coalesce("season", F.lit(1.0))).alias("forecast_amount"))
