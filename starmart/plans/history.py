"""What changes over time: sales that arrive late, and customers who move."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import dates as D
from starmart.operators.keys import UNKNOWN_KEY
from starmart.plans.clean_sales import whole_amount

ADDRESS = ("address", "city", "postal_code", "stateprovince", "country")
LAST_DAY = "9999-12-31"


def load_of(created: Column) -> Column:
    """The quarter of a creation date as the number of a load: 201304 is the fourth quarter of 2013."""
    day = F.to_date(F.substring(created, 1, 10))
    return F.year(day) * 100 + F.quarter(day)


def quarter_name(load: Column) -> Column:
    """The quarter of a load as the calendar writes it, such as 2013-04."""
    return F.format_string("%04d-%02d", F.floor(load / 100), load % 100)


def late_sales(fact: DataFrame) -> DataFrame:
    """How each load changed what the fact reports for each quarter of sale.

    ``fact`` holds the sales fact with the ``load`` that brought each row. Sales without a date have no quarter.
    """
    key = F.col("dimsaledateid")
    sold = F.when(key != UNKNOWN_KEY, D.key_year(key) * 100 + F.quarter(D.key_to_date("dimsaledateid")))
    added = fact.groupBy("load", sold.alias("sold")).agg(
        F.count(F.lit(1)).alias("added_rows"), F.coalesce(F.sum("salesamount"), F.lit(0)).alias("added_amount"))
    so_far = Window.partitionBy("sold").orderBy("load")  # one row for each load
    return added.withColumn("total_amount", F.sum("added_amount").over(so_far)).select(
        quarter_name(F.col("load")).alias("load_quarter"), F.when(F.col("sold").isNotNull(), quarter_name(F.col("sold"))).alias("sale_quarter"),
        "added_rows", "added_amount", "total_amount")


def address_versions(customers: DataFrame) -> DataFrame:
    """Every address that a customer has had, with its period of validity.

    Each record states the customer's address from the day of its creation. Of one day only the latest record counts; ties go to
    the greatest address, nulls lowest. An address that doesn't differ from the one before starts no version.
    """
    address = F.struct(*ADDRESS)
    by_day = customers.groupBy("customer_id", F.to_date(F.substring("created_date", 1, 10)).alias("effective_date")).agg(
        F.max(F.struct("created_date", address.alias("address")))["address"].alias("address"))
    in_order = Window.partitionBy("customer_id").orderBy("effective_date")
    before = F.lag("address").over(in_order)
    changes = by_day.withColumn("_changed", before.isNull() | ~F.col("address").eqNullSafe(before)).filter("_changed")
    following = F.lead("effective_date").over(in_order)
    return changes.select(
        "customer_id", F.row_number().over(in_order).alias("version"), "address.*", "effective_date",
        F.coalesce(following, F.lit(LAST_DAY).cast("date")).alias("expiration_date"),
        F.when(following.isNull(), "Y").otherwise("N").alias("current_row_ind"))


def customer_history(customers: DataFrame, lines: DataFrame) -> DataFrame:
    """Address versions of all customers, with the clean sales ``lines`` made at each.

    A sale belongs to the last version that began on or before its date, else to the first. Sales are summed by customer and day
    before they meet the versions, so a customer with very many sales brings a row for each day.
    """
    versions = address_versions(customers)
    # A transaction has one header, so it is counted on one day only.
    days = lines.filter(F.col("customer_id").isNotNull()).groupBy("customer_id", D.parse_sale_date("date").alias("day"), "sales_header").agg(
        F.sum(whole_amount("sales_amount")).alias("amount")).groupBy("customer_id", "day").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("amount").alias("amount"))
    spans = versions.select("customer_id", "version", "effective_date", "expiration_date")
    first = (F.col("version") == 1) & (F.col("day").isNull() | (F.col("day") < F.col("expiration_date")))
    within = (F.col("day") >= F.col("effective_date")) & (F.col("day") < F.col("expiration_date"))
    sold = days.join(spans, "customer_id").filter(first | within).groupBy("customer_id", "version").agg(
        F.sum("purchases").alias("purchases"), F.sum("amount").alias("total_amount"))
    return versions.join(sold, ["customer_id", "version"], "left").fillna(0, ["purchases", "total_amount"])
