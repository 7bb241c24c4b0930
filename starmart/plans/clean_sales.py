"""Sales restated from clean lines, and customers scored on them.

The feeds repeat rows and send corrections under the same id. The sales fact
keeps them all; the clean lines hold one row for each line id and one header
for each transaction, so amounts drawn from them count every sale once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import dates as D
from starmart.plans.calendar import DEFAULT_CALENDAR, CalendarSpec
from starmart.plans.facts import known
from starmart.plans.warehouse import Warehouse
from starmart.schemas import AUDIT_COLUMNS
from starmart.session import tasks_for
from starmart.sources.feeds import StagingFeeds

# Scores run from 1 (worst) to this.
SCORES = 5
# Whole values are counted in runs of 2 ** 16, so that no window holds more values than that.
_RUN_BITS = 16


def latest_record(df: DataFrame, key: str) -> DataFrame:
    """One row for each non-null ``key``: the last modified, then the last created, then the greatest.

    Few records repeat, so they are dealt out by key first and sorted once, in tasks of bounded size.
    """
    first = ["modified_date", "created_date"]
    order = first + [c for c in df.columns if c not in (key, *first)]
    dealt = df.filter(F.col(key).isNotNull()).repartition(tasks_for(df.sparkSession, df.count()), key)
    latest = dealt.groupBy(key).agg(F.max(F.struct(*order)).alias("_latest"))
    return latest.select(*[F.col(c) if c == key else F.col(f"_latest.{c}").alias(c) for c in df.columns])


def clean_lines(feeds: StagingFeeds) -> DataFrame:
    """The latest record of every line with its transaction's latest header; lines without a header are left out."""
    headers = latest_record(feeds["stage_sales_header"], "sales_header")
    headers = headers.withColumnsRenamed({c: f"header_{c}" for c in AUDIT_COLUMNS})
    return latest_record(feeds["stage_sales_detail"], "sales_detail_id").join(headers, "sales_header")


def whole_amount(amount: Column | str) -> Column:
    """An amount rounded half away from zero, as the sales fact stores it."""
    return F.round(amount, 0).cast("long")


def restate_sales(wh: Warehouse, lines: DataFrame) -> DataFrame:
    """Amounts by channel and year as the fact reports them, and as the clean lines add up to."""
    in_calendar = D.in_range_key(D.parse_sale_date("date"), wh.calendar.start, wh.calendar.end)
    restated = lines.groupBy("channel_id", D.key_year(in_calendar).alias("year")).agg(
        F.sum(whole_amount("sales_amount")).alias("restated"))
    reported = wh.fact_salesactual.groupBy("dimchannelid", D.key_year("dimsaledateid").alias("year")).agg(
        F.sum("salesamount").alias("reported"))
    names = known(wh.dim_channel, "dimchannelid").groupBy(F.col("channelid").alias("channel_id")).agg(
        F.min("channelname").alias("channel_name"), F.lit(True).alias("found"))
    members = wh.dim_channel.select("dimchannelid", F.col("channelname").alias("channel_name"))
    both = reported.join(members, "dimchannelid").select("channel_name", "year", "reported", F.lit(None).cast("long").alias("restated")).unionByName(
        restated.join(names, "channel_id", "left").select(
            F.when(F.col("found"), F.col("channel_name")).otherwise("Unknown").alias("channel_name"), "year",
            F.lit(None).cast("long").alias("reported"), "restated"))
    sums = both.groupBy("channel_name", "year").agg(
        F.coalesce(F.sum("reported"), F.lit(0)).alias("reported_amount"),
        F.coalesce(F.sum("restated"), F.lit(0)).alias("restated_amount"))
    return sums.withColumn("difference", F.col("reported_amount") - F.col("restated_amount"))


def customer_activity(feeds: StagingFeeds, calendar: CalendarSpec = DEFAULT_CALENDAR) -> DataFrame:
    """Days since the last purchase, purchases and amount of every known customer who bought within the calendar.

    Lines are summed by transaction and transactions by customer before the
    customer feed is joined, so a customer with many sales is one row there.
    """
    sold = D.parse_sale_date("date")
    transactions = clean_lines(feeds).filter(sold.between(F.lit(calendar.start).cast("date"), F.lit(calendar.end).cast("date"))).groupBy(
        "sales_header", "customer_id", sold.alias("sale_date")).agg(F.sum(whole_amount("sales_amount")).alias("amount"))
    customers = transactions.groupBy("customer_id").agg(
        F.datediff(F.lit(calendar.end).cast("date"), F.max("sale_date")).alias("recency_days"),
        F.count(F.lit(1)).alias("purchases"),
        F.coalesce(F.sum("amount"), F.lit(0)).alias("total_amount"))
    return customers.join(feeds["stage_customer"].select("customer_id").distinct(), "customer_id", "left_semi")


def score(customers: DataFrame, measure: Column) -> Column:
    """1 to ``SCORES`` by the share of customers whose ``measure``, a whole number, is lower.

    Customers are counted by value and values by run, so no task sorts them
    all. What reaches the driver is the lowest value of each score.
    """
    counts = customers.groupBy(measure.cast("long").alias("value")).agg(F.count(F.lit(1)).alias("n")).withColumn(
        "run", F.shiftright("value", _RUN_BITS))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    runs = counts.groupBy("run").agg(F.sum("n").alias("in_run")).select(
        "run", F.sum("in_run").over(before.orderBy("run")).alias("lower_runs"), F.sum("in_run").over(everything).alias("customers"))
    lower = F.coalesce("lower_runs", F.lit(0)) + F.coalesce(F.sum("n").over(before.partitionBy("run").orderBy("value")), F.lit(0))
    scored = counts.join(runs, "run").select("value", (1 + F.floor(SCORES * lower / F.col("customers"))).alias("score"))
    starts = scored.groupBy("score").agg(F.min("value").alias("start")).collect()
    return F.greatest(F.lit(1), F.lit(1), *[F.when(measure >= r.start, r.score) for r in starts]).cast("int")


def customer_rfm_scores(customers: DataFrame) -> DataFrame:
    """The customers of ``customer_activity``, read from a written table, with their three scores."""
    return customers.select(
        "customer_id", "recency_days", "purchases", "total_amount",
        score(customers, -F.col("recency_days")).alias("recency_score"),
        score(customers, F.col("purchases")).alias("frequency_score"),
        score(customers, F.col("total_amount")).alias("monetary_score"))
