"""Sales totals for every combination of year, store, channel and product category."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.measures import MONEY_SCALE
from starmart.operators.keys import UNKNOWN_KEY
from starmart.plans.reports import channels, products, sales, stores
from starmart.plans.warehouse import Warehouse
from starmart.session import tasks_for

DIMENSIONS = ("year", "store_name", "channel_name", "product_category")
SUBSETS = [s for n in range(len(DIMENSIONS) + 1) for s in combinations(DIMENSIONS, n)]
#: Each row meets every subset, so a task gets fewer of them.
ROWS_PER_TASK = 1 << 18


def in_subsets(rows: DataFrame) -> DataFrame:
    """Each row once for each subset, by its number; columns outside the subset are null."""
    forms = [F.struct(F.lit(number).alias("subset"), *[
        (F.col(c) if c in subset else F.lit(None).cast(rows.schema[c].dataType)).alias(c) for c in DIMENSIONS])
        for number, subset in enumerate(SUBSETS)]
    return rows.select(F.inline(F.array(*forms)), *[c for c in rows.columns if c not in DIMENSIONS])


def distinct_in_subsets(found: DataFrame, column: str, alias: str, tasks: int) -> DataFrame:
    """How many values of ``column`` each subset's combinations have.

    All rows of a value lie in one task, which meets each value of a combination once and passes on its counts only.
    """
    rows = found.select(*DIMENSIONS, column).distinct().repartition(tasks, column)
    return in_subsets(rows).distinct().groupBy("subset", *DIMENSIONS).agg(F.count(F.lit(1)).alias(alias))


def sales_cube(wh: Warehouse) -> DataFrame:
    """One row for each subset of ``DIMENSIONS`` and combination of values found; columns outside the subset are null.

    Amounts are summed by the four columns first, so the subsets meet those sums only. Transactions and customers are
    counted apart from each other.
    """
    named = (sales(wh, dated=False).join(stores(wh), "dimstoreid").join(channels(wh), "dimchannelid")
             .join(products(wh), "dimproductid"))
    tasks = tasks_for(wh.spark, wh.count("fact_salesactual"), ROWS_PER_TASK)
    profit = F.sum(F.col("saletotalprofit").cast(f"decimal(38,{MONEY_SCALE})"))
    sums = named.groupBy(*DIMENSIONS).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("salesquantity").alias("total_quantity"), F.sum("salesamount").alias("total_amount"),
        profit.alias("total_profit"))
    members = wh.dim_customer.filter(F.col("dimcustomerid") != UNKNOWN_KEY).select("dimcustomerid", "customerid")
    buyers = named.filter(F.col("dimcustomerid") != UNKNOWN_KEY).select(*DIMENSIONS, "dimcustomerid").distinct().join(
        members, "dimcustomerid").filter(F.col("customerid").isNotNull())
    parts = in_subsets(sums).unionByName(
        distinct_in_subsets(named, "salesheaderid", "transactions", tasks), allowMissingColumns=True).unionByName(
        distinct_in_subsets(buyers, "customerid", "customers", tasks), allowMissingColumns=True)
    grouped_by = F.array(*[F.lit(",".join(subset)) for subset in SUBSETS])[F.col("subset")]
    measures = ("lines", "transactions", "customers", "total_quantity", "total_amount", "total_profit")
    return parts.groupBy("subset", *DIMENSIONS).agg(*[F.sum(m).alias(m) for m in measures]).select(
        grouped_by.alias("grouped_by"), *DIMENSIONS, "lines", "transactions", F.coalesce("customers", F.lit(0)).alias("customers"),
        "total_quantity", "total_amount", F.col("total_profit").cast("double").alias("total_profit"))
