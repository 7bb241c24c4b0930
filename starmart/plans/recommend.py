"""Products that customers are likely to buy next, learned from what all customers bought.

A linear model weighs, for each product, every other product that a customer already has. Its
weights solve a ridge regression over the counts of products bought by the same customer, so a pair
that few customers share hardly counts. To its result comes the share of customers who buy the
product at all, which decides where a customer's own purchases say little.

The counts and the weights have a row and a column for each product, so memory follows the
catalogue, not the sales: 26 MB for 1,800 products. Customers are counted and scored in batches,
each in its own task.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import dates as D

#: Customers' worth of evidence that a pair of products needs to outweigh none.
RIDGE = 500.0
#: Customers that a task holds as a table of all products at a time.
BATCH = 1024


def baskets(feeds: Mapping[str, DataFrame], before: str) -> DataFrame:
    """The distinct known products that each known customer bought before a day, as ``customer_id`` and ``products``."""
    headers = feeds["stage_sales_header"].filter(D.parse_sale_date("date") < F.lit(before).cast("date")).select("sales_header", "customer_id")
    lines = feeds["stage_sales_detail"].filter(F.col("sales_quantity") > 0).select("sales_header", "product_id")
    lines = lines.join(feeds["stage_product"].select("product_id"), "product_id", "left_semi")
    bought = lines.join(headers.filter(F.col("customer_id").isNotNull()), "sales_header")
    held = bought.groupBy("customer_id").agg(F.collect_set("product_id").alias("products"))
    return held.join(feeds["stage_customer"].select("customer_id"), "customer_id", "left_semi")


def _tables(catalogue: np.ndarray):
    """A function that yields Arrow batches of baskets with tables of customers by products, 1 where bought."""
    size = BATCH

    def tables(batches):
        for whole in batches:
            for start in range(0, whole.num_rows, size):
                batch = whole.slice(start, size)
                products = batch.column(1)
                lengths = np.diff(products.offsets.to_numpy())
                held = np.zeros((batch.num_rows, len(catalogue)))
                held[np.repeat(np.arange(batch.num_rows), lengths), np.searchsorted(catalogue, products.flatten().to_numpy())] = 1
                yield batch.column(0), held
    return tables


def shared_customers(held: DataFrame, catalogue: np.ndarray) -> np.ndarray:
    """For each pair of products the customers who bought both; on the diagonal, those who bought the product.

    Tasks add up their own customers first, so what is shuffled doesn't grow with a task's customers.
    """
    tables = _tables(catalogue)

    def count(batches):
        total = np.zeros((len(catalogue), len(catalogue)))
        for _, table in tables(batches):
            total += table.T @ table
        one, other = np.nonzero(np.triu(total))
        yield pa.RecordBatch.from_arrays([pa.array(one.astype("int32")), pa.array(other.astype("int32")), pa.array(total[one, other].astype("int64"))],
                                         ["one", "other", "customers"])

    counts = held.select("customer_id", "products").mapInArrow(count, "one int, other int, customers long")
    pairs = counts.groupBy("one", "other").agg(F.sum("customers").alias("customers")).toArrow()
    one, other, customers = (pairs.column(name).to_numpy() for name in ("one", "other", "customers"))
    both = np.zeros((len(catalogue), len(catalogue)))
    both[one, other] = both[other, one] = customers
    return both


def product_weights(both: np.ndarray, ridge: float = RIDGE) -> np.ndarray:
    """How much each product held (rows) speaks for each other product (columns)."""
    inverse = np.linalg.inv(both + ridge * np.eye(len(both)))
    weights = -inverse / np.diag(inverse)
    np.fill_diagonal(weights, 0)
    return weights


def recommend(held: DataFrame, products: DataFrame, count: int = 5) -> DataFrame:
    """The ``count`` products with the highest scores that each customer lacks, fewer only if fewer are left.

    ``held`` is a written table of ``baskets``, which is read twice. Scores are rounded to nine digits; ties go to the smaller id.
    """
    spark = held.sparkSession
    catalogue = np.unique(products.select("product_id").distinct().toArrow().column(0).to_numpy())
    both = shared_customers(held, catalogue)
    model = spark.sparkContext.broadcast((product_weights(both), np.diag(both) / max(held.count(), 1)))
    tables = _tables(catalogue)

    def score(batches):
        weights, popularity = model.value
        for customers, table in tables(batches):
            scores = np.where(table > 0, -np.inf, np.round(table @ weights + popularity, 9))
            rows = np.arange(len(table))
            for rank in range(1, min(count, len(catalogue)) + 1):
                best = scores.argmax(axis=1)  # the first of equals, which has the smallest id
                value = scores[rows, best]
                left = np.isfinite(value)
                yield pa.RecordBatch.from_arrays(
                    [customers.filter(pa.array(left)), pa.array(np.full(left.sum(), rank, "int32")), pa.array(catalogue[best[left]]), pa.array(value[left])],
                    ["customer_id", "rank", "product_id", "score"])
                scores[rows, best] = -np.inf

    return held.select("customer_id", "products").mapInArrow(score, "customer_id string, rank int, product_id long, score double")
