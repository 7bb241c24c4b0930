"""Customer accounts that belong to one person."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.components import components

#: What two accounts of one person have in common: the one or the other, in full.
SHARED = (("email_address",), ("firstname", "lastname", "address", "city", "postal_code", "stateprovince", "country"))


def _comparable(column: str) -> Column:
    """A value in lower case without outer spaces; null if nothing is left."""
    value = F.btrim(F.lower(F.col(column).cast("string")), F.lit(" "))
    return F.when(value != "", value)


def link_accounts(customers: DataFrame) -> DataFrame:
    """The person behind each customer id, named after the smallest id, and how many ids that person has.

    Ids are linked to the values that they share instead of to each other, so a value that very many accounts share
    costs one link for each of them. Links chain over any number of accounts.
    """
    # Ids sort before shared values, so the least node of a component is an id.
    account = F.concat(F.lit("0"), "customer_id")
    shared = [F.concat(F.lit(str(n)), F.sha2(F.to_json(F.struct(*[_comparable(c).alias(c) for c in columns])), 256))
              for n, columns in enumerate(SHARED, 1)]
    complete = [reduce(lambda a, b: a & b, [_comparable(c).isNotNull() for c in columns]) for columns in SHARED]
    links = customers.select(account.alias("account"), F.explode(F.array(*[F.when(c, s) for c, s in zip(complete, shared)])).alias("value"))
    found = components(links.filter(F.col("value").isNotNull()).distinct())
    people = found.filter(F.col("node").startswith("0")).select(
        F.substring("node", 2, 1 << 30).alias("customer_id"), F.substring("root", 2, 1 << 30).alias("person_id"))
    people = customers.select("customer_id").distinct().join(people, "customer_id", "left").withColumn(
        "person_id", F.coalesce("person_id", "customer_id"))
    sizes = people.groupBy("person_id").agg(F.count(F.lit(1)).alias("accounts"))
    return people.join(sizes, "person_id").select("customer_id", "person_id", "accounts")
