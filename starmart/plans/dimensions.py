"""Dimension builds: location, store, reseller, customer, channel, product.

Each build is a plain DataFrame plan over the staging feeds, numbered by
``assign_surrogate_keys`` in natural-key order and completed with an Unknown
member keyed -1, which facts use for every lookup that misses.

Addresses are compared exactly (case, spaces and Unicode form count). A
party's address must be a location member for the party to become a member
itself, as the inner joins of the warehouse's design intend.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.keys import UNKNOWN_KEY, add_unknown_member, assign_surrogate_keys, lookup_key
from starmart.schemas import TEXT_LIMIT

ADDRESS_PARTS = ("address", "city", "postalcode", "state_province", "country")

#: Each dimension's key and the columns that put its members in order.
MEMBER_ORDER = {
    "dim_location": ("dimlocationid", ADDRESS_PARTS),
    "dim_store": ("dimstoreid", ("sourcestoreid", "storenumber", "dimlocationid", "storename", "storemanager")),
    "dim_reseller": ("dimresellerid", ("resellerid", "dimlocationid", "resellername", "contactname", "phonenumber", "email")),
    "dim_customer": ("dimcustomerid", ("customerid", "dimlocationid", "customerfullname", "customerfirstname", "customerlastname",
                                       "customergender")),
    "dim_channel": ("dimchannelid", ("channelid", "channelcategoryid", "channelname", "channelcategory")),
    "dim_product": ("dimproductid", ("productid", "producttypeid", "productcategoryid", "productname", "producttype", "productcategory",
                                     "productretailprice", "productwholesaleprice", "productcost")),
}


def _numbered(name: str, members: DataFrame) -> DataFrame:
    return add_unknown_member(assign_surrogate_keys(members, *MEMBER_ORDER[name]))

_FEED_ADDRESS = {
    "address": "address",
    "city": "city",
    "postalcode": "postal_code",
    "state_province": "stateprovince",
    "country": "country",
}


def _address_of(feed: DataFrame) -> list[Column]:
    return [F.col(src).alias(dst) for dst, src in _FEED_ADDRESS.items()]


def address_ok(prefix: str = "") -> Column:
    """All five parts present and no text part longer than the text limit."""
    ok = F.lit(True)
    for part in ADDRESS_PARTS:
        c = F.col(prefix + part)
        ok = ok & c.isNotNull()
        if part != "postalcode":
            ok = ok & (F.char_length(c) <= TEXT_LIMIT)
    return ok


def address_candidates(customer: DataFrame, store: DataFrame, reseller: DataFrame) -> DataFrame:
    """Every address tuple of the three party feeds, one row per feed row, with its source feed."""
    parts = []
    for name, feed in (("stage_customer", customer), ("stage_store", store), ("stage_reseller", reseller)):
        parts.append(feed.select(F.lit(name).alias("feed"), *_address_of(feed)))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def rejected_addresses(customer: DataFrame, store: DataFrame, reseller: DataFrame) -> DataFrame:
    """Address tuples left out of the location dimension, with the reason and row count."""
    cand = address_candidates(customer, store, reseller)
    any_null = reduce(lambda a, b: a | b, [F.col(p).isNull() for p in ADDRESS_PARTS])
    reason = F.when(any_null, F.lit("null address part")).otherwise(F.lit(f"address part longer than {TEXT_LIMIT} characters"))
    return (
        cand.filter(~address_ok())
        .groupBy("feed", *ADDRESS_PARTS)
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("reason", reason)
    )


def location_members(customer: DataFrame, store: DataFrame, reseller: DataFrame) -> DataFrame:
    """Distinct valid five-part addresses of all parties."""
    return address_candidates(customer, store, reseller).filter(address_ok()).drop("feed").distinct()


def build_dim_location(customer: DataFrame, store: DataFrame, reseller: DataFrame) -> DataFrame:
    """Distinct valid five-part addresses of all parties, plus Unknown."""
    return _numbered("dim_location", location_members(customer, store, reseller))


def _with_location(feed: DataFrame, dim_location: DataFrame, broadcast: bool = True) -> DataFrame:
    """Feed rows whose address is a location member, with that member's key.

    The five parts form one struct key. A location dimension of bounded size
    is broadcast; a larger one is joined by shuffle, with any address shared
    by very many rows (a building, a store's own address) joined apart
    against a broadcast of its member (see ``lookup_key``). Members have no
    null parts, so an address with a null part matches nothing.
    """
    members = dim_location.filter(F.col("dimlocationid") != UNKNOWN_KEY).select(
        "dimlocationid", F.struct(*ADDRESS_PARTS).alias("_address"))
    keyed = feed.withColumn("_address", F.struct(*_address_of(feed)))
    located = lookup_key(keyed, members, "_address", "_address", "dimlocationid", "dimlocationid",
                         broadcast=broadcast)
    return located.filter(F.col("dimlocationid") != UNKNOWN_KEY).drop("_address")


def store_members(store: DataFrame, dim_location: DataFrame, broadcast_locations: bool = True) -> DataFrame:
    """One member per store row at a known location; name 'Store Number <n>'."""
    return _with_location(store, dim_location, broadcast_locations).select(
        "dimlocationid",
        F.col("store_id").alias("sourcestoreid"),
        F.concat(F.lit("Store Number "), F.col("store_number").cast("string")).alias("storename"),
        F.col("store_number").alias("storenumber"),
        F.col("store_manager").alias("storemanager"),
    )


def build_dim_store(store: DataFrame, dim_location: DataFrame, broadcast_locations: bool = True) -> DataFrame:
    """The store members, numbered, plus Unknown."""
    return _numbered("dim_store", store_members(store, dim_location, broadcast_locations))


def reseller_members(reseller: DataFrame, dim_location: DataFrame, broadcast_locations: bool = True) -> DataFrame:
    """One member per reseller row at a known location."""
    return _with_location(reseller, dim_location, broadcast_locations).select(
        "dimlocationid",
        F.col("reseller_id").alias("resellerid"),
        F.col("reseller_name").alias("resellername"),
        F.col("contact").alias("contactname"),
        F.col("phone_number").alias("phonenumber"),
        F.col("email_address").alias("email"),
    )


def build_dim_reseller(reseller: DataFrame, dim_location: DataFrame, broadcast_locations: bool = True) -> DataFrame:
    """The reseller members, numbered, plus Unknown."""
    return _numbered("dim_reseller", reseller_members(reseller, dim_location, broadcast_locations))


class DuplicateMemberError(ValueError):
    """A natural key that must identify one member identifies several."""


def customer_members(customer: DataFrame, dim_location: DataFrame, broadcast_locations: bool = True) -> DataFrame:
    """One member per distinct projected customer record at a known location.

    Exact repeats collapse; an id at two addresses becomes two members, which
    the sales fact then matches twice.
    """
    return _with_location(customer, dim_location, broadcast_locations).select(
        "dimlocationid",
        F.col("customer_id").alias("customerid"),
        F.concat(F.col("firstname"), F.lit(" "), F.col("lastname")).alias("customerfullname"),
        F.col("firstname").alias("customerfirstname"),
        F.col("lastname").alias("customerlastname"),
        F.col("gender").alias("customergender"),
    ).distinct()


def build_dim_customer(customer: DataFrame, dim_location: DataFrame, unique_ids: bool = False,
                       broadcast_locations: bool = True) -> DataFrame:
    """The customer members, numbered, plus Unknown. With ``unique_ids`` an id with several records fails the build."""
    rows = customer_members(customer, dim_location, broadcast_locations)
    if unique_ids:
        repeated = rows.groupBy("customerid").count().filter(F.col("count") > 1).limit(5).collect()
        if repeated:
            raise DuplicateMemberError(f"customer ids with several records: {[r.customerid for r in repeated]}")
    return _numbered("dim_customer", rows)


def channel_members(channel: DataFrame, category: DataFrame) -> DataFrame:
    """Channels with their category name; a channel without a category is left out."""
    return channel.join(
        category.select("channel_category_id", "channel_category"), "channel_category_id", "inner"
    ).select(
        F.col("channel_id").alias("channelid"),
        F.col("channel_category_id").alias("channelcategoryid"),
        F.col("channel").alias("channelname"),
        F.col("channel_category").alias("channelcategory"),
    )


def build_dim_channel(channel: DataFrame, category: DataFrame) -> DataFrame:
    """The channel members, numbered, plus Unknown."""
    return _numbered("dim_channel", channel_members(channel, category))


def product_members(product: DataFrame, product_type: DataFrame, product_category: DataFrame) -> DataFrame:
    """Products with type, category and unit profit measures.

    Retail profit = price - cost, wholesale profit = wholesale price - cost,
    margin = (price - cost) / price * 100 (null for a zero price). A product
    whose type or category is missing is left out.
    """
    types = product_type.select(
        F.col("product_type_id"), F.col("product_category_id"), F.col("product_type").alias("producttype")
    )
    cats = product_category.select(
        F.col("product_category_id"), F.col("product_category").alias("productcategory")
    )
    price, cost, wholesale = F.col("price"), F.col("cost"), F.col("wholesale_price")
    return (
        product.join(types, product["product_type"] == types["product_type_id"], "inner")
        .join(cats, "product_category_id", "inner")
        .select(
            F.col("product_id").alias("productid"),
            F.col("product_type").alias("producttypeid"),
            F.col("product_category_id").alias("productcategoryid"),
            F.col("product").alias("productname"),
            "producttype",
            "productcategory",
            price.alias("productretailprice"),
            wholesale.alias("productwholesaleprice"),
            cost.alias("productcost"),
            (price - cost).alias("productretailprofit"),
            (wholesale - cost).alias("productwholesaleunitprofit"),
            F.when(price != 0, (price - cost) / price * 100).alias("productprofitmarginunitpercent"),
        )
    )


def build_dim_product(product: DataFrame, product_type: DataFrame, product_category: DataFrame) -> DataFrame:
    """The product members, numbered, plus Unknown."""
    return _numbered("dim_product", product_members(product, product_type, product_category))
