"""Surrogate keys, Unknown members and natural-key lookups.

``assign_surrogate_keys`` numbers the members of a dimension 1..n in the
order of their natural key without a single-partition window: the rows are
range-partitioned and sorted on the key, every row records its partition
and position, the result is written once to the shared scratch folder (range
boundaries are sampled, so the partitioning must be fixed before it is
counted), and each partition's offset is the running total of the partition
sizes. The offsets table has one row per partition, so broadcasting it is
bounded by the partition count, not by the data.

The numbering equals ``row_number() over (order by <natural key>)`` with
nulls first, which makes the keys reproducible by any SQL engine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructType

from starmart.session import copy_path

UNKNOWN_KEY = -1
UNKNOWN_TEXT = "Unknown"

# monotonically_increasing_id() puts the partition index above this bit.
_PARTITION_SHIFT = 33
_POSITION_MASK = (1 << _PARTITION_SHIFT) - 1


def _order(columns: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in columns]


def assign_surrogate_keys(df: DataFrame, key: str, order_by: Sequence[str],
                          partitions: int | None = None) -> DataFrame:
    """Prepend ``key``: 1..n in the order of ``order_by`` (ascending, nulls first).

    ``order_by`` must identify each row (for instance the natural key, or all
    columns of a distinct projection) for the numbering to be unique and
    repeatable. The rows are materialized once under the scratch folder.
    """
    spark = df.sparkSession
    order = _order(order_by)
    # Without an explicit count, adaptive execution may merge neighbouring
    # ranges of a small input; merged ranges stay in key order.
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    positioned = (
        ranged
        .sortWithinPartitions(*order)
        .withColumn("_row_id", F.monotonically_increasing_id())
    )
    path = copy_path(spark, f"keys-{key}")
    positioned.write.parquet(path)
    staged = spark.read.schema(positioned.schema).parquet(path).withColumn("_part", F.shiftright("_row_id", _PARTITION_SHIFT))
    sizes = staged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(running), F.lit(0)).alias("_offset"))
    numbered = staged.join(F.broadcast(offsets), "_part").withColumn(
        key, F.col("_offset") + F.col("_row_id").bitwiseAND(F.lit(_POSITION_MASK)) + 1
    )
    return numbered.select(key, *df.columns)


def unknown_member(dim: DataFrame) -> DataFrame:
    """One row in ``dim``'s schema: -1 in every numeric column, 'Unknown' in every text column."""
    values = []
    for f in dim.schema.fields:
        if isinstance(f.dataType, NumericType):
            values.append(F.lit(UNKNOWN_KEY).cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, StringType):
            values.append(F.lit(UNKNOWN_TEXT).alias(f.name))
        else:
            values.append(F.lit(None).cast(f.dataType).alias(f.name))
    return dim.sparkSession.range(1).select(*values)


def add_unknown_member(dim: DataFrame) -> DataFrame:
    """``dim`` plus its Unknown member (see ``unknown_member``)."""
    return dim.unionByName(unknown_member(dim))


# A lookup value carried by at least this many rows is joined apart from the
# rest, so that one value cannot leave one task with a large share of a join.
HOT_KEY_ROWS = 1_000_000
# Largest number of such values handled apart (the most frequent first); each
# carries HOT_KEY_ROWS rows or more, so the list is bounded by the data.
MAX_HOT_KEYS = 1000


def _comparable(df: DataFrame, column: str) -> Column:
    """``column`` as a value that can be listed in ``isin``: struct keys as their JSON text."""
    c = F.col(column)
    return F.to_json(c) if isinstance(df.schema[column].dataType, StructType) else c


def hot_values(df: DataFrame, column: str) -> list:
    """The values of ``column`` carried by at least ``HOT_KEY_ROWS`` rows, most frequent first.

    One aggregation with map-side partial counts; the collected list holds at
    most ``MAX_HOT_KEYS`` values (struct keys as their JSON text).
    """
    value = _comparable(df, column).alias("_value")
    counts = df.filter(F.col(column).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_rows"))
    hot = counts.filter(F.col("_rows") >= HOT_KEY_ROWS).orderBy(F.desc("_rows")).limit(MAX_HOT_KEYS)
    return [r["_value"] for r in hot.collect()]


def lookup_key(df: DataFrame, dim: DataFrame, left_on: str, right_on: str, key: str, alias: str,
               broadcast: bool = False, split_nulls: bool = False,
               carry: dict[str, str] | None = None, split_hot: bool | None = None) -> DataFrame:
    """Add ``alias``: the ``key`` of every ``dim`` row whose ``right_on`` equals ``left_on``.

    A row matching several members appears once per member; a row matching
    none, or with a null ``left_on``, gets -1. ``broadcast`` is for a
    dimension of bounded size. ``carry`` maps other member columns to output
    names; they stay null when nothing matches.

    A lookup that shuffles can split its input three ways: ``split_nulls``
    sends rows with a null lookup value (a party most transactions lack)
    straight to -1 instead of into one task, and ``split_hot`` (on by default
    for shuffled lookups) joins the rows of values carried by at least
    ``HOT_KEY_ROWS`` rows to a broadcast of just those values' members, so
    only the remaining rows are shuffled.
    """
    carry = carry or {}
    right = dim.select(
        F.col(right_on).alias("_lookup_value"),
        F.col(key).alias(alias),
        *[F.col(c).alias(a) for c, a in carry.items()],
    )
    right = right.filter(F.col("_lookup_value").isNotNull())

    def join(part: DataFrame, members: DataFrame) -> DataFrame:
        joined = part.join(members, part[left_on] == members["_lookup_value"], "left")
        return joined.drop("_lookup_value").withColumn(alias, F.coalesce(F.col(alias), F.lit(UNKNOWN_KEY)))

    if broadcast:
        return join(df, F.broadcast(right))
    if split_hot is None:
        split_hot = not df.isStreaming  # a stream's rows can't be counted beforehand
    known = df.filter(F.col(left_on).isNotNull()) if split_nulls else df
    hot = hot_values(known, left_on) if split_hot else []
    if hot:
        is_hot = _comparable(known, left_on).isin(hot)
        hot_members = F.broadcast(right.filter(_comparable(right, "_lookup_value").isin(hot)))
        matched = join(known.filter(is_hot), hot_members).unionByName(
            join(known.filter(~is_hot | F.col(left_on).isNull()), right))
    else:
        matched = join(known, right)
    if not split_nulls:
        return matched
    missing = {alias: F.lit(UNKNOWN_KEY).cast(dim.schema[key].dataType)}
    missing.update({a: F.lit(None).cast(dim.schema[c].dataType) for c, a in carry.items()})
    unknown = df.filter(F.col(left_on).isNull()).withColumns(missing)
    return matched.unionByName(unknown)
