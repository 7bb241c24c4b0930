"""Reading the corpus tables and small helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import scratch_path

#: White space between words: the ASCII blanks, as in ``bytes.split``.
BLANKS = " \t\n\x0b\x0c\r"

#: A value held by more than one in so many rows is joined apart from the others.
COMMON = 1000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """The words of a text, split at ASCII blanks; an empty array if there is none."""
    trimmed = F.btrim(text, F.lit(BLANKS))
    return F.when(trimmed != "", F.split(trimmed, "[ \\x09-\\x0D]+", -1)).otherwise(F.array().cast("array<string>"))


def join_common(rows: DataFrame, names: DataFrame, on: str, count: str) -> DataFrame:
    """The inner join of ``rows`` with ``names``, which has one row for each value of ``on`` and says how many rows hold it.

    A value in over one of ``COMMON`` rows would fill a task of its own. There are fewer than ``COMMON`` such values, so their
    names are broadcast and their rows stay where they are. Both inputs are read twice and should be written tables.
    """
    total = names.agg(F.sum(count)).first()[0] or 0
    common = F.broadcast(names.filter(F.col(count) * COMMON > total))
    if common.isEmpty():
        return rows.join(names, on)
    rare = rows.join(common.select(on), on, "left_anti").join(names.filter(F.col(count) * COMMON <= total), on)
    return rows.join(common, on).unionByName(rare)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The rows written to the shared scratch folder and read back.

    This cuts the lineage: later steps read files that every executor sees,
    so a lost executor costs no recomputation of what came before.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
