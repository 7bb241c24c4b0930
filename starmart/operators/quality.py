"""Generic data-quality operators: column contracts, key uniqueness, orphans.

Each takes arbitrary DataFrames and returns a small DataFrame of findings,
computed with one aggregation per input where possible, so a check over a
large feed is a single scan with map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starmart.schemas import TEXT_LIMIT


def column_contract_violations(df: DataFrame, name: str, columns: Sequence[str],
                               text_limit: int = TEXT_LIMIT) -> DataFrame:
    """One row per column: nulls and text values longer than ``text_limit`` characters.

    Columns: feed, column_name, null_count, too_long (0 for non-text columns).
    The feed is scanned once; the single row of counts is then spread into
    one row per column.
    """
    aggs = []
    for c in columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n_{c}"))
        if isinstance(df.schema[c].dataType, StringType):
            aggs.append(F.count_if(F.char_length(c) > text_limit).alias(f"l_{c}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"l_{c}"))
    counts = df.agg(*aggs)
    per_column = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("null_count"),
                 F.col(f"l_{c}").alias("too_long"))
        for c in columns
    ])
    return counts.select(F.lit(name).alias("feed"), F.inline(per_column))


def key_violations(df: DataFrame, name: str, key: str) -> DataFrame:
    """Key values that are null or occur in more than one row.

    Columns: feed, key_value (the key as text, null for null keys),
    row_count and distinct_rows (different whole rows with that key).
    """
    # Rows are told apart by a 64-bit hash, which also covers where the nulls are: hashing skips them.
    row_hash = F.xxhash64(*df.columns, *[F.col(c).isNull() for c in df.columns])
    per_key = df.select(F.col(key).alias("_key"), row_hash.alias("_row")).groupBy("_key").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("_row").alias("distinct_rows")
    )
    return per_key.filter(F.col("_key").isNull() | (F.col("row_count") > 1)).select(
        F.lit(name).alias("feed"), F.col("_key").cast("string").alias("key_value"), "row_count", "distinct_rows"
    )


def orphan_reference_counts(children: dict[str, DataFrame], parents: dict[str, DataFrame],
                            links: Sequence[tuple[str, str, str, str]]) -> DataFrame:
    """Counts of non-null references that name no parent key, per link.

    ``links`` holds (child table, column, parent table, column); the result
    has one row per link named 'child.column -> parent.column', with
    child_rows (non-null references), orphan_rows and orphan_values
    (distinct orphan values). Each child and parent table is scanned once for
    all its links: every child table's references are unpivoted into (link,
    value) rows in one pass, values compared as text (exact: case and spaces
    count), and a single join against the parents' distinct keys, tagged by
    link, serves all links. Null references are neither orphans nor counted.
    """
    def name(c: str, cc: str, p: str, pc: str) -> str:
        return f"{c}.{cc} -> {p}.{pc}"

    refs = []
    for child in dict.fromkeys(c for c, _, _, _ in links):
        pairs = [F.struct(F.lit(name(c, cc, p, pc)).alias("link"), F.col(cc).cast("string").alias("ref"))
                 for c, cc, p, pc in links if c == child]
        refs.append(children[child].select(F.inline(F.array(*pairs))).filter(F.col("ref").isNotNull()))
    keys = []
    for parent in dict.fromkeys(p for _, _, p, _ in links):
        pairs = [F.struct(F.lit(name(c, cc, p, pc)).alias("link"), F.col(pc).cast("string").alias("key"))
                 for c, cc, p, pc in links if p == parent]
        keys.append(parents[parent].select(F.inline(F.array(*pairs))).filter(F.col("key").isNotNull()))
    all_refs = refs[0]
    for r in refs[1:]:
        all_refs = all_refs.unionByName(r)
    all_keys = keys[0]
    for k in keys[1:]:
        all_keys = all_keys.unionByName(k)
    all_keys = all_keys.distinct().withColumn("_found", F.lit(True))
    # Counted before the join, so that a value named by many rows is one row in it.
    all_refs = all_refs.groupBy("link", "ref").agg(F.count(F.lit(1)).alias("_rows"))
    joined = all_refs.join(all_keys, (all_refs["link"] == all_keys["link"]) & (all_refs["ref"] == all_keys["key"]),
                           "left").select(all_refs["link"], "_rows", "_found")
    orphan = F.col("_found").isNull()
    counted = joined.groupBy("link").agg(
        F.sum("_rows").alias("child_rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("_rows"))), F.lit(0)).alias("orphan_rows"),
        F.count_if(orphan).alias("orphan_values"),
    )
    return counted


def declared_key_violations(tables: dict[str, DataFrame], primary: dict[str, str],
                            foreign: dict[str, Sequence[str]]) -> DataFrame:
    """One row for each declared key with its rows, nulls and violations, also where nothing is wrong.

    ``primary`` names each parent table's key. A column in ``foreign`` refers to
    the primary key of its name, or to ``date_pkey`` if no key has that name.
    Every table is read once and summed to one row per value before the join.
    """
    counted = []
    for table, columns in {t: [*([primary[t]] if t in primary else []), *foreign.get(t, ())] for t in {**primary, **foreign}}.items():
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("value")) for c in columns])
        counted.append(tables[table].select(F.lit(table).alias("table_name"), F.inline(pairs)).groupBy(
            "table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("rows")))
    values = reduce(DataFrame.unionByName, counted)
    parents = reduce(DataFrame.unionByName, [
        tables[t].select(F.lit(k).alias("parent"), F.col(k).cast("long").alias("value")).filter(F.col("value").isNotNull()).distinct()
        for t, k in primary.items()]).withColumn("found", F.lit(True))
    own_key = reduce(lambda a, b: a | b, [(F.col("table_name") == t) & (F.col("column_name") == k) for t, k in primary.items()])
    parent = F.when(F.col("column_name").isin(*primary.values()), F.col("column_name")).otherwise("date_pkey")
    joined = values.withColumns({"parent": parent, "own": own_key}).join(parents, ["parent", "value"], "left")
    broken = F.col("value").isNotNull() & F.when(F.col("own"), F.col("rows") > 1).otherwise(F.col("found").isNull())
    sums = joined.groupBy("table_name", "column_name").agg(
        F.sum("rows").alias("row_count"), F.sum(F.when(F.col("value").isNull(), F.col("rows"))).alias("null_count"),
        F.sum(F.when(broken, F.col("rows"))).alias("violations"), F.count_if(broken).alias("violating_values"))
    declared = [(t, k, "primary") for t, k in primary.items()] + [(t, c, "foreign") for t, cs in foreign.items() for c in cs]
    keys = values.sparkSession.createDataFrame(declared, "table_name string, column_name string, key_type string")
    return keys.join(sums, ["table_name", "column_name"], "left").fillna(0).select(
        "table_name", "column_name", "key_type", "row_count", "null_count", "violations", "violating_values")


def column_profile(df: DataFrame, feed: str) -> DataFrame:
    """One row for each column: rows, nulls, empty texts and characters of all texts, from one scan."""
    zero = F.lit(0).cast("long")
    columns = []
    for f in df.schema.fields:
        c, is_text = F.col(f.name), isinstance(f.dataType, StringType)
        columns.append(F.struct(
            F.lit(f.name).alias("column_name"), F.count(F.lit(1)).alias("row_count"), F.count_if(c.isNull()).alias("null_count"),
            (F.count_if(c == "") if is_text else zero).alias("empty_count"),
            (F.coalesce(F.sum(F.char_length(c)), zero) if is_text else zero).alias("text_length")))
    return df.agg(F.array(*columns).alias("columns")).select(F.lit(feed).alias("feed"), F.inline("columns"))


def enforce_contract(df: DataFrame, table: str, not_null: Sequence[str],
                     text_limit: int = TEXT_LIMIT) -> DataFrame:
    """``df`` with every row checked as it is written: a violation fails the job.

    Each ``not_null`` column raises on a null, and every text column raises on
    a value longer than ``text_limit`` characters. The checks wrap the output
    columns themselves, so the optimizer cannot prune them away.
    """
    checked = []
    for f in df.schema.fields:
        c = F.col(f.name)
        guarded = c
        if isinstance(f.dataType, StringType):
            guarded = F.when(F.char_length(c) > text_limit, F.raise_error(
                F.lit(f"{table}.{f.name} is longer than {text_limit} characters"))).otherwise(guarded)
        if f.name in not_null:
            guarded = F.when(c.isNull(), F.raise_error(F.lit(f"{table}.{f.name} is null"))).otherwise(guarded)
        checked.append(guarded.alias(f.name) if guarded is not c else c)
    return df.select(*checked)
