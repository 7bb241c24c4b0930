"""Runs a query both on Spark and, through its equivalent SQL, on DuckDB, and compares the results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from starmart.plans import jobs
from starmart.plans.sql_statements import compose
from starmart.schemas import FEEDS

REL_TOL = 1e-9


def duckdb_with_feeds(staging_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for feed in FEEDS:
        con.execute(f"CREATE VIEW {feed} AS SELECT * FROM read_parquet('{staging_dir}/{feed}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6) if abs(v) < 1e12 else float(f"{v:.12g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _close(a, b) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=REL_TOL, abs_tol=1e-6):
                return False
        elif x != y:
            return False
    return True


def compare(spark, staging_dir: str, name: str, con=None) -> tuple[bool, str]:
    """(equal, explanation) for query ``name`` on Spark against its equivalent SQL."""
    con = con or duckdb_with_feeds(staging_dir)
    spark_df = getattr(jobs, name)(spark, staging_dir)
    mine = [tuple(_norm(v) for v in row) for row in spark_df.collect()]
    cur = con.execute(compose(name))
    theirs = [tuple(_norm(v) for v in row) for row in cur.fetchall()]
    their_cols = [d[0] for d in cur.description]
    if spark_df.columns != their_cols:
        return False, f"columns differ: {spark_df.columns} vs {their_cols}"
    a, b = Counter(mine), Counter(theirs)
    if a == b:
        return True, f"{len(mine)} rows equal"
    only_a, only_b = sorted((a - b).elements(), key=repr), sorted((b - a).elements(), key=repr)
    if len(only_a) == len(only_b) and all(_close(x, y) for x, y in zip(only_a, only_b)):
        return True, f"{len(mine)} rows equal within tolerance"
    return False, f"{len(mine)} vs {len(theirs)} rows; spark only {only_a[:3]}; sql only {only_b[:3]}"
