"""Customer history, linked accounts and late sales on small made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from starmart.plans.customers import link_accounts
from starmart.plans.history import address_versions, late_sales, load_of, quarter_name
from starmart.schemas import STAGING_SCHEMAS


def customers(spark, *rows):
    """Made-up accounts: id, email, first name, city, day of creation."""
    schema = STAGING_SCHEMAS["stage_customer"]
    known = {"subsegment": 1, "lastname": "Doe", "address": "1 Elm St", "stateprovince": "Ohio", "country": "US", "postal_code": 1, "created_by": "x"}
    values = [{**known, "customer_id": i, "email_address": e, "firstname": f, "city": c, "created_date": f"{day} 08:00:00"} for i, e, f, c, day in rows]
    return spark.createDataFrame([tuple(v.get(n) for n in schema.fieldNames()) for v in values], schema)


def test_accounts_link_in_chains(spark):
    day = "2013-01-01"
    found = link_accounts(customers(
        spark, ("c", "A@x", "Ann", "Rome", day), ("b", " a@x ", "Bob", "Oslo", day), ("a", "b@x", " BOB", "oslo", day), ("C", "c@x", "Cy", None, day),
        ("d", "", "Cy", None, day), ("e", " ", "Di", "Bonn", day), ("e", "e@x", "Di", "Kiel", day), *[(f"z{i}", "z@x", f"Z{i}", "Bern", day) for i in range(40)]))
    got = {r.customer_id: (r.person_id, r.accounts) for r in found.collect()}
    assert {k: v for k, v in got.items() if k[0] != "z"} == {
        "a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "C": ("C", 1), "d": ("d", 1), "e": ("e", 1)}
    assert {v for k, v in got.items() if k[0] == "z"} == {("z0", 40)}


def test_versions_begin_where_the_address_changes(spark):
    rows = [("a", "e", "f", city, day) for city, day in (
        ("Rome", "2013-01-01"), ("Rome", "2013-02-01"), ("Oslo", "2013-03-01"), (None, "2013-04-01"), (None, "2013-05-01"), ("Rome", "2013-06-01"),
        ("Bonn", "2013-06-01"))]
    got = address_versions(customers(spark, *rows, rows[0])).orderBy("version").collect()
    assert [(r.version, r.city, r.effective_date.month, r.current_row_ind) for r in got] == [
        (1, "Rome", 1, "N"), (2, "Oslo", 3, "N"), (3, None, 4, "N"), (4, "Rome", 6, "Y")]
    assert [r.expiration_date for r in got] == [*(r.effective_date for r in got[1:]), dt.date(9999, 12, 31)]


def test_late_sales_add_up(spark):
    fact = spark.createDataFrame([(201301, 20130105, 10), (201302, 20130331, 5), (201302, 20130401, None), (201302, -1, 2), (201304, 20130101, 1)],
                                 "load int, dimsaledateid int, salesamount long")
    assert {tuple(r) for r in late_sales(fact).collect()} == {
        ("2013-01", "2013-01", 1, 10, 10), ("2013-02", "2013-01", 1, 5, 15), ("2013-02", "2013-02", 1, 0, 0), ("2013-02", None, 1, 2, 2),
        ("2013-04", "2013-01", 1, 1, 16)}
    assert spark.range(1).select(quarter_name(load_of(F.lit("2013-12-31 23:59:59")))).first()[0] == "2013-04"
