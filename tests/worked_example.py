"""A small, hand-checkable retail data set, written as staging feeds.

All names, addresses and amounts are made up for the tests.
"""

from __future__ import annotations

from starmart.schemas import STAGING_SCHEMAS

AUDIT = ("2012-12-01 00:00:00", "loader", None, None)

ADDRESSES = {
    10: ("1 Elm St", "Springfield", 11111, "Ohio", "United States"),
    21: ("2 Oak St", "Shelbyville", 22222, "Ohio", "United States"),
    5: ("3 Pine St", "Capital City", 33333, "Ohio", "United States"),
    "R1": ("4 Birch St", "Ogdenville", 44444, "Ohio", "United States"),
}

# line, header, date, channel, store id, customer, reseller, product id, quantity, amount
LINES = [
    (1, 1, "1/7/13", 1, 1, None, None, 100, 4, 80.0),
    (2, 1, "1/7/13", 1, 1, None, None, 200, 2, 90.5),
    (3, 2, "01/07/13", 1, 1, None, None, 100, 2, 40.0),
    (4, 3, "1/7/13", 1, 2, "C1", None, 200, 3, 150.0),
    (5, 4, "2/3/14", 1, 1, None, None, 100, 4, 80.0),
    (6, 5, "2/3/14", 1, 2, None, None, 200, 6, 300.0),
    (7, 6, "1/7/13", 2, None, "C1", None, 100, 1, 20.0),
    (8, 7, "1/7/13", 3, None, None, "R1", 100, 10, 150.0),
    (9, 8, "1/7/13", 1, 3, None, None, 100, 1, 20.0),
    (10, 9, "1/5/15", 9, 1, None, None, 100, 1, 20.0),
    (11, 99, None, None, None, None, None, 100, 1, 20.0),
]


def feeds_rows() -> dict[str, list[tuple]]:
    store_rows = []
    for store_id, number in ((1, 10), (2, 21), (3, 5)):
        a = ADDRESSES[number]
        store_rows.append((store_id, 1, number, f"Manager {number}", a[0], a[1], a[3], a[4], a[2], "555-0100",
                           *AUDIT))
    r = ADDRESSES["R1"]
    c = ADDRESSES[10]
    customer = ("C1", 1, "Ann", "Lee", "F", "ann@example.com", c[0], c[1], c[3], c[4], c[2], "555-0101", *AUDIT)
    headers = {}
    for line in LINES:
        if line[1] != 99:
            headers[line[1]] = (line[1], line[2], line[3], line[4], line[5], line[6], *AUDIT)
    return {
        "stage_channel_category": [(1, "Retail", *AUDIT), (2, "Digital", *AUDIT)],
        "stage_channel": [(1, 1, "Boutique", *AUDIT), (2, 2, "On-line", *AUDIT), (3, 1, "Outlet", *AUDIT)],
        "stage_product_category": [(1, "Apparel", *AUDIT), (2, "Accessories", *AUDIT)],
        "stage_product_type": [(11, 1, "Shirts", *AUDIT), (21, 2, "Belts", *AUDIT)],
        "stage_product": [
            (100, 11, "Shirt", "Blue", "Slim", 1, 0.2, 20.0, 10.0, *AUDIT, 15.0),
            (200, 21, "Belt", "Black", "Classic", 1, 0.3, 50.0, 30.0, *AUDIT, 40.0),
        ],
        "stage_store": store_rows,
        "stage_reseller": [("R1", "Bob Ray", "bob@example.com", r[0], r[1], r[3], r[4], r[2], "555-0102", *AUDIT,
                            "Ray Supply")],
        "stage_customer": [customer, customer],
        "stage_sales_header": list(headers.values()),
        "stage_sales_detail": [(ln[0], ln[1], ln[7], ln[8], ln[9], *AUDIT) for ln in LINES],
        "stage_target_data_channel": [
            (2013, "Boutique", "Store Number 10", 1000), (2014, "Boutique", "Store Number 10", 3000),
            (2013, "Boutique", "Store Number 21", 2000), (2014, "Boutique", "Store Number 21", 2000),
        ],
        "stage_target_data_product": [(100, "Shirt", 2013, 50), (200, "Belt", 2013, 20), (100, "Shirt", 2015, 60)],
    }


def irregular_rows() -> dict[str, list[tuple]]:
    """The same data set with a return, a line without quantity, a header sent twice, a customer at two addresses,
    two stores that share a number, and a transaction recorded late."""
    rows = feeds_rows()
    store, reseller, customer = rows["stage_store"][1], rows["stage_reseller"][0], rows["stage_customer"][0]
    rows["stage_store"].append((4, *store[1:4], "8 Yew St", *store[5:]))
    rows["stage_reseller"] = [(*reseller[:8], "5" * 256, *reseller[9:])]
    rows["stage_customer"] += [("C2", *customer[1:]), ("C2", *customer[1:4], None, customer[5], "9 Fir St", *customer[7:])]
    repeated = next(h for h in rows["stage_sales_header"] if h[0] == 5)
    rows["stage_sales_header"] += [
        repeated,
        (10, "2/3/14", 2, 2, None, None, "2014-02-10 00:00:00", *AUDIT[1:]),
        (11, "7/4/14", 1, 1, "C2", None, "2014-07-20 00:00:00", *AUDIT[1:]),
        (12, "2/3/14", 1, 4, None, None, *AUDIT),
    ]
    rows["stage_sales_detail"] += [
        (12, 10, 100, -2, -40.0, *AUDIT), (13, 10, 200, 0, 0.0, *AUDIT), (14, 11, 100, 5, 100.0, *AUDIT), (15, 12, 200, 1, 50.0, *AUDIT)]
    rows["stage_target_data_channel"].append((2013, "Outlet", "Ray Supply", 600))
    return rows


def write_feeds(spark, folder: str, rows: dict[str, list[tuple]] | None = None) -> str:
    rows = rows or feeds_rows()
    for feed, schema in STAGING_SCHEMAS.items():
        spark.createDataFrame(rows.get(feed, []), schema).coalesce(1).write.parquet(f"{folder}/{feed}.parquet")
    return folder
