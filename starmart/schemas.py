"""Declared schemas of the twelve staging feeds.

Feeds bind fields by position, so each schema lists the columns in file
order. Every column is nullable: the staging layer keeps what arrives and the
quality checks report what the warehouse will refuse. Ids, counts and years
are longs, money and weights doubles, everything else text (dates included,
which stay raw until parsed).
"""

from __future__ import annotations

from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

# Longest text value the warehouse accepts in any column.
TEXT_LIMIT = 255

# The four bookkeeping columns that follow the business columns of most feeds.
AUDIT_COLUMNS = ("created_date", "created_by", "modified_date", "modified_by")


def _schema(*columns: tuple[str, str]) -> StructType:
    types = {"long": LongType(), "double": DoubleType(), "string": StringType()}
    fields = []
    for name, kind in columns:
        if name == "AUDIT":
            fields.extend(StructField(c, StringType(), True) for c in AUDIT_COLUMNS)
        else:
            fields.append(StructField(name, types[kind], True))
    return StructType(fields)


_AUDIT = ("AUDIT", "")

STAGING_SCHEMAS: dict[str, StructType] = {
    "stage_channel_category": _schema(
        ("channel_category_id", "long"), ("channel_category", "string"), _AUDIT
    ),
    "stage_channel": _schema(
        ("channel_id", "long"), ("channel_category_id", "long"), ("channel", "string"), _AUDIT
    ),
    "stage_product_category": _schema(
        ("product_category_id", "long"), ("product_category", "string"), _AUDIT
    ),
    "stage_product_type": _schema(
        ("product_type_id", "long"), ("product_category_id", "long"), ("product_type", "string"), _AUDIT
    ),
    "stage_product": _schema(
        ("product_id", "long"), ("product_type", "long"), ("product", "string"), ("color", "string"),
        ("style", "string"), ("unit_of_measure", "long"), ("weight", "double"), ("price", "double"),
        ("cost", "double"), _AUDIT, ("wholesale_price", "double"),
    ),
    "stage_store": _schema(
        ("store_id", "long"), ("subsegment", "long"), ("store_number", "long"), ("store_manager", "string"),
        ("address", "string"), ("city", "string"), ("stateprovince", "string"), ("country", "string"),
        ("postal_code", "long"), ("phone_number", "string"), _AUDIT,
    ),
    "stage_reseller": _schema(
        ("reseller_id", "string"), ("contact", "string"), ("email_address", "string"), ("address", "string"),
        ("city", "string"), ("stateprovince", "string"), ("country", "string"), ("postal_code", "long"),
        ("phone_number", "string"), _AUDIT, ("reseller_name", "string"),
    ),
    "stage_customer": _schema(
        ("customer_id", "string"), ("subsegment", "long"), ("firstname", "string"), ("lastname", "string"),
        ("gender", "string"), ("email_address", "string"), ("address", "string"), ("city", "string"),
        ("stateprovince", "string"), ("country", "string"), ("postal_code", "long"),
        ("phone_number", "string"), _AUDIT,
    ),
    "stage_sales_header": _schema(
        ("sales_header", "long"), ("date", "string"), ("channel_id", "long"), ("store_id", "long"),
        ("customer_id", "string"), ("reseller_id", "string"), _AUDIT,
    ),
    "stage_sales_detail": _schema(
        ("sales_detail_id", "long"), ("sales_header", "long"), ("product_id", "long"),
        ("sales_quantity", "long"), ("sales_amount", "double"), _AUDIT,
    ),
    "stage_target_data_channel": _schema(
        ("year", "long"), ("channel_name", "string"), ("target_name", "string"),
        ("target_sales_amount", "long"),
    ),
    "stage_target_data_product": _schema(
        ("product_id", "long"), ("product", "string"), ("year", "long"), ("sales_quantity_target", "long"),
    ),
}

FEEDS = tuple(STAGING_SCHEMAS)


def text_columns(feed: str) -> list[str]:
    return [f.name for f in STAGING_SCHEMAS[feed].fields if isinstance(f.dataType, StringType)]
