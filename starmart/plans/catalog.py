"""Publishing the warehouse and its reports in a lasting database.

The database holds the ten tables, a view of each and a view for each of sixteen reports. It
belongs to the catalog, not to the session that publishes it, so dashboards and SQL users read it from sessions of their own
(permanently if the catalog itself is permanent, such as a Hive metastore).
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.warehouse import TABLE_COMMENTS, TABLES, Warehouse

#: The stores that the reports cover, and the sales of those stores that have a date.
_STORES = "('Store Number 10', 'Store Number 21')"
_SALES = f"""(
    SELECT f.*, CAST(f.dimsaledateid DIV 10000 AS INT) AS year, s.storename AS store_name
    FROM fact_salesactual f JOIN dim_store s ON f.dimstoreid = s.dimstoreid
    WHERE s.storename IN {_STORES} AND f.dimsaledateid <> -1)"""


def _mean(column: str) -> str:
    return f"try_divide(CAST(SUM(CAST({column} AS DECIMAL(38, 10))) AS DOUBLE), CAST(COUNT({column}) AS DOUBLE))"


#: Comment and query of each report's view, in an order in which each reads only earlier ones. Names resolve in the database.
REPORTS = {
    "profit_avgs": ("Mean unit profit margin of the products in each category", f"""
        SELECT productcategory AS product_category, {_mean('productprofitmarginunitpercent')} AS avg_margin
        FROM dim_product GROUP BY productcategory"""),
    "v_yearly_product_targets": ("Unit targets by product name and year", """
        SELECT DISTINCT CAST(t.dimtargetdateid DIV 10000 AS INT) AS target_year, t.producttargetsalesquantity AS target_quantity,
            p.productname AS product_name
        FROM fact_productsalestarget t JOIN dim_product p ON t.dimproductid = p.dimproductid WHERE t.dimtargetdateid <> -1"""),
    "v_yearly_seller_targets": ("Distinct yearly sales targets of the reported stores", f"""
        SELECT DISTINCT CAST(t.dimtargetdateid DIV 10000 AS INT) AS target_year, s.storename AS store_name,
            t.salestargetamount AS target_amount
        FROM fact_srcsalestarget t JOIN dim_store s ON t.dimstoreid = s.dimstoreid
        WHERE t.dimtargetdateid <> -1 AND s.storename IN {_STORES}"""),
    "v_yearly_sales": ("Units sold by year, product name and reported store", f"""
        SELECT f.year, SUM(f.salesquantity) AS yearly_quantity, p.productname AS product_name, f.store_name
        FROM {_SALES} f JOIN dim_product p ON f.dimproductid = p.dimproductid GROUP BY f.year, p.productname, f.store_name"""),
    "v_sales_comparisons": ("List profit of the reported stores beside their targets", """
        SELECT sold.sales_profits, t.target_year, t.store_name, t.target_amount
        FROM v_yearly_seller_targets t JOIN (
            SELECT y.year, y.store_name,
                CAST(SUM(CAST(y.yearly_quantity * p.productretailprofit AS DECIMAL(38, 6))) AS DOUBLE) AS sales_profits
            FROM v_yearly_sales y JOIN dim_product p ON y.product_name = p.productname GROUP BY y.year, y.store_name
        ) sold ON t.target_year = sold.year AND t.store_name = sold.store_name"""),
    "v_pcts": ("List profit of the reported stores in percent of their mean target", """
        SELECT try_divide(a.targets * c.sales_profits, a.total) * 100 AS percentage, c.*
        FROM v_sales_comparisons c JOIN (
            SELECT store_name, COUNT(*) AS targets, SUM(target_amount) AS total FROM v_yearly_seller_targets GROUP BY store_name
        ) a ON c.store_name = a.store_name"""),
    "v_profits": ("Sales lines of the reported stores with the product's margin", f"""
        SELECT p.productprofitmarginunitpercent AS margin_percent, f.*
        FROM fact_salesactual f JOIN dim_store s ON f.dimstoreid = s.dimstoreid LEFT JOIN dim_product p ON f.dimproductid = p.dimproductid
        WHERE s.storename IN {_STORES}"""),
    "v_avg_profits": ("Mean product margin for each line, by reported store and year", f"""
        SELECT {_mean('p.productprofitmarginunitpercent')} AS avg_margin, f.year, f.store_name
        FROM {_SALES} f LEFT JOIN dim_product p ON f.dimproductid = p.dimproductid GROUP BY f.year, f.store_name"""),
    "v_bonus2": ("Sum of the reported stores' percentages by year", """
        SELECT target_year AS year, CAST(SUM(CAST(percentage AS DECIMAL(38, 10))) AS DOUBLE) AS total_performance
        FROM v_pcts GROUP BY target_year"""),
    "v_bonus": ("Sum of the reported stores' percentages in 2013", """
        SELECT CAST(SUM(CAST(percentage AS DECIMAL(38, 10))) AS DOUBLE) AS total_performance FROM v_pcts WHERE target_year = 2013"""),
    "v_bonus_allocations2": ("A bonus of two million for each year, split by percentage", """
        SELECT p.store_name, b.year, p.percentage, b.total_performance, try_divide(p.percentage, b.total_performance) AS share,
            try_divide(p.percentage, b.total_performance) * 2000000D AS bonus
        FROM v_pcts p JOIN v_bonus2 b ON p.target_year = b.year"""),
    "v_bonus_allocations": ("A bonus of two million for 2013, split by percentage", """
        SELECT store_name, percentage, total_performance, share, bonus FROM v_bonus_allocations2 WHERE year = 2013"""),
    "v_day_sales": ("Units sold by product name, weekday, year and reported store", f"""
        SELECT p.productname AS product_name, d.day_name, f.year, f.store_name, SUM(f.salesquantity) AS daily_sales
        FROM {_SALES} f JOIN dim_product p ON f.dimproductid = p.dimproductid JOIN dim_date d ON f.dimsaledateid = d.date_pkey
        GROUP BY p.productname, d.day_name, f.year, f.store_name"""),
    "v_day_totals": ("Mean units for each product by weekday, reported store and year", """
        SELECT day_name, store_name, year, try_divide(CAST(SUM(daily_sales) AS DOUBLE), CAST(COUNT(daily_sales) AS DOUBLE)) AS daily_average
        FROM v_day_sales GROUP BY day_name, store_name, year"""),
    "v_location_sales": ("Realized profit of every store by city, state and year", """
        SELECT CAST(SUM(CAST(f.saletotalprofit AS DECIMAL(38, 6))) AS DOUBLE) AS total_profit, s.storename AS store_name, l.city,
            l.state_province, CAST(f.dimsaledateid DIV 10000 AS INT) AS year
        FROM fact_salesactual f JOIN dim_store s ON f.dimstoreid = s.dimstoreid JOIN dim_location l ON f.dimlocationid = l.dimlocationid
        WHERE f.dimstoreid <> -1 AND f.dimsaledateid <> -1
        GROUP BY s.storename, l.city, l.state_province, CAST(f.dimsaledateid DIV 10000 AS INT)"""),
    "v_category_sales": ("Realized profit by product category, year and reported store", f"""
        SELECT p.productcategory AS product_category, CAST(SUM(CAST(f.saletotalprofit AS DECIMAL(38, 6))) AS DOUBLE) AS total_profit,
            f.year, f.store_name
        FROM {_SALES} f JOIN dim_product p ON f.dimproductid = p.dimproductid GROUP BY p.productcategory, f.year, f.store_name"""),
}


def publish_catalog(wh: Warehouse, database: str, parallelism: int = 4) -> list[str]:
    """Publish the tables, a view of each and the report views in ``database``; return their names.

    The tables are copied to a new folder at the database's location. Only then do their names move there, one after another, and no
    name is ever missing. Earlier copies stay, for readers who still use them.
    """
    own = wh.spark.newSession()  # the caller's current database stays as it is
    own.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    own.sql(f"USE {database}")
    build = f"{own.catalog.getDatabase(database).locationUri}/build-{uuid.uuid4().hex[:12]}"
    order = {"fact_salesactual": ("dimsaledateid", "dimstoreid")}  # so that reports skip other years' files and row groups
    with ThreadPoolExecutor(parallelism) as pool:
        for written in [pool.submit(wh.tables[table].sortWithinPartitions(*order.get(table, wh.tables[table].columns[:1])).write.parquet,
                                    f"{build}/{table}") for table in TABLES]:
            written.result()
    for table in TABLES:
        if own.catalog.tableExists(table):
            own.sql(f"ALTER TABLE {table} SET LOCATION '{build}/{table}'")
            own.catalog.refreshTable(table)
        else:
            own.catalog.createTable(table, path=f"{build}/{table}", source="parquet", description=TABLE_COMMENTS[table])
        own.sql(f"CREATE OR REPLACE VIEW v_{table} COMMENT '{TABLE_COMMENTS[table]}' AS SELECT {', '.join(wh.tables[table].columns)} FROM {table}")
    for view, (comment, query) in REPORTS.items():
        own.sql(f"CREATE OR REPLACE VIEW {view} COMMENT \"{comment}\" AS {query}")
    return [*TABLES, *(f"v_{table}" for table in TABLES), *REPORTS]


def published_relations(spark: SparkSession, database: str) -> DataFrame:
    """Each table and view of ``database`` with its width and rows, as a session of its own reads them."""
    reader = spark.newSession()
    kinds = {t.name: "view" if t.tableType == "VIEW" else "table" for t in reader.catalog.listTables(database)}

    def measured(name: str) -> DataFrame:
        relation = reader.table(f"{database}.{name}")
        return relation.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("relation_name"), F.lit(kinds[name]).alias("relation_type"),
            F.lit(len(relation.columns)).alias("column_count"), "row_count")

    return reduce(DataFrame.unionByName, [measured(name) for name in sorted(kinds)])
