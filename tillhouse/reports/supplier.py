"""Supplier reports: revenue, average unit price and distribution by country.

The fact table has no supplier key, so each sale is attributed to its product's supplier. A
supplier's country is resolved through its city.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from tillhouse.functions.money import mean_money, to_money
from tillhouse.functions.text import coalesce_unknown
from tillhouse.operators.ranking import top_rows, with_group_totals, with_row_number
from tillhouse.reports.totals import SalesTotals


def _country() -> Column:
    return coalesce_unknown("supplier_country").alias("supplier_country")


def _average_price() -> Column:
    return mean_money("price_cents", "priced_orders").alias("avg_product_price")


def top_suppliers(totals: SalesTotals, count: int = 5) -> DataFrame:
    """Return the top suppliers by product revenue."""
    top_df = top_rows(
        totals.suppliers("supplier_name"), [desc("cents"), "supplier_name"], count
    )
    return top_df.select("supplier_name", to_money("cents").alias("total_revenue"))


def average_prices(totals: SalesTotals) -> DataFrame:
    """Return the average unit price across each supplier's sales, not weighted by quantity."""
    return totals.suppliers("supplier_name").select("supplier_name", _average_price())


def revenue_by_country(totals: SalesTotals) -> DataFrame:
    """Return revenue by supplier country, excluding sales without a supplier."""
    by_country = totals.suppliers("supplier_country").groupBy(_country())
    return by_country.agg(to_money(F.sum("cents")).alias("revenue"))


def supplier_theme(totals: SalesTotals) -> DataFrame:
    """Return each supplier's sold product count, revenue, average price, rank and country total."""
    suppliers_df = totals.suppliers("supplier_name", "supplier_country")
    filled_df = suppliers_df.withColumn("supplier_country", _country())
    ranked_df = with_row_number(
        filled_df, "revenue_rank", [desc("cents"), "supplier_id"]
    )
    return with_group_totals(
        ranked_df, F.sum("cents"), country_cents=["supplier_country"]
    ).select(
        "supplier_id",
        "supplier_name",
        "supplier_country",
        "products_sold",
        to_money("cents").alias("total_revenue"),
        _average_price(),
        to_money("country_cents").alias("country_revenue"),
        "revenue_rank",
    )


def supplier_top5_by_revenue(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return the top 5 suppliers by product revenue."""
    return top_suppliers(SalesTotals.open(spark, warehouse_dir))


def supplier_avg_product_price(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return the average unit price at which each supplier's products were sold."""
    return average_prices(SalesTotals.open(spark, warehouse_dir))


def supplier_distribution_by_country(
    spark: SparkSession, warehouse_dir: str
) -> DataFrame:
    """Return revenue by supplier country."""
    return revenue_by_country(SalesTotals.open(spark, warehouse_dir))
