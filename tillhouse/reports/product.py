"""Product reports: sales volume and revenue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tillhouse.functions.money import to_money
from tillhouse.operators.ranking import top_rows, with_group_totals, with_row_number
from tillhouse.reports.totals import SalesTotals

# Columns that describe a product in reports.
DESCRIPTION_COLUMNS = (
    "product_name",
    "product_category",
    "product_brand",
    "product_color",
    "product_size",
    "product_material",
)

REVIEW_COLUMNS = ("rating", "reviews")


def reviewed_products(totals: SalesTotals) -> DataFrame:
    """Return the rating and review count of each sold product.

    The rating is constant across a product's sales, so it equals the average rating.
    """
    return totals.products(*DESCRIPTION_COLUMNS, *REVIEW_COLUMNS).selectExpr(
        *DESCRIPTION_COLUMNS,
        "double(rating) AS avg_rating",
        "bigint(reviews) AS reviews_count",
    )


def best_sellers(totals: SalesTotals, count: int = 10) -> DataFrame:
    """Return the top products by units sold, breaking ties by highest revenue."""
    order_by = [desc("units"), desc("cents"), *DESCRIPTION_COLUMNS]
    top_df = top_rows(totals.products(*DESCRIPTION_COLUMNS), order_by, count)
    return top_df.selectExpr(*DESCRIPTION_COLUMNS, "units AS total_quantity_sold")


def revenue_by_category(totals: SalesTotals) -> DataFrame:
    """Return revenue per category name, excluding products with a null category."""
    return (
        totals.products("product_category")
        .dropna(subset="product_category")
        .groupBy("product_category")
        .agg(to_money(F.sum("cents")).alias("category_revenue"))
    )


def product_theme(totals: SalesTotals) -> DataFrame:
    """Return each sold product's volume, revenue and sales rank, with its category's revenue."""
    attributes = ("product_name", "product_category", *REVIEW_COLUMNS)
    products_df = totals.products(*attributes).select(
        "product_id", *attributes, "orders_count", "units", "cents"
    )
    ranked_df = with_row_number(
        products_df, "sales_rank", [desc("units"), desc("cents"), "product_id"]
    )
    return with_group_totals(
        ranked_df, F.sum("cents"), category_cents=["product_category"]
    ).select(
        "product_id",
        *attributes,
        "orders_count",
        col("units").alias("total_quantity_sold"),
        to_money("cents").alias("total_revenue"),
        to_money("category_cents").alias("category_revenue"),
        "sales_rank",
    )


def product_top10_best_selling(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return the top 10 products by units sold."""
    return best_sellers(SalesTotals.open(spark, warehouse_dir))


def product_revenue_by_category(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return revenue per product category."""
    return revenue_by_category(SalesTotals.open(spark, warehouse_dir))


def product_rating_reviews(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return the rating and review count of each sold product."""
    return reviewed_products(SalesTotals.open(spark, warehouse_dir))
