"""Linear regression of units sold on product rating."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tillhouse.functions.statistics import correlation, least_squares
from tillhouse.reports.totals import SalesTotals


def rating_sales_regression(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Fit a least-squares regression of units sold on rating for each category's rated products."""
    slope, intercept = least_squares("rating", "units")
    return (
        SalesTotals.open(spark, warehouse_dir)
        .products("product_category", "rating")
        .dropna(subset=["product_category", "rating"])
        .groupBy("product_category")
        .agg(
            count("*").alias("products_count"),
            slope.alias("slope"),
            intercept.alias("intercept"),
            (correlation("rating", "units") ** 2).alias("r_squared"),
        )
    )
