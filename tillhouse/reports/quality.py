"""Product quality reports: ratings, reviews and the correlation between rating and sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    desc,
    expr,
    inline,
)

from tillhouse.functions.statistics import correlation
from tillhouse.operators.ranking import with_row_number
from tillhouse.reports.product import (
    DESCRIPTION_COLUMNS,
    REVIEW_COLUMNS,
    reviewed_products,
)
from tillhouse.reports.totals import SalesTotals


def rating_extremes(totals: SalesTotals) -> DataFrame:
    """Return the highest- and lowest-rated sold products, breaking ties by most reviews.

    Null ratings rank lowest. If the two rows are identical, they are deduplicated.
    """
    tiebreakers = f"isnull(reviews_count), -reviews_count, struct({', '.join(DESCRIPTION_COLUMNS)}, avg_rating)"
    highest_rated, lowest_rated = (
        expr(f"min(struct({rating_order}, {tiebreakers} AS shown)).shown")
        for rating_order in ("isnull(avg_rating), -avg_rating", "avg_rating")
    )
    extremes = array_distinct(array_compact(array(highest_rated, lowest_rated)))
    return (
        reviewed_products(totals)
        .agg(extremes.alias("extremes"))
        .select(inline("extremes"))
    )


def rating_sales_correlation(totals: SalesTotals) -> DataFrame:
    """Return one row with the correlation between rating and units sold across rated products."""
    return _rating_sales_correlation(totals.products(*REVIEW_COLUMNS))


def most_reviewed(totals: SalesTotals) -> DataFrame:
    """Return all sold products sorted by review count, then rating, both descending."""
    order_by = [desc("reviews_count"), desc("avg_rating"), *DESCRIPTION_COLUMNS]
    return reviewed_products(totals).orderBy(*order_by).drop("avg_rating")


def quality_theme(totals: SalesTotals) -> DataFrame:
    """Rank sold products by rating and by reviews, and add the overall rating-sales correlation."""
    products_df = totals.products("product_name", *REVIEW_COLUMNS).select(
        "product_id", "product_name", *REVIEW_COLUMNS, "units"
    )
    rating_desc = desc("rating")
    reviews_desc = desc("reviews")
    tiebreakers = ["product_name", "product_id"]
    rating_ranked_df = with_row_number(
        products_df, "rating_rank", [rating_desc, reviews_desc, *tiebreakers]
    )
    ranked_df = with_row_number(
        rating_ranked_df, "reviews_rank", [reviews_desc, rating_desc, *tiebreakers]
    )
    return ranked_df.withColumnRenamed("units", "total_quantity_sold").withColumn(
        "rating_sales_correlation", _rating_sales_correlation(rating_ranked_df).scalar()
    )


def _rating_sales_correlation(products_df: DataFrame) -> DataFrame:
    return products_df.agg(
        correlation("rating", "units").alias("rating_sales_correlation")
    )


def quality_products_high_low_rating(
    spark: SparkSession, warehouse_dir: str
) -> DataFrame:
    """Return the highest- and lowest-rated sold products."""
    return rating_extremes(SalesTotals.open(spark, warehouse_dir))


def quality_rating_sales_correlation(
    spark: SparkSession, warehouse_dir: str
) -> DataFrame:
    """Return the correlation between product rating and units sold."""
    return rating_sales_correlation(SalesTotals.open(spark, warehouse_dir))


def quality_most_reviewed_products(
    spark: SparkSession, warehouse_dir: str
) -> DataFrame:
    """Return all sold products sorted by review count, descending."""
    return most_reviewed(SalesTotals.open(spark, warehouse_dir))
