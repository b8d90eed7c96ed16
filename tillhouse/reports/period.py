"""Time reports: revenue trends, seasonality and growth.

All reports start from monthly aggregates, so window functions process only a few hundred rows
regardless of the size of the fact table.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lit, try_divide

from tillhouse.functions.money import growth_pct, mean_money, to_money
from tillhouse.functions.periods import YEAR_MONTH_COLUMNS
from tillhouse.reports.totals import SalesTotals


def monthly_revenue(totals: SalesTotals) -> DataFrame:
    """Return revenue for each calendar month with sales."""
    return totals.by_month.select(
        *YEAR_MONTH_COLUMNS, to_money("cents").alias("revenue")
    )


def yearly_revenue(totals: SalesTotals) -> DataFrame:
    """Return revenue for each calendar year with sales."""
    return totals.by_month.groupBy("sales_year").agg(
        to_money(F.sum("cents")).alias("revenue")
    )


def month_over_month(totals: SalesTotals) -> DataFrame:
    """Compare each month's revenue with that of the most recent prior month with sales."""
    monthly_df = totals.by_month.withColumn(
        "previous", lag("cents").over(Window.orderBy(*YEAR_MONTH_COLUMNS))
    )
    return monthly_df.select(
        *YEAR_MONTH_COLUMNS,
        to_money("cents").alias("period_revenue"),
        to_money("previous").alias("prev_period_revenue"),
        to_money(col("cents") - coalesce("previous", lit(0))).alias("revenue_diff"),
        growth_pct("cents", "previous").alias("revenue_growth_pct"),
    )


def average_order_by_month(totals: SalesTotals) -> DataFrame:
    """Return the average order value per month of the year, across all years."""
    avg_order_value = mean_money(F.sum("cents"), F.sum("orders_count"))
    return totals.by_month.groupBy("sales_month").agg(
        avg_order_value.alias("avg_order_amount")
    )


def time_theme(totals: SalesTotals) -> DataFrame:
    """Return each month's sales totals, share of annual revenue and year-over-year growth."""
    prior_year_window = (
        Window.partitionBy("sales_month").orderBy("sales_year").rangeBetween(-1, -1)
    )
    monthly_df = totals.by_month.withColumns(
        {
            "year_cents": F.sum("cents").over(Window.partitionBy("sales_year")),
            "last_year_cents": F.sum("cents").over(prior_year_window),
        }
    )
    return monthly_df.select(
        *YEAR_MONTH_COLUMNS,
        "orders_count",
        col("units").alias("items_sold"),
        to_money("cents").alias("revenue"),
        mean_money("cents", "orders_count").alias("avg_order_amount"),
        to_money("year_cents").alias("year_revenue"),
        try_divide("cents", "year_cents").alias("year_share"),
        to_money("last_year_cents").alias("last_year_revenue"),
        growth_pct("cents", "last_year_cents").alias("yearly_growth_pct"),
    )


def time_monthly_yearly_trends(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return revenue by year and month."""
    return monthly_revenue(SalesTotals.open(spark, warehouse_dir))


def time_yearly_trends(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Revenue for each year."""
    return yearly_revenue(SalesTotals.open(spark, warehouse_dir))


def time_revenue_period_comparison(
    spark: SparkSession, warehouse_dir: str
) -> DataFrame:
    """Compare each month's revenue with that of the most recent prior month with sales."""
    return month_over_month(SalesTotals.open(spark, warehouse_dir))


def time_avg_order_by_month(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return the average order value per month of the year."""
    return average_order_by_month(SalesTotals.open(spark, warehouse_dir))
