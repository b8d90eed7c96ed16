"""Incrementally updated revenue aggregates that include late-arriving sales.

All measures are additive, so each micro-batch is summed into the existing rows and the table is
the only state. A streaming aggregation would duplicate those few rows, using one state store per
shuffle partition, and could never evict them because sales can be arbitrarily late.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.money import to_cents, to_money
from tillhouse.functions.periods import YEAR_MONTH_COLUMNS, year_and_month
from tillhouse.functions.text import coalesce_unknown
from tillhouse.reports.totals import sum_measures
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.sources.store import TableStore
from tillhouse.streaming.arrivals import start_merge_stream, read_staged_stream
from tillhouse.warehouse.members import sales
from tillhouse.warehouse.stored import open_warehouse

MONTHLY_SALES = "monthly_sales"
DAILY_SALES = "daily_sales_by_country"

_MONTHLY_SCHEMA = "sales_year int, sales_month int, orders_count bigint, items_sold bigint, revenue decimal(18,2)"
_DAILY_SCHEMA = (
    "sale_date date, customer_country string, orders_count bigint, revenue decimal(18,2), "
    "max_delay_days int"
)


def start_monthly_revenue(
    stream_df: DataFrame, target: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that aggregates order count, items sold and revenue by month."""
    sales_df = sales(stream_df).select(
        *year_and_month("sale_date"),
        lit(1).alias("orders_count"),
        col("quantity").alias("items_sold"),
        to_cents("total_price").alias("cents"),
    )

    def merge(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        by_month = (
            _with_revenue_in_cents(existing_df)
            .unionByName(batch_df)
            .groupBy(*YEAR_MONTH_COLUMNS)
        )
        return by_month.agg(*sum_measures("orders_count", "items_sold"), _sum_revenue())

    return start_merge_stream(
        sales_df, target, MONTHLY_SALES, _MONTHLY_SCHEMA, merge, trigger_interval
    )


def start_daily_revenue(
    stream_df: DataFrame,
    warehouse_path: str,
    target: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that aggregates orders, revenue and max delivery delay by day and country.

    The customer's country comes from the warehouse at processing time, not from the sale record.
    Sales are pre-aggregated by customer and day so that a hot customer key cannot skew the join.
    """
    sales_df = sales(stream_df, keep=["received_at"]).select(
        "sale_date",
        "customer_id",
        to_cents("total_price").alias("cents"),
        datediff(col("received_at").cast("date"), "sale_date").alias("max_delay_days"),
    )
    max_delay = F.max("max_delay_days").alias("max_delay_days")

    def merge(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        countries_df = open_warehouse(existing_df.sparkSession, warehouse_path).view(
            "customer", {"customer_id": "id", "country": "country.name"}
        )
        batch_totals_df = (
            batch_df.groupBy("sale_date", "customer_id")
            .agg(
                count("*").alias("orders_count"),
                F.sum("cents").alias("cents"),
                max_delay,
            )
            .join(countries_df, "customer_id", "left")
            .withColumn("customer_country", coalesce_unknown("country"))
            .drop("customer_id", "country")
        )
        by_day_and_country = (
            _with_revenue_in_cents(existing_df)
            .unionByName(batch_totals_df)
            .groupBy("sale_date", "customer_country")
        )
        return by_day_and_country.agg(
            *sum_measures("orders_count"), _sum_revenue(), max_delay
        )

    return start_merge_stream(
        sales_df, target, DAILY_SALES, _DAILY_SCHEMA, merge, trigger_interval
    )


def _with_revenue_in_cents(df: DataFrame) -> DataFrame:
    return df.withColumn("cents", to_cents("revenue")).drop("revenue")


def _sum_revenue() -> Column:
    return to_money(F.sum("cents")).alias("revenue")


def stream_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the deliveries in ``data_dir`` into a new monthly sales table and return it."""
    target = new_scratch_path(spark, "monthly-stream")
    start_monthly_revenue(
        read_staged_stream(spark, data_dir), target
    ).awaitTermination()
    return TableStore(spark, target).current().read(MONTHLY_SALES)


def stream_country_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the deliveries in ``data_dir`` into a new daily sales table and return it."""
    target = new_scratch_path(spark, "daily-stream")
    start_daily_revenue(
        read_staged_stream(spark, data_dir), data_dir, target
    ).awaitTermination()
    return TableStore(spark, target).current().read(DAILY_SALES)
