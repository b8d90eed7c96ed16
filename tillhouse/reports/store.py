"""Store reports: revenue by store and location.

Stores are grouped by ID. A store referenced by the fact table but missing from the dimension is
still included, with a null name and an unknown location.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from tillhouse.functions.money import mean_money, to_money
from tillhouse.functions.text import UNKNOWN
from tillhouse.operators.ranking import top_rows, with_group_totals, with_row_number
from tillhouse.reports.totals import SalesTotals

_LOCATION_COLUMNS = ("store_country", "store_city")


def top_stores(totals: SalesTotals, count: int = 5) -> DataFrame:
    """Return the top stores by revenue."""
    top_df = top_rows(totals.stores("store_name"), [desc("cents"), "store_name"], count)
    return top_df.select("store_name", to_money("cents").alias("total_revenue"))


def revenue_by_place(totals: SalesTotals) -> DataFrame:
    """Return revenue by country and city name. Same-named cities in a country are combined."""
    stores_df = totals.stores(*_LOCATION_COLUMNS).fillna(UNKNOWN, _LOCATION_COLUMNS)
    return stores_df.groupBy(*_LOCATION_COLUMNS).agg(
        to_money(F.sum("cents")).alias("revenue")
    )


def average_checks(totals: SalesTotals) -> DataFrame:
    """Return the average order value per store."""
    avg_order_value = mean_money("cents", "orders_count").alias("avg_check")
    return totals.stores("store_name").select("store_name", avg_order_value)


def store_theme(totals: SalesTotals) -> DataFrame:
    """Return each store's revenue, average order value and rank, with city and country totals."""
    stores_df = totals.stores("store_name", *_LOCATION_COLUMNS).fillna(
        UNKNOWN, _LOCATION_COLUMNS
    )
    ranked_df = with_row_number(stores_df, "revenue_rank", [desc("cents"), "store_id"])
    group_keys = {"city_cents": _LOCATION_COLUMNS, "country_cents": ["store_country"]}
    return with_group_totals(ranked_df, F.sum("cents"), **group_keys).select(
        "store_id",
        "store_name",
        "store_city",
        "store_country",
        "orders_count",
        to_money("cents").alias("total_revenue"),
        mean_money("cents", "orders_count").alias("avg_check"),
        to_money("city_cents").alias("city_revenue"),
        to_money("country_cents").alias("country_revenue"),
        "revenue_rank",
    )


def store_top5_by_revenue(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return the top 5 stores by revenue."""
    return top_stores(SalesTotals.open(spark, warehouse_dir))


def store_distribution_city_country(
    spark: SparkSession, warehouse_dir: str
) -> DataFrame:
    """Return revenue by store country and city."""
    return revenue_by_place(SalesTotals.open(spark, warehouse_dir))


def store_avg_check(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return the average order value per store."""
    return average_checks(SalesTotals.open(spark, warehouse_dir))
