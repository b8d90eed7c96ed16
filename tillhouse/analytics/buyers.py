"""Revenue and exact distinct customer counts by seller, pet type, geography and cohort.

Distinct counts are not additive across groups, so these jobs cannot reuse the shared aggregates.
Each includes the customer in the grouping key of its first shuffle, which mitigates skew from a
high-volume seller or country.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    grouping_id,
    lag,
    lit,
    trunc,
    when,
)

from tillhouse.functions.money import mean_money, to_money
from tillhouse.functions.periods import month_number
from tillhouse.functions.text import UNKNOWN, coalesce_unknown
from tillhouse.operators.lookups import join_dimensions
from tillhouse.reports.totals import SalesTotals, sum_measures

_STORE_LOCATION_COLUMNS = {
    "store_country": "country.name",
    "store_state": "state.name",
    "store_city": "city.name",
}
_ROLLUP_LEVELS = ["city", "state", "country", "all"]


def _build_measures(customer_count: Column) -> list[Column]:
    return [
        F.sum("orders_count").alias("orders_count"),
        customer_count.alias("customers_count"),
        to_money(F.sum("cents")).alias("revenue"),
    ]


def seller_performance(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return orders, distinct customers and revenue per seller, including sellers with no sales."""
    totals = SalesTotals.open(spark, warehouse_dir)
    seller_totals_df = totals.facts.groupBy("seller_id").agg(
        count_distinct("customer_id").alias("customers_count"),
        *sum_measures("orders_count", "cents"),
    )
    sellers_df = totals.warehouse.view(
        "seller", {"seller_id": "id", "country": "country.name"}
    )
    return (
        seller_totals_df.join(sellers_df, "seller_id", "full")
        .fillna(0, ["orders_count", "customers_count", "cents"])
        .select(
            "seller_id",
            coalesce_unknown("country").alias("seller_country"),
            "orders_count",
            "customers_count",
            to_money("cents").alias("total_revenue"),
            mean_money("cents", "orders_count").alias("avg_check"),
        )
    )


def revenue_by_pet_type(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return orders, customers and revenue by customer pet type and product pet category."""
    totals = SalesTotals.open(spark, warehouse_dir)
    view = totals.warehouse.view
    products_df = view(
        "product", {"product_id": "id", "pet_category": "pet_category.name"}
    )
    customers_df = view(
        "customer", {"customer_id": "id", "pet_type": "pet.pet_breed.type_name"}
    )
    return (
        join_dimensions(totals.facts, {"product_id": products_df}, spread_by=["id"])
        .groupBy("customer_id", "pet_category")
        .agg(*sum_measures("orders_count", "cents"))
        .join(customers_df, "customer_id", "left")
        .groupBy("pet_type", "pet_category")
        .agg(*_build_measures(count("*")))
    )


def revenue_geography_rollup(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Roll up revenue and distinct customers by store city, state, country and grand total.

    A distinct count would shuffle the facts once for each of the four levels. Instead, each
    customer is counted in only one city per higher-level group, which makes the counts additive.
    """
    totals = SalesTotals.open(spark, warehouse_dir)
    stores_df = totals.warehouse.view(
        "store", {"store_id": "id", **_STORE_LOCATION_COLUMNS}
    )
    customer_cities_df = (
        join_dimensions(totals.facts, {"store_id": stores_df}, spread_by=["id"])
        .fillna(UNKNOWN, ["store_country", "store_city"])
        .groupBy("customer_id", *_STORE_LOCATION_COLUMNS)
        .agg(*sum_measures("orders_count", "cents"))
        .withColumn("first_up_to", _coarsest_first_seen_level())
    )
    count_columns = [f"{level}_buyers" for level in _ROLLUP_LEVELS]
    count_exprs = (
        count_if(col("first_up_to") >= i).alias(name)
        for i, name in enumerate(count_columns)
    )
    city_totals_df = customer_cities_df.groupBy(*_STORE_LOCATION_COLUMNS).agg(
        *sum_measures("orders_count", "cents"), *count_exprs
    )
    level = bit_count(grouping_id())
    customer_count = array(*map(F.sum, count_columns))[level]
    return (
        city_totals_df.rollup(*_STORE_LOCATION_COLUMNS)
        .agg(
            lit(_ROLLUP_LEVELS)[level].alias("geo_level"),
            *_build_measures(customer_count),
        )
        .select(
            "geo_level",
            *_STORE_LOCATION_COLUMNS,
            "orders_count",
            "customers_count",
            "revenue",
        )
    )


def _coarsest_first_seen_level() -> Column:
    """Return the index of the coarsest rollup level at which this city sorts first for a customer.

    Each window partition holds one row per city.
    """
    customer_window = Window.partitionBy("customer_id").orderBy(
        *_STORE_LOCATION_COLUMNS
    )
    prev_country, prev_state = (
        lag(name).over(customer_window) for name in ("store_country", "store_state")
    )
    return (
        when(prev_country.isNull(), _ROLLUP_LEVELS.index("all"))
        .when(prev_country != col("store_country"), _ROLLUP_LEVELS.index("country"))
        .when(~prev_state.eqNullSafe(col("store_state")), _ROLLUP_LEVELS.index("state"))
        .otherwise(_ROLLUP_LEVELS.index("city"))
    )


def customer_cohort_retention(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return active customers and revenue by monthly cohort and months since first purchase."""
    facts_df = SalesTotals.open(spark, warehouse_dir).facts
    # Aggregate by customer and month first. Both windows have at most one row per month in each
    # partition, so their size is bounded.
    customer_months_df = (
        facts_df.groupBy("customer_id", trunc("sale_date", "month").alias("month"))
        .agg(*sum_measures("cents"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    months_since = (month_number("month") - month_number("cohort_month")).alias(
        "months_since"
    )
    activity_df = customer_months_df.groupBy("cohort_month", months_since).agg(
        count("*").alias("active_customers"), to_money(F.sum("cents")).alias("revenue")
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return activity_df.withColumn("cohort_customers", cohort_size).select(
        "cohort_month",
        "months_since",
        "cohort_customers",
        "active_customers",
        "revenue",
    )
