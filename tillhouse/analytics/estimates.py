"""Approximate aggregates from mergeable sketches, where exact results would shuffle every fact.

Each task aggregates its rows into bounded-size sketches, and only the sketches are shuffled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    pmod,
    spark_partition_id,
    year,
)

from tillhouse.functions.money import sale_amount_to_cents, to_money
from tillhouse.functions.text import coalesce_unknown
from tillhouse.operators.lookups import join_dimensions
from tillhouse.reports.totals import SalesTotals

# 2^14 registers give a standard error of 0.8%, so a 5% error is six standard deviations.
_HLL_LG_CONFIG_K = 14

# With this k, the KLL rank error is within 0.07% at 99% confidence. A 0.5% error is about
# eighteen standard deviations.
_KLL_K = 4096
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# With 6,000 counters, the error in a product's count is under 0.05% of the year's orders. A minimum
# support of 0.15% therefore keeps every product at or above 0.2% and none below 0.1%, and fewer
# than 1,000 products can meet the threshold.
_MAX_ITEMS_TRACKED = 6000
_MIN_SUPPORT = 0.0015
_TOP_K = 1000

# Pre-merge sketches in this many groups so that no single task has to merge all of them.
_NUM_MERGE_GROUPS = 256


def _with_merge_group(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "merge_group", pmod(spark_partition_id(), lit(_NUM_MERGE_GROUPS))
    )


def approx_customers_by_country_year(
    spark: SparkSession, warehouse_dir: str
) -> DataFrame:
    """Estimate distinct customers per store country and year. A null year means all years."""
    totals = SalesTotals.open(spark, warehouse_dir)
    stores_df = totals.warehouse.view(
        "store", {"store_id": "id", "country": "country.name"}
    )
    sales_df = join_dimensions(
        totals.facts, {"store_id": stores_df}, spread_by=["id"]
    ).withColumns(
        {"store_country": coalesce_unknown("country"), "sales_year": year("sale_date")}
    )
    sketches_df = (
        _with_merge_group(sales_df)
        .groupBy("store_country", "sales_year", "merge_group")
        .agg(
            count("*").alias("orders"),
            hll_sketch_agg("customer_id", _HLL_LG_CONFIG_K).alias("buyers"),
        )
    )
    grouping_sets = [["store_country", "sales_year"], ["store_country"]]
    return sketches_df.groupingSets(grouping_sets, "store_country", "sales_year").agg(
        F.sum("orders").alias("orders_count"),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_customers"),
    )


def approx_check_quantiles(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 sale amounts per store, showing the spread that the mean hides."""
    sketches_df = (
        _with_merge_group(SalesTotals.open(spark, warehouse_dir).facts)
        .groupBy("store_id", "merge_group")
        .agg(
            count("*").alias("orders"),
            kll_sketch_agg_bigint(sale_amount_to_cents("total_price"), _KLL_K).alias(
                "cents"
            ),
        )
    )
    store_sketches_df = sketches_df.groupBy("store_id").agg(
        F.sum("orders").alias("orders_count"),
        expr(f"kll_merge_agg_bigint(cents, {_KLL_K}) AS cents"),
    )
    quantile_cents = kll_sketch_get_quantile_bigint(
        "cents", lit(list(_QUANTILES.values()))
    )
    quantile_exprs = (
        to_money(quantile_cents[i]).cast("decimal(14,2)").alias(name)
        for i, name in enumerate(_QUANTILES)
    )
    return store_sketches_df.select("store_id", "orders_count", *quantile_exprs)


def approx_best_sellers(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return each year's most frequently sold products with approximate order counts."""
    facts_df = SalesTotals.open(spark, warehouse_dir).facts
    sketches_df = (
        _with_merge_group(facts_df)
        .groupBy(year("sale_date").alias("sales_year"), "merge_group")
        .agg(
            count("*").alias("orders"),
            expr(
                f"approx_top_k_accumulate(product_id, {_MAX_ITEMS_TRACKED}) AS sketch"
            ),
        )
    )
    yearly_sketches_df = sketches_df.groupBy("sales_year").agg(
        F.sum("orders").alias("year_orders"),
        expr(f"approx_top_k_combine(sketch, {_MAX_ITEMS_TRACKED}) AS sketch"),
    )
    top_k_expr = f"inline(approx_top_k_estimate(sketch, {_TOP_K}))"
    return (
        yearly_sketches_df.selectExpr(
            "sales_year", "year_orders", f"{top_k_expr} AS (product_id, approx_orders)"
        )
        .filter(col("approx_orders") >= col("year_orders") * _MIN_SUPPORT)
        .select("sales_year", "product_id", "year_orders", "approx_orders")
    )
