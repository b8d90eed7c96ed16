"""Revenue breakdowns not covered by the standard reports."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lag

from tillhouse.functions.money import growth_pct, to_money
from tillhouse.functions.periods import YEAR_MONTH_COLUMNS, year_and_month
from tillhouse.functions.text import UNKNOWN
from tillhouse.operators.lookups import join_dimensions
from tillhouse.operators.ranking import top_rows, with_row_number
from tillhouse.reports.period import monthly_revenue
from tillhouse.reports.totals import SalesTotals, sum_measures

# Maps each fact foreign key to (dimension table, output column, path to the country name).
_COUNTRY_ROLES = {
    "customer_id": ("customer", "customer_country", "country.name"),
    "store_id": ("store", "store_country", "country.name"),
    "product_id": ("product", "supplier_country", "supplier.city.country.name"),
}


def _revenue() -> Column:
    return to_money("cents").alias("revenue")


def revenue_by_brand(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return revenue by brand name, excluding products without a brand."""
    products = SalesTotals.open(spark, warehouse_dir).products("product_brand")
    brands = products.groupBy("product_brand").agg(*sum_measures("cents"))
    return brands.filter("product_brand IS NOT NULL").select(
        "product_brand", _revenue()
    )


def store_assortments(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return units sold and revenue by store and product."""
    facts = SalesTotals.open(spark, warehouse_dir).facts
    totals_df = facts.groupBy("store_id", "product_id").agg(
        *sum_measures("units", "cents")
    )
    return totals_df.select("store_id", "product_id", "units", _revenue())


def cross_border_revenue(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return revenue for each combination of customer, store and supplier country."""
    totals = SalesTotals.open(spark, warehouse_dir)
    dimensions = {
        key: totals.warehouse.view(table, {key: "id", column: path})
        for key, (table, column, path) in _COUNTRY_ROLES.items()
    }
    country_cols = [column for _, column, _ in _COUNTRY_ROLES.values()]
    joined_df = join_dimensions(totals.facts, dimensions, spread_by=["id"]).fillna(
        UNKNOWN, country_cols
    )
    return (
        joined_df.groupBy(*country_cols)
        .agg(*sum_measures("cents"))
        .select(*country_cols, _revenue())
    )


def seller_ranking(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Rank all sellers with sales by descending revenue."""
    sellers = (
        SalesTotals.open(spark, warehouse_dir)
        .facts.groupBy("seller_id")
        .agg(*sum_measures("cents"))
    )
    order_by = [desc("revenue"), "seller_id"]
    return with_row_number(
        sellers.select("seller_id", _revenue()), "revenue_rank", order_by
    )


def store_trends(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return each store's monthly revenue alongside that of its previous month with sales."""
    facts = SalesTotals.open(spark, warehouse_dir).facts
    months = facts.groupBy("store_id", *year_and_month("sale_date")).agg(
        *sum_measures("cents")
    )
    prev_cents = lag("cents").over(
        Window.partitionBy("store_id").orderBy(*YEAR_MONTH_COLUMNS)
    )
    return months.select(
        "store_id",
        *YEAR_MONTH_COLUMNS,
        _revenue(),
        to_money(prev_cents).alias("prev_revenue")
    )


def yearly_growth(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return each year's revenue and its growth over the previous year with sales."""
    by_year = SalesTotals.open(spark, warehouse_dir).by_month.groupBy("sales_year")
    return (
        by_year.agg(*sum_measures("cents"))
        .withColumn("previous", lag("cents").over(Window.orderBy("sales_year")))
        .select(
            "sales_year",
            _revenue(),
            growth_pct("cents", "previous").alias("growth_pct"),
        )
    )


def best_and_worst_month(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return the months with the highest and lowest revenue, breaking ties by earliest month."""
    months = monthly_revenue(SalesTotals.open(spark, warehouse_dir))
    best_month = top_rows(months, [desc("revenue"), *YEAR_MONTH_COLUMNS], 1)
    return best_month.unionByName(
        top_rows(months, ["revenue", *YEAR_MONTH_COLUMNS], 1)
    ).distinct()
