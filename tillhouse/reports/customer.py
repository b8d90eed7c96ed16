"""Customer reports: total spending, average order value and distribution by country.

Customers are grouped by ID, so two rows may have the same name. A customer referenced by the fact
table but missing from the dimension is still included, with an empty name and an unknown country.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from tillhouse.functions.money import mean_money, to_money
from tillhouse.functions.text import full_name, coalesce_unknown
from tillhouse.operators.ranking import top_rows, with_group_totals, with_row_number
from tillhouse.reports.totals import SalesTotals

_NAME_COLUMNS = ("first_name", "last_name")


def _customer_full_name() -> Column:
    return full_name("first_name", "last_name").alias("customer_full_name")


def _country() -> Column:
    return coalesce_unknown("customer_country").alias("customer_country")


def top_spenders(totals: SalesTotals, count: int = 10) -> DataFrame:
    """Return the top customers by total spending."""
    spending_df = totals.customers(*_NAME_COLUMNS).select(
        _customer_full_name(), to_money("cents").alias("total_revenue")
    )
    return top_rows(spending_df, [desc("total_revenue"), "customer_full_name"], count)


def purchases_by_country(totals: SalesTotals) -> DataFrame:
    """Count orders per customer country. ``customers_count`` counts a customer once per order."""
    by_country = totals.customers("customer_country").groupBy(_country())
    return by_country.agg(F.sum("orders_count").alias("customers_count"))


def buyers_by_country(totals: SalesTotals) -> DataFrame:
    """Count the distinct customers with at least one order, per country."""
    by_country = totals.customers("customer_country").groupBy(_country())
    return by_country.agg(F.count("*").alias("customers_count"))


def average_checks(totals: SalesTotals) -> DataFrame:
    """Return the average order value per customer."""
    avg_order_value = mean_money("cents", "orders_count").alias("avg_check")
    return totals.customers(*_NAME_COLUMNS).select(
        _customer_full_name(), avg_order_value
    )


def customer_theme(totals: SalesTotals) -> DataFrame:
    """Return each buyer's spending, average order value and rank, with buyer counts by country."""
    customers_df = totals.customers(*_NAME_COLUMNS, "customer_country").select(
        "customer_id",
        _customer_full_name(),
        _country(),
        "orders_count",
        to_money("cents").alias("total_revenue"),
        mean_money("cents", "orders_count").alias("avg_check"),
    )
    ranked_df = with_row_number(
        customers_df, "spending_rank", [desc("total_revenue"), "customer_id"]
    )
    report_df = with_group_totals(
        ranked_df, F.count("*"), country_customers=["customer_country"]
    )
    return report_df.select(*customers_df.columns, "country_customers", "spending_rank")


def customer_top10_by_spending(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return the top 10 customers by total spending."""
    return top_spenders(SalesTotals.open(spark, warehouse_dir))


def customer_distribution_by_country(
    spark: SparkSession, warehouse_dir: str
) -> DataFrame:
    """Return the order count per customer country."""
    return purchases_by_country(SalesTotals.open(spark, warehouse_dir))


def customer_distinct_by_country(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Count the distinct customers with at least one order, per country."""
    return buyers_by_country(SalesTotals.open(spark, warehouse_dir))


def customer_avg_check(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return the average order value per customer."""
    return average_checks(SalesTotals.open(spark, warehouse_dir))
