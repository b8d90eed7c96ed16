"""Sale-level drilldowns: outliers, first purchases and amounts actually paid."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnull, lit, try_divide, when

from tillhouse.functions.statistics import correlation
from tillhouse.model.tables import FACT
from tillhouse.operators.merging import first_row_per_key
from tillhouse.operators.ranking import top_rows
from tillhouse.warehouse.stored import open_warehouse

_TOP_N_SALES = 10


def _read_facts(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return (
        open_warehouse(spark, warehouse_dir)
        .table(FACT.name)
        .select("id", *FACT.columns)
    )


def largest_sales(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return the top ten sales by total price, for investigating revenue spikes."""
    return top_rows(
        _read_facts(spark, warehouse_dir), [desc("total_price"), "id"], _TOP_N_SALES
    )


def irregular_sales(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Find sales with a null unit price, zero quantity, or a total and quantity of unequal sign."""
    quantity = col("quantity")
    total = col("total_price")
    sign_mismatch = ((quantity > 0) & (total <= 0)) | ((quantity < 0) & (total >= 0))
    facts = _read_facts(spark, warehouse_dir)
    return facts.filter(isnull("unit_price") | (quantity == 0) | sign_mismatch)


def sales_ledger(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return a ledger entry per fact, with ``received`` or ``refunded`` set and the other null."""
    total = col("total_price")
    null_amount = lit(None).cast(FACT.columns["total_price"])
    ledger_cols = {
        "kind": when(total < 0, "refund").otherwise("sale"),
        "received": when(total < 0, null_amount).otherwise(total),
        "refunded": when(total < 0, -total).otherwise(null_amount),
    }
    return (
        _read_facts(spark, warehouse_dir)
        .withColumns(ledger_cols)
        .select("id", "sale_date", *ledger_cols)
    )


def discounted_sales(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return the discount amount and rate of sales whose total is not quantity times unit price."""
    list_total = col("quantity") * col("unit_price")
    discount = list_total - col("total_price")
    return (
        _read_facts(spark, warehouse_dir)
        .filter(discount != 0)
        .select(
            "id",
            "total_price",
            discount.alias("discount"),
            try_divide(discount.cast("double"), list_total).alias("discount_share"),
        )
    )


def sales_without_copies(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Deduplicate the facts on all columns except ``id``. Null unit prices compare as equal."""
    return _read_facts(spark, warehouse_dir).drop("id").distinct()


def first_purchases(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return each customer's earliest sale, breaking ties by the lowest id."""
    value_cols = ["sale_date", "id", "store_id", "product_id", "total_price"]
    return first_row_per_key(
        _read_facts(spark, warehouse_dir), ["customer_id"], value_cols
    )


def price_quantity_correlation(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return one row with the correlation of unit price and quantity over all priced sales."""
    corr_col = correlation("unit_price", "quantity").alias("price_quantity_correlation")
    return _read_facts(spark, warehouse_dir).agg(corr_col)
