"""Product drill-downs covering the catalog, inventory and sales performance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, year

from tillhouse.functions.money import mean_money
from tillhouse.operators.merging import upsert
from tillhouse.reports.totals import SalesTotals
from tillhouse.sources.inputs import read_staged_batches
from tillhouse.warehouse.members import get_latest_records
from tillhouse.warehouse.stored import open_warehouse


def _read_perishable_stock(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    products = open_warehouse(spark, warehouse_dir).table("product")
    return products.filter("quantity > 0 AND expiry_date IS NOT NULL")


def product_catalog(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """List all products, including unsold ones, with any matching lookup values and supplier."""
    return open_warehouse(spark, warehouse_dir).spelled_out("product").drop("batch_no")


def clearance_list(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """List in-stock perishable products by earliest expiry date, then largest quantity."""
    stock = _read_perishable_stock(spark, warehouse_dir).select(
        "id", "name", "expiry_date", "quantity"
    )
    return stock.orderBy("expiry_date", desc("quantity"), "id")


def expiring_stock(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Count the in-stock products and units that expire in each calendar month."""
    month = year("expiry_date").alias("expiry_year"), F.month("expiry_date").alias(
        "expiry_month"
    )
    by_month = _read_perishable_stock(spark, warehouse_dir).groupBy(*month)
    return by_month.agg(
        count("*").alias("products_count"), F.sum("quantity").alias("units")
    )


def current_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's stock level with staged batches applied, without loading them."""
    stock = open_warehouse(spark, data_dir).table("product").select("id", "quantity")
    columns = ["product_name", "product_category", "product_quantity"]
    latest_df = get_latest_records(
        read_staged_batches(spark, data_dir), "sale_product_id", columns
    )
    updates = latest_df.selectExpr(
        "sale_product_id AS id", "product_quantity AS quantity"
    )
    return upsert(stock, updates, ["id"])


def brand_ratings(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return the average product rating per brand, ignoring unrated products."""
    columns = {"product_brand": "brand.name", "rating": "rating"}
    products = open_warehouse(spark, warehouse_dir).view("product", columns)
    avg_rating = avg(col("rating").cast("double")).alias("avg_rating")
    return (
        products.dropna(subset="product_brand").groupBy("product_brand").agg(avg_rating)
    )


def last_sales(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return each product's latest sale date and all-time highest unit price."""
    by_product = SalesTotals.open(spark, warehouse_dir).facts.groupBy("product_id")
    return by_product.agg(
        F.max("sale_date").alias("last_sale_date"),
        F.max("unit_price").alias("highest_price"),
    )


def price_coverage(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Count each product's sales and those with a unit price (the basis of its average price)."""
    by_product = SalesTotals.open(spark, warehouse_dir).facts.groupBy("product_id")
    return by_product.agg(
        count("*").alias("orders_count"), count("unit_price").alias("priced_orders")
    )


def realised_prices(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return each product's revenue per unit, net of discounts and returns."""
    by_product = SalesTotals.open(spark, warehouse_dir).by_product.filter("units > 0")
    return by_product.select(
        "product_id", mean_money("cents", "units").alias("revenue_per_unit")
    )
