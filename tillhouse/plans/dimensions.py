"""Denormalized previews of the warehouse tables, built from a data directory's raw records.

Nothing is written. The ids match a full load's first attempt. On a hash collision the load retries
with different ids, which :func:`tillhouse.drilldowns.intake.assigned_ids` accounts for.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model.tables import FACT, PRODUCT_LABELS, TABLES, MergeStrategy
from tillhouse.operators.keys import generate_surrogate_id
from tillhouse.sources.inputs import read_flat_sales
from tillhouse.warehouse.changes import build_new_name_rows
from tillhouse.warehouse.identity import natural_key
from tillhouse.warehouse.members import extract_members, extract_distinct_names
from tillhouse.warehouse.stored import get_denormalized_columns


def preview_dimension(table: str, records: DataFrame) -> DataFrame:
    """Extract a dimension's members from source records, with their ids."""
    members_df = extract_members(table, records)
    if TABLES[table].merge is MergeStrategy.INSERT_IF_ABSENT:
        members_df = members_df.withColumn("id", natural_key(table).new_id())
    return members_df.selectExpr(*get_denormalized_columns(table))


def dim_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct countries of customers, sellers, stores and suppliers."""
    return preview_dimension("country", read_flat_sales(spark, data_dir))


def dim_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct states in store addresses, each with its country."""
    return preview_dimension("state", read_flat_sales(spark, data_dir))


def dim_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return store and supplier cities. A country is required; supplier cities have no state."""
    return preview_dimension("city", read_flat_sales(spark, data_dir))


def dim_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct product categories."""
    return preview_dimension("product_category", read_flat_sales(spark, data_dir))


def dim_product_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct product brands."""
    return preview_dimension("product_brand", read_flat_sales(spark, data_dir))


def dim_product_material(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct product materials."""
    return preview_dimension("product_material", read_flat_sales(spark, data_dir))


def dim_product_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct product colors."""
    return preview_dimension("product_color", read_flat_sales(spark, data_dir))


def dim_product_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct product sizes."""
    return preview_dimension("product_size", read_flat_sales(spark, data_dir))


def dim_pet_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct pet categories that products are intended for."""
    return preview_dimension("pet_category", read_flat_sales(spark, data_dir))


def dim_product_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the six product lookup dimensions, tagged with ``dim_name``."""
    names_df = extract_distinct_names(read_flat_sales(spark, data_dir), PRODUCT_LABELS)
    return build_new_name_rows(names_df, known={}).selectExpr(
        "table_name AS dim_name", "id", "name"
    )


def dim_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return suppliers deduplicated by name, email and phone, keeping the first record."""
    return preview_dimension("supplier", read_flat_sales(spark, data_dir))


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per product from its first record, with lookup attributes and supplier."""
    return preview_dimension("product", read_flat_sales(spark, data_dir))


def dim_pet_breed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct pairs of pet type and breed."""
    return preview_dimension("pet_breed", read_flat_sales(spark, data_dir))


def dim_pet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per pet name and breed. Customers whose pets match on both share the row."""
    return preview_dimension("pet", read_flat_sales(spark, data_dir))


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer from their first record, with country and pet."""
    return preview_dimension("customer", read_flat_sales(spark, data_dir))


def dim_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per seller from their first record."""
    return preview_dimension("seller", read_flat_sales(spark, data_dir))


def dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stores deduplicated by name, location and city, keeping the first record."""
    return preview_dimension("store", read_flat_sales(spark, data_dir))


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per valid sale, with the store's id and natural key columns."""
    store_fk = FACT.foreign_keys["store_id"]
    return extract_members(FACT.name, read_flat_sales(spark, data_dir)).select(
        generate_surrogate_id().alias("id"),
        "sale_date",
        "customer_id",
        "seller_id",
        "product_id",
        natural_key(store_fk.parent, store_fk.names).new_id().alias("store_id"),
        *store_fk.names,
        "quantity",
        "total_price",
        "unit_price",
    )
