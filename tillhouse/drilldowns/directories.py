"""Contact directories for the warehouse's suppliers, stores, sellers and customers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillhouse.functions.text import full_name, coalesce_unknown
from tillhouse.warehouse.stored import open_warehouse


def supplier_contacts(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """List each supplier's contact details, using the export column names."""
    columns = ("id", "name", "contact", "email", "phone")
    suppliers = open_warehouse(spark, warehouse_dir).table("supplier").select(*columns)
    return suppliers.withColumnsRenamed({name: f"supplier_{name}" for name in columns})


def store_directory(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """List each store with the city and country that reports attribute it to."""
    columns = {
        "id": "id",
        "name": "name",
        "city": "city.name",
        "country": "country.name",
    }
    stores = open_warehouse(spark, warehouse_dir).view("store", columns)
    return stores.withColumns(
        {"city": coalesce_unknown("city"), "country": coalesce_unknown("country")}
    )


def seller_directory(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """List each seller's id, full name and email."""
    sellers = open_warehouse(spark, warehouse_dir).table("seller")
    return sellers.select(
        "id", full_name("first_name", "last_name").alias("full_name"), "email"
    )


def pet_owners(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """List customers with a known pet and breed, for mailings by pet type."""
    warehouse = open_warehouse(spark, warehouse_dir)
    breeds = warehouse.targets("pet_breed").selectExpr(
        "id AS pet_breed_id", "type_name"
    )
    pets = warehouse.targets("pet").selectExpr(
        "id AS pet_id", "name AS pet_name", "pet_breed_id"
    )
    owners = (
        warehouse.table("customer").join(pets, "pet_id").join(breeds, "pet_breed_id")
    )
    return owners.selectExpr(
        "id AS customer_id", "email", "pet_name", "type_name AS pet_type"
    )


def people_on_file(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """List the personal data in the warehouse, deduplicated across customers and sellers.

    Rows are merged only if they match on first name, last name and a non-blank email. Each person
    is returned with their lowest customer id and lowest seller id.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    pii_cols = ["first_name", "last_name", "email"]
    customers, sellers = (
        warehouse.table(role).selectExpr(*pii_cols, f"id AS {role}_id")
        for role in ("customer", "seller")
    )
    people = customers.unionByName(sellers, allowMissingColumns=True).dropna(
        "all", subset=pii_cols
    )
    fallback_key = expr(
        "if(trim(email) != '', NULL, struct(customer_id, seller_id)) AS alone"
    )
    min_ids = (F.min(name).alias(name) for name in ("customer_id", "seller_id"))
    return people.groupBy(*pii_cols, fallback_key).agg(*min_ids).drop("alone")
