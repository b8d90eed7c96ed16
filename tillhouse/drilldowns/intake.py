"""Pre-load checks of source records: data quality reports and previews of dimension matches."""

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    posexplode,
    to_json,
    when,
)

from tillhouse.functions.parsing import parse_date, parse_record_columns
from tillhouse.functions.text import null_if_empty
from tillhouse.model.records import NUMBER_TYPES, RECORD_COLUMNS
from tillhouse.model.tables import LOOKUP_TABLES, STORE, SUPPLIER, TABLES
from tillhouse.operators.merging import union_all
from tillhouse.sources.inputs import read_flat_sales, read_staged_batches
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse.identity import NAME_KEY, NaturalKey, natural_key
from tillhouse.warehouse.loading import MAX_HASH_ATTEMPTS
from tillhouse.warehouse.matching import known_ids
from tillhouse.warehouse.members import extract_members, extract_distinct_names, sales
from tillhouse.warehouse.stored import open_warehouse


def unreadable_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each unparseable value in the raw numeric columns."""
    records = read_flat_sales(spark, data_dir)
    invalid_cols = [
        when(value.isNull(), col(name)).alias(name)
        for name, value in parse_record_columns(records, NUMBER_TYPES).items()
    ]
    invalid_df = records.select(
        posexplode(array(*invalid_cols)).alias("place", "text")
    ).dropna()
    name = lit(list(NUMBER_TYPES))[col("place")].alias("column_name")
    return invalid_df.groupBy(name, "text").agg(count("*").alias("row_count"))


def postal_code_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw records per customer country, in total and with a non-empty postal code."""
    by_country = read_flat_sales(spark, data_dir).groupBy("customer_country")
    non_empty_count = count(null_if_empty("customer_postal_code")).alias(
        "with_postal_code"
    )
    return by_country.agg(count("*").alias("row_count"), non_empty_count)


def email_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct addresses across all raw email columns, for erasure requests."""
    columns = [name for name in RECORD_COLUMNS if name.endswith("_email")]
    emails = read_flat_sales(spark, data_dir).select(
        explode(array(*columns)).alias("email")
    )
    return emails.filter("email != ''").distinct()


def assigned_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each natural key to the surrogate key a full load assigns, for use by other systems."""
    records = read_flat_sales(spark, data_dir)
    seeds = Counter()

    def build_id_mapping(members: DataFrame, key: NaturalKey) -> DataFrame:
        key_json = to_json(array(*map(expr, key.parts)))
        ids = members.select(expr(key.table), key_json, key.new_id(seeds))
        return ids.toDF("table_name", "natural_key", "id")

    composite_key_tables = [
        name for name, table in TABLES.items() if len(table.identity) > 1
    ]
    sources = [
        (extract_members(name, records), natural_key(name))
        for name in composite_key_tables
    ]
    sources.append((extract_distinct_names(records, LOOKUP_TABLES), NAME_KEY))
    # As in a load, retry with the next seed for any table that has a hash collision.
    for _ in range(MAX_HASH_ATTEMPTS):
        ids = materialize(union_all([build_id_mapping(*source) for source in sources]))
        duplicate_ids = ids.groupBy("table_name", "id").count().filter("count > 1")
        tables_to_reseed = [
            name for (name,) in duplicate_ids.select("table_name").distinct().collect()
        ]
        if not tables_to_reseed:
            break
        seeds.update(tables_to_reseed)
    return ids


def delivered_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged records that have all the fields required by the fact table."""
    return sales(read_staged_batches(spark, data_dir))


def delivery_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's sale date range and its count of records dated after receipt."""
    records = read_staged_batches(spark, data_dir).withColumn(
        "day", parse_date(col("sale_date"))
    )
    return records.groupBy("batch_no").agg(
        F.min("day").alias("first_sale_date"),
        F.max("day").alias("last_sale_date"),
        count_if(col("day") > col("received_at").cast("date")).alias("future_rows"),
    )


def resent_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales duplicated from an earlier batch. A load does not deduplicate them."""
    sale_key = [
        "sale_date",
        "customer_id",
        "seller_id",
        "product_id",
        "quantity",
        "total_price",
    ]
    staged_sales = (
        sales(read_staged_batches(spark, data_dir))
        .select(*sale_key, "batch_no")
        .distinct()
    )
    first_batches = staged_sales.groupBy(*sale_key).agg(
        F.min("batch_no").alias("first_batch_no")
    )
    return staged_sales.join(first_batches, sale_key).filter(
        "batch_no > first_batch_no"
    )


def ignored_supplier_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged address changes for existing suppliers. A load keeps the stored address.

    A null staged address does not count as a change.
    """
    stored = open_warehouse(spark, data_dir).table(SUPPLIER.name)
    supplier_exprs = [
        f"supplier_{name} AS {name}" for name in (*SUPPLIER.identity, "address")
    ]
    records = read_staged_batches(spark, data_dir).dropna(subset="supplier_address")
    staged = records.selectExpr(*supplier_exprs).distinct()
    join_condition = [
        stored[column].eqNullSafe(staged[column]) for column in SUPPLIER.identity
    ]
    return (
        stored.join(staged, join_condition)
        .filter(~stored.address.eqNullSafe(staged.address))
        .select(stored.id, stored.address, staged.address)
        .toDF("supplier_id", "stored_address", "delivered_address")
    )


def supplier_city_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the id of each staged supplier city among the stored cities with a null state."""
    columns = {
        "id": "id",
        "city": "name",
        "country": "country.name",
        "state_id": "state_id",
    }
    cities_without_state = (
        open_warehouse(spark, data_dir).view("city", columns).filter("state_id IS NULL")
    )
    location_exprs = ["supplier_city AS city", "supplier_country AS country"]
    staged = (
        read_staged_batches(spark, data_dir)
        .selectExpr(*location_exprs)
        .dropna()
        .distinct()
    )
    joined = staged.join(cities_without_state, staged.columns, "left")
    return joined.groupBy(*staged.columns).agg(F.min("id").alias("city_id"))


def store_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the existing country, state, city and store ids for each staged store.

    The first level with a null id shows why a store will be inserted: often a misspelt place name.
    """
    warehouse = open_warehouse(spark, data_dir)
    stores = extract_members(STORE.name, read_staged_batches(spark, data_dir))
    parent_keys = {
        key.parent: key.names for key in reversed(STORE.foreign_keys.values())
    }
    keys_by_level = parent_keys | {STORE.name: STORE.identity}
    existing_ids = known_ids(warehouse, list(keys_by_level))
    for level, key_cols in keys_by_level.items():
        ids = existing_ids[level].withColumnRenamed("id", f"{level}_id")
        stores = stores.withColumn("key", natural_key(level, key_cols).text).join(
            ids, "key", "left"
        )
    return stores.select(*STORE.identity, *(f"{level}_id" for level in keys_by_level))
