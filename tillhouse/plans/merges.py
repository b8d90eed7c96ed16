"""Merge all staged batches in a data directory into individual warehouse tables.

Each job runs on a shallow clone of the warehouse, writes the merged table and the tables it
references, and reads the result back. These jobs preview the batches' effect on a table, so no
batch is rejected. Use :mod:`tillhouse.plans.incremental_load` to load the batches permanently.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from tillhouse.model.tables import FACT, PRODUCT_LABELS, with_ancestors
from tillhouse.operators.lookups import join_dimensions
from tillhouse.operators.merging import union_all
from tillhouse.sources.inputs import read_staged_batches
from tillhouse.sources.scratch import new_scratch_path, temporary_steps
from tillhouse.sources.store import TableStore
from tillhouse.warehouse.loading import (
    apply_changes,
    shallow_clone_warehouse,
    stage_changes,
)
from tillhouse.warehouse.stored import Warehouse, resolve_snapshot

# Output-to-source column mapping for each lookup dimension. Unmapped output columns are null.
_LOOKUP_COLUMN_MAPPINGS = {
    **dict.fromkeys(("country", *PRODUCT_LABELS), {"name": "name"}),
    "state": {"name": "name", "country": "country"},
    "pet_breed": {"name": "breed_name", "pet_type": "type_name"},
    "pet": {"name": "name", "pet_type": "type_name", "pet_breed": "breed_name"},
}


def merge_tables(store: TableStore, batches_df: DataFrame, *tables: str) -> Warehouse:
    """Merge batches into ``tables`` in one pass, as if applied in ascending ``batch_no`` order."""
    draft = store.begin()
    with temporary_steps(store.spark):
        apply_changes(
            draft,
            stage_changes(
                draft, batches_df, with_ancestors(*tables), check_ids_only=True
            ),
        )
    return Warehouse(draft.commit())


def _merge_staged_batches(
    spark: SparkSession, data_dir: str, *tables: str
) -> Warehouse:
    store = shallow_clone_warehouse(spark, data_dir, new_scratch_path(spark, "merge"))
    return merge_tables(store, read_staged_batches(spark, data_dir), *tables)


def _with_origin(df: DataFrame) -> DataFrame:
    """Place ``stored_id`` (existing rows only) and ``batch_no`` (new rows only) after ``id``."""
    stored_id = when(isnull("batch_no"), col("id")).alias("stored_id")
    return df.select("id", stored_id, "batch_no", *df.drop("id", "batch_no").columns)


def merge_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the countries, states, product labels, breeds and pets that the batches insert."""
    warehouse = _merge_staged_batches(spark, data_dir, *_LOOKUP_COLUMN_MAPPINGS)

    def select_inserted_rows(table: str) -> DataFrame:
        columns = ("name", "country", "pet_type", "pet_breed")
        exprs = (
            f"{_LOOKUP_COLUMN_MAPPINGS[table].get(name, 'string(NULL)')} AS {name}"
            for name in columns
        )
        inserted_df = warehouse.spelled_out(table).dropna(subset="batch_no")
        return inserted_df.selectExpr(
            f"'{table}' AS dim_name", "id", *exprs, "batch_no"
        )

    return union_all([select_inserted_rows(table) for table in _LOOKUP_COLUMN_MAPPINGS])


def merge_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new countries and return the full table. Existing rows keep their ids."""
    return _with_origin(
        _merge_staged_batches(spark, data_dir, "country").spelled_out("country")
    )


def merge_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cities that the batches insert. Cities with a null state are not duplicated."""
    return (
        _merge_staged_batches(spark, data_dir, "city")
        .spelled_out("city")
        .dropna(subset="batch_no")
    )


def merge_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new suppliers and return the full table. Existing rows keep their values and ids."""
    return _with_origin(
        _merge_staged_batches(spark, data_dir, "supplier").spelled_out("supplier")
    )


def merge_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new stores and return the full table. Existing rows keep their values and ids."""
    return _with_origin(
        _merge_staged_batches(spark, data_dir, "store").spelled_out("store")
    )


def upsert_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each product from its latest batch and return the full table."""
    return _merge_staged_batches(spark, data_dir, "product").spelled_out("product")


def upsert_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each customer from their latest batch and return the full table."""
    return _merge_staged_batches(spark, data_dir, "customer").spelled_out("customer")


def upsert_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each seller from their latest batch and return the full table."""
    return _merge_staged_batches(spark, data_dir, "seller").spelled_out("seller")


def append_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows that the batches append. ``stored_store_id`` is null for new stores."""
    warehouse = _merge_staged_batches(spark, data_dir, FACT.name)
    original = resolve_snapshot(spark, data_dir)
    new_stores_df, new_facts_df = (
        warehouse.added_since(original, name) for name in ("store", FACT.name)
    )
    store_flags_df = new_stores_df.selectExpr("id AS store_id", "true AS is_new")
    return join_dimensions(
        new_facts_df, {"store_id": store_flags_df}, spread_by=["id"]
    ).selectExpr(
        "id",
        "batch_no",
        "sale_date",
        "customer_id",
        "seller_id",
        "product_id",
        "if(is_new, NULL, store_id) AS stored_store_id",
        "quantity",
        "total_price",
        "unit_price",
    )
