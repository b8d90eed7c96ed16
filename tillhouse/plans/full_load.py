"""Rebuild the whole warehouse from source records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tillhouse.model.tables import FACT, TABLES
from tillhouse.operators.lookups import join_dimensions
from tillhouse.plans.staging import STAGING, stage_export, stage_typed
from tillhouse.sources.frames import create_small_dataframe
from tillhouse.sources.inputs import read_flat_sales
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.sources.store import TableFiles, TableStore
from tillhouse.warehouse.loading import (
    apply_changes,
    shallow_clone_warehouse,
    stage_changes,
    reset_warehouse,
)
from tillhouse.warehouse.stored import Warehouse
from tillhouse.warehouse.validation import ValidationResult

_SUMMARY_SCHEMA = (
    "table_name string, row_count bigint, violations bigint, published boolean"
)

# For each fact foreign key, the output columns and their dimension attribute paths.
_SALE_NAMES = {
    "customer_id": {
        "customer_country": "country.name",
        "pet_name": "pet.name",
        "pet_breed": "pet.pet_breed.breed_name",
    },
    "seller_id": {"seller_country": "country.name"},
    "product_id": {
        "product_name": "name",
        "product_category": "category.name",
        "supplier_name": "supplier.name",
        "supplier_country": "supplier.city.country.name",
    },
    "store_id": {
        "store_name": "name",
        "store_city": "city.name",
        "store_state": "state.name",
        "store_country": "country.name",
    },
}


def create_warehouse(store: TableStore) -> None:
    """Create and commit the 17 empty tables with their declared schemas."""
    txn = store.begin()
    reset_warehouse(txn)
    txn.tables.update(
        {name: TableFiles(table.schema) for name, table in TABLES.items()}
    )
    txn.commit()


def rebuild(store: TableStore, records: DataFrame) -> ValidationResult:
    """Atomically rebuild all 17 tables from raw or typed records; roll back if validation fails."""
    txn = store.begin()
    reset_warehouse(txn)
    changes = stage_changes(txn, records)
    if changes.findings.sound:
        apply_changes(txn, changes)
        txn.commit()
    else:
        txn.discard()
    return changes.findings


def load_export(spark: SparkSession, source: str, target: str) -> ValidationResult:
    """Stage a CSV export and rebuild the warehouse from it."""
    staged_df = stage_export(spark, source, target)
    return rebuild(TableStore(spark, target), staged_df)


def load_typed(records: DataFrame, target: str) -> ValidationResult:
    """Write raw records to the typed staging table and rebuild the warehouse from it.

    Ties between records are then broken numerically; raw strings would sort '10' before '9'.
    """
    return rebuild(
        TableStore(records.sparkSession, target), stage_typed(records, target)
    )


def build_load_summary(store: TableStore, validation: ValidationResult) -> DataFrame:
    """Return row and violation counts for the staging table and each table of a full load."""
    counts = validation.row_counts
    published = validation.sound
    summary_rows = [
        (name, counts[name], validation.violations[name], published) for name in TABLES
    ]
    staged_df = store.current().read(STAGING)
    staging_summary = staged_df.select(lit(STAGING), count("*"), lit(0), lit(published))
    return create_small_dataframe(store.spark, summary_rows, _SUMMARY_SCHEMA).union(
        staging_summary
    )


def sales_with_names(warehouse: Warehouse) -> DataFrame:
    """Denormalize the fact table with name attributes from its four dimensions."""
    dimensions = {
        key: warehouse.view(FACT.parents[key], {key: "id", **attrs})
        for key, attrs in _SALE_NAMES.items()
    }
    joined_df = join_dimensions(
        warehouse.table(FACT.name), dimensions, spread_by=["id"]
    )
    fact_cols = [name for name in FACT.columns if name != "store_id"]
    return joined_df.select(
        *fact_cols, *(name for attrs in _SALE_NAMES.values() for name in attrs)
    )


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clone a data directory's warehouse and fully refresh the clone from the raw records.

    Returns each table's row count before and after. A rejected load leaves the tables unchanged.
    """
    store = shallow_clone_warehouse(
        spark, data_dir, new_scratch_path(spark, "warehouse")
    )
    before = (
        Warehouse(store.current())
        .row_counts()
        .withColumnRenamed("row_count", "rows_before")
    )
    rebuild(store, read_flat_sales(spark, data_dir))
    return before.join(Warehouse(store.current()).row_counts(), "table_name")


def warehouse_load_from_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load an empty warehouse from typed staging and return the denormalized sales.

    A rejected load leaves the warehouse empty, so the result has no rows.
    """
    target = new_scratch_path(spark, "warehouse")
    store = TableStore(spark, target)
    create_warehouse(store)
    load_typed(read_flat_sales(spark, data_dir), target)
    return sales_with_names(Warehouse(store.current()))
