"""Deduplicate the city, store and supplier dimensions and remap their foreign keys.

A database UNIQUE constraint allows duplicate keys that contain a null, so reloading the same
records duplicates those rows. The lowest id per natural key is kept, and all references are
remapped to it.
"""

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from tillhouse.concurrency import map_concurrently, run_concurrently
from tillhouse.model.tables import CITY, STORE, SUPPLIER, TABLES, Table
from tillhouse.operators.constraints import (
    find_orphaned_foreign_keys,
    find_duplicate_keys,
)
from tillhouse.operators.keys import key_text
from tillhouse.operators.lookups import join_dimensions
from tillhouse.operators.merging import anti_join, union_all
from tillhouse.sources.scratch import materialize, new_scratch_path, temporary_steps
from tillhouse.sources.store import Draft, TableStore
from tillhouse.warehouse import loading
from tillhouse.warehouse.stored import EXTRACT_FILES, Warehouse
from tillhouse.warehouse.validation import ConstraintViolation

REPAIR_LOG = "repair_log"

# Deduplicate cities first: merging them can create duplicate stores.
_REPAIRED_TABLES = (CITY, STORE, SUPPLIER)


def repair_keys(spark: SparkSession, target: str) -> DataFrame:
    """Merge duplicate dimension rows in the warehouse at ``target`` in one atomic commit.

    Only files that contain a removed row or a reference to one are rewritten. Foreign keys that
    were already orphaned are left unchanged. Returns each ``removed_id`` with its ``kept_id`` and
    reference count, and appends the same rows to the ``repair_log`` table.
    """
    draft = TableStore(spark, target).begin()
    original = Warehouse(draft.snapshot())
    log_dfs = []
    with temporary_steps(spark):
        for table in _REPAIRED_TABLES:
            duplicates_df = materialize(
                _find_duplicate_rows(draft.snapshot().read(table.name), table)
            )
            _merge_duplicates(draft, table, duplicates_df)
            log_dfs.append(_with_reference_counts(duplicates_df, table, original))
        log_files = draft.write(REPAIR_LOG, union_all(log_dfs))
    removed_counts = dict(log_files.read(spark).groupBy("table_name").count().collect())
    if removed_counts:
        _validate_repair(original, Warehouse(draft.snapshot()))
        loading.update_row_counts(
            draft, Counter({name: -n for name, n in removed_counts.items()})
        )
        draft.attach(REPAIR_LOG, log_files)
        draft.commit()
    return log_files.read(spark)


def _get_referencing_columns(table: Table) -> dict[str, str]:
    """Map each child table to its foreign key column that references ``table``."""
    return {
        child.name: column
        for child in TABLES.values()
        for column, parent in child.parents.items()
        if parent == table.name
    }


def _find_duplicate_rows(df: DataFrame, table: Table) -> DataFrame:
    keyed_df = df.select(
        "id", key_text(*(f"string({column})" for column in table.unique)).alias("key")
    )
    survivors_df = keyed_df.groupBy("key").agg(
        F.min("id").alias("kept_id"), count("*").alias("holders")
    )
    matched_df = join_dimensions(
        keyed_df, {"key": survivors_df.filter("holders > 1")}, spread_by=["id"]
    )
    return matched_df.filter("id != kept_id").selectExpr("id AS removed_id", "kept_id")


def _merge_duplicates(draft: Draft, table: Table, duplicates_df: DataFrame) -> None:
    key_columns = {table.name: "id", **_get_referencing_columns(table)}

    def rewrite_table(name: str) -> None:
        column = key_columns[name]
        id_mapping_df = duplicates_df.withColumnRenamed("removed_id", column)
        affected_files, unaffected_files = draft.tables[name].split_by(
            id_mapping_df.select(column)
        )
        if not affected_files.paths:
            return
        df = affected_files.read(draft.spark)
        if name == table.name:
            repaired_df = anti_join(df, id_mapping_df, ["id"])
        else:
            joined_df = join_dimensions(df, {column: id_mapping_df}, spread_by=["id"])
            repaired_df = joined_df.withColumn(column, coalesce("kept_id", column))
        draft.tables[name] = unaffected_files + draft.write(
            name, repaired_df.select(*df.columns)
        )

    map_concurrently(draft.spark, rewrite_table, key_columns)


def _with_reference_counts(
    duplicates_df: DataFrame, table: Table, original: Warehouse
) -> DataFrame:
    references_df = union_all(
        [
            original.table(child).select(col(column).alias("removed_id"))
            for child, column in _get_referencing_columns(table).items()
        ]
    )
    return duplicates_df.join(
        references_df.groupBy("removed_id").count(), "removed_id", "left"
    ).selectExpr(
        f"'{table.name}' AS table_name",
        "removed_id",
        "kept_id",
        "coalesce(count, 0) AS references_moved",
    )


def _validate_repair(original: Warehouse, repaired: Warehouse) -> None:
    foreign_keys: dict[str, dict[str, str]] = {
        table.name: {} for table in _REPAIRED_TABLES
    }
    for table in _REPAIRED_TABLES:
        for child, column in _get_referencing_columns(table).items():
            foreign_keys.setdefault(child, {})[column] = table.name
    before, after = (
        {name: w.table(name) for name in foreign_keys} for w in (original, repaired)
    )

    def count_orphans(tables: dict[str, DataFrame]) -> int:
        orphans_df = find_orphaned_foreign_keys(tables, foreign_keys, tables)
        return orphans_df.agg(F.sum("row_count")).first()[0] or 0

    duplicate_count, orphans_before, orphans_after = run_concurrently(
        original.spark,
        find_duplicate_keys(
            after, {table.name: table.unique for table in _REPAIRED_TABLES}
        ).count,
        lambda: count_orphans(before),
        lambda: count_orphans(after),
    )
    if duplicate_count or orphans_after > orphans_before:
        raise ConstraintViolation(
            f"the repair left {duplicate_count} repeated keys and {orphans_after} lost references"
        )


def warehouse_key_repair(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Repair a shallow clone of a warehouse and return the removed ids by extract file name."""
    target = new_scratch_path(spark, "warehouse")
    loading.shallow_clone_warehouse(spark, warehouse_dir, target)
    return repair_keys(spark, target).replace(EXTRACT_FILES, subset="table_name")
