"""Integrity checks for a stored warehouse.

Loads validate what they write, but an extract's files were copied at different times and never
validated, so a warehouse cloned from an extract inherits its constraint violations. Results
identify tables by file name for an extract, and by table name for any other warehouse.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillhouse.functions.money import to_cents, to_money
from tillhouse.model.tables import FACT, TABLES
from tillhouse.operators.constraints import (
    find_orphaned_foreign_keys,
    find_duplicate_keys,
)
from tillhouse.sources.store import Snapshot
from tillhouse.warehouse.stored import (
    EXTRACT_FILES,
    LOOKUP,
    Warehouse,
    resolve_snapshot,
    open_warehouse,
)


class _TableConstraints(NamedTuple):
    """Tables to check, with their foreign key target rows and key constraints."""

    tables: dict[str, DataFrame]
    targets: dict[str, DataFrame]
    natural_keys: dict[str, tuple[str, ...]]
    foreign_keys: dict[str, dict[str, str]]


def _load_constraints(spark: SparkSession, location: str) -> _TableConstraints:
    snapshot = resolve_snapshot(spark, location)
    if not snapshot.version:
        return _load_extract_constraints(snapshot)
    warehouse = Warehouse(snapshot)
    return _TableConstraints(
        tables={name: warehouse.table(name) for name in TABLES},
        targets={name: warehouse.targets(name) for name in TABLES},
        natural_keys={
            name: table.unique for name, table in TABLES.items() if table.unique
        },
        foreign_keys={name: table.parents for name, table in TABLES.items()},
    )


def _load_extract_constraints(snapshot: Snapshot) -> _TableConstraints:
    def get_file(table: str) -> str:
        return EXTRACT_FILES.get(table, EXTRACT_FILES[LOOKUP])

    tables = {file: snapshot.read(name) for name, file in EXTRACT_FILES.items()}
    natural_keys = {
        get_file(name): table.unique for name, table in TABLES.items() if table.unique
    }
    natural_keys[get_file(LOOKUP)] = tuple(tables[get_file(LOOKUP)].drop("id").columns)
    foreign_keys: dict[str, dict[str, str]] = {file: {} for file in tables}
    for name, table in TABLES.items():
        for column, parent in table.parents.items():
            foreign_keys[get_file(name)][column] = get_file(parent)
    return _TableConstraints(tables, tables, natural_keys, foreign_keys)


def check_unique(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Find duplicate natural keys in each table.

    The comparison is null-safe, so this also finds duplicates that a UNIQUE constraint allows.
    """
    constraints = _load_constraints(spark, warehouse_dir)
    return find_duplicate_keys(constraints.tables, constraints.natural_keys).drop(
        "broken_rows"
    )


def check_foreign_keys(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Find orphaned values in all 22 foreign keys and count the affected rows."""
    constraints = _load_constraints(spark, warehouse_dir)
    return find_orphaned_foreign_keys(
        constraints.tables, constraints.foreign_keys, constraints.targets
    )


def find_duplicate_facts(facts: DataFrame) -> DataFrame:
    """Return groups of facts that differ only by id, with each group's overstated revenue."""
    grouped_df = facts.groupBy(*FACT.columns).agg(
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        count("*").alias("copies"),
    )
    excess = to_money(to_cents("total_price") * (col("copies") - 1)).alias(
        "excess_revenue"
    )
    return grouped_df.filter("copies > 1").select(
        "first_id",
        "last_id",
        "copies",
        "sale_date",
        "customer_id",
        "product_id",
        excess,
    )


def repeated_facts(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Find duplicate sales, such as those from a batch that was sent twice."""
    return find_duplicate_facts(open_warehouse(spark, warehouse_dir).table(FACT.name))
