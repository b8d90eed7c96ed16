"""Validate the rows written by a load before they are published."""

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillhouse.concurrency import run_concurrently
from tillhouse.model.tables import FACT, TABLES, MergeStrategy
from tillhouse.operators.constraints import (
    find_orphaned_foreign_keys,
    count_incomplete_rows,
    count_duplicate_ids,
    find_duplicate_keys,
)
from tillhouse.warehouse.stored import Warehouse


class ConstraintViolation(RuntimeError):
    """Raised when rows about to be published to the warehouse violate a constraint."""


@dataclass(frozen=True)
class ValidationResult:
    """Row counts per table and ``batch_no``, and constraint violation counts per table."""

    delivered_rows: Mapping[tuple[str, int | None], int]
    violations: Counter[str]
    clashing_tables: frozenset[str]
    last_fact_id: int | None

    @property
    def row_counts(self) -> Counter[str]:
        """Number of rows checked per table."""
        counts: Counter[str] = Counter()
        for (table, _), row_count in self.delivered_rows.items():
            counts[table] += row_count
        return counts

    @property
    def sound(self) -> bool:
        """Whether all checks passed."""
        return not self.violations

    def require_sound(self) -> None:
        """Raise ``ConstraintViolation`` if any check failed."""
        if not self.sound:
            raise ConstraintViolation(
                f"rows that break a constraint: {dict(self.violations)}"
            )

    def delivery_rows(self, batch_no: int) -> Counter[str]:
        """Return the number of rows checked per table for the given batch."""
        counts = self.delivered_rows.items()
        return Counter(
            {
                table: row_count
                for (table, batch), row_count in counts
                if batch == batch_no
            }
        )


def check_constraints(
    spark: SparkSession,
    staged_dfs: Mapping[str, DataFrame],
    warehouse: Warehouse,
    ids_only: bool = False,
) -> ValidationResult:
    """Check not-null, primary key, natural key and foreign key constraints on the staged rows.

    Inserted members are also checked against existing rows, but violations involving only existing
    rows do not fail the load. The large stored tables are not read: new facts have unused ids, and
    a load writes every customer, seller and product they reference. A row that violates several
    constraints is counted once for each.
    """
    tables = [TABLES[name] for name in staged_dfs]
    insert_only_tables = [
        table.name for table in tables if table.merge is MergeStrategy.INSERT_IF_ABSENT
    ]
    merged_dfs = {
        **staged_dfs,
        **{
            name: _union_with_stored(name, staged_dfs[name], warehouse)
            for name in insert_only_tables
        },
    }

    def check_required_columns() -> list[Row]:
        required_columns = {
            t.name: ("id",) if ids_only else ("id", *t.required) for t in tables
        }
        return count_incomplete_rows(
            staged_dfs, required_columns, by=["batch_no"]
        ).collect()

    def check_primary_keys() -> list[Row]:
        version_columns = {
            t.name: "batch_no" for t in tables if t.merge is MergeStrategy.UPSERT
        }
        return count_duplicate_ids(merged_dfs, within=version_columns).collect()

    def check_natural_keys() -> list[Row]:
        keys = {t.name: t.unique for t in tables if t.unique}
        return _count_violations_per_table(
            find_duplicate_keys(merged_dfs, keys, suspect="is_new"), "broken_rows"
        )

    def check_foreign_keys() -> list[Row]:
        foreign_keys = {t.name: t.parents for t in tables}
        return _count_violations_per_table(
            find_orphaned_foreign_keys(staged_dfs, foreign_keys, merged_dfs),
            "row_count",
        )

    checks = [
        check_required_columns,
        check_primary_keys,
        *(() if ids_only else (check_natural_keys, check_foreign_keys)),
    ]
    batch_stats, duplicate_id_counts, *other_results = run_concurrently(spark, *checks)

    violations: Counter[str] = Counter()
    for row in chain(batch_stats, duplicate_id_counts, *other_results):
        violations += {row.table_name: row.broken_rows}
    fact_ids = (row.last_id for row in batch_stats if row.table_name == FACT.name)
    return ValidationResult(
        delivered_rows={
            (row.table_name, row.batch_no): row.row_count for row in batch_stats
        },
        violations=violations,
        clashing_tables=frozenset(row.table_name for row in duplicate_id_counts),
        last_fact_id=None if violations else max(fact_ids, default=None),
    )


def _union_with_stored(
    name: str, staged_df: DataFrame, warehouse: Warehouse
) -> DataFrame:
    staged_df = staged_df.selectExpr("*", "true AS is_new")
    if name not in warehouse:
        return staged_df
    return staged_df.unionByName(
        warehouse.table(name).selectExpr("*", "false AS is_new")
    )


def _count_violations_per_table(
    violations_df: DataFrame, count_column: str
) -> list[Row]:
    return (
        violations_df.groupBy("table_name")
        .agg(F.sum(count_column).alias("broken_rows"))
        .collect()
    )
