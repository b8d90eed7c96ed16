"""Validate the 18 reports against their table definitions and publish them to a column store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if

from tillhouse.operators.merging import union_all
from tillhouse.plans.publishing import publish_reports
from tillhouse.reports.catalog import REPORTS
from tillhouse.reports.definitions import COLUMNS, create_statement
from tillhouse.sources.database import Database
from tillhouse.sources.filesystem import Folder
from tillhouse.sources.frames import create_small_dataframe
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.sources.store import Snapshot
from tillhouse.warehouse.validation import ConstraintViolation

_CHECKED_SCHEMA = (
    "mart_name string, column_name string, column_position int, column_type string, "
    "nullable boolean, sort_position int, row_count bigint, null_rows bigint"
)


def build_ddl_script() -> str:
    """Return the DDL script that creates all 18 report tables."""
    return "".join(f"{create_statement(name)};\n" for name in REPORTS)


def validate_reports(
    snapshot: Snapshot, names: Sequence[str] = tuple(REPORTS)
) -> DataFrame:
    """Return row and null counts per declared column; raise on schema or NOT NULL violations."""
    for name in names:
        if snapshot.read(name).dtypes != [column[:2] for column in COLUMNS[name]]:
            raise ConstraintViolation(
                f"{name} has other columns than it is declared with"
            )
    flags_df = union_all([_null_flags(name, snapshot.read(name)) for name in names])
    stats = (
        flags_df.groupBy("report", "place")
        .agg(count("*"), count_if("is_null"))
        .collect()
    )
    counts_by_column = {(name, pos + 1): counts for name, pos, *counts in stats}

    rows = []
    for name in names:
        sort_positions = {
            sort_col: pos for pos, sort_col in enumerate(REPORTS[name].sort_key, 1)
        }
        for pos, column in enumerate(COLUMNS[name], 1):
            n_rows, n_nulls = counts_by_column.get((name, pos), (0, 0))
            if n_nulls and not column.nullable:
                raise ConstraintViolation(
                    f"{name} has {n_nulls} rows without a {column.name}"
                )
            definition = (column.name, pos, column.store_type, column.nullable)
            rows.append(
                (name, *definition, sort_positions.get(column.name), n_rows, n_nulls)
            )
    return create_small_dataframe(snapshot.spark, rows, _CHECKED_SCHEMA)


def _null_flags(name: str, df: DataFrame) -> DataFrame:
    flags = ", ".join(f"{column} IS NULL" for column in df.columns)
    return df.selectExpr(
        f"'{name}' AS report", f"posexplode(array({flags})) AS (place, is_null)"
    )


def export_to_column_store(
    snapshot: Snapshot, database: Database, names: Sequence[str] = tuple(REPORTS)
) -> None:
    """Replace the report tables in a column store, only if all reports pass validation."""
    validate_reports(snapshot, names)
    for name in names:
        ddl_statements = [f"DROP TABLE IF EXISTS {name}", create_statement(name)]
        database.replace(name, snapshot.read(name), created_by=ddl_statements)


def report_table_definitions(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Publish and validate the 18 reports, and write their DDL script alongside them."""
    target = new_scratch_path(spark, "reports")
    validation_df = validate_reports(publish_reports(spark, warehouse_dir, target))
    Folder(spark, target).create_text("tables.sql", build_ddl_script())
    return validation_df
