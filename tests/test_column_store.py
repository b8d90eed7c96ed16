"""Tests for column store report table DDL. These run without a live column store."""

from types import SimpleNamespace

import pytest

from tests.compare import run_duckdb_query
from tillhouse.plans.column_store import (
    report_table_definitions,
    export_to_column_store,
)
from tillhouse.plans.publishing_sql import CONTROL_TOTALS
from tillhouse.reports.definitions import create_statement
from tillhouse.reports.product_sql import REVIEWED_PRODUCTS
from tillhouse.sources.frames import create_small_dataframe
from tillhouse.sources.store import TableStore
from tillhouse.warehouse.validation import ConstraintViolation


def test_ddl_declares_nullable_columns_and_sort_keys():
    assert create_statement("quality_rating_sales_correlation") == (
        "CREATE TABLE quality_rating_sales_correlation "
        "(rating_sales_correlation Nullable(Float64)) ENGINE = MergeTree ORDER BY (tuple())"
    )
    assert create_statement("store_avg_check") == (
        "CREATE TABLE store_avg_check (store_name Nullable(String), avg_check Decimal(18,2)) "
        "ENGINE = MergeTree ORDER BY (store_name) SETTINGS allow_nullable_key = 1"
    )
    assert create_statement("time_monthly_yearly_trends").endswith(
        "(sales_year, sales_month)"
    )


def test_reports_match_table_definitions(spark, data_dir):
    rows = report_table_definitions(spark, data_dir).collect()
    assert len({row[:2] for row in rows}) == len(rows) == 62
    expected_row_counts = {
        row[:2] for row in run_duckdb_query(data_dir, CONTROL_TOTALS)[1]
    }
    assert {(row.mart_name, row.row_count) for row in rows} == expected_row_counts
    assert sum(row.sort_position == 1 for row in rows) == 17
    secondary_sort_keys = {row.column_name for row in rows if row.sort_position == 2}
    assert secondary_sort_keys == {"sales_month", "store_city"}

    (null_counts,) = run_duckdb_query(
        data_dir, f"SELECT count(*) - count(COLUMNS(*)) FROM ({REVIEWED_PRODUCTS})"
    )[1]
    report_columns = [row for row in rows if row.mart_name == "product_rating_reviews"]
    assert {row.column_position: row.null_rows for row in report_columns} == dict(
        enumerate(null_counts, 1)
    )


def test_export_uses_ddl_and_rejects_schema_violations(spark, tmp_path):
    table_name = "customer_avg_check"
    store = TableStore(spark, str(tmp_path))
    statements = []
    database = SimpleNamespace(
        replace=lambda table, df, created_by: statements.extend(created_by)
    )

    def export_row(row, dtype="decimal(18,2)"):
        schema = f"customer_full_name string, avg_check {dtype}"
        store.replace(table_name, create_small_dataframe(spark, [row], schema))
        export_to_column_store(store.current(), database, [table_name])

    with pytest.raises(
        ConstraintViolation, match="1 rows without a customer_full_name"
    ):
        export_row((None, 1))
    with pytest.raises(ConstraintViolation, match="other columns"):
        export_row(("", 1), "int")
    assert not statements
    export_row(("", 1))
    assert statements == [
        f"DROP TABLE IF EXISTS {table_name}",
        create_statement(table_name),
    ]
