"""Test incremental loads: batch precedence, rejection and restarts."""

import random
from collections import Counter
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from tests.compare import assert_unique_ids, collect_row_counts
from tests.made_up import make_staged_record, facts, write_data_dir, write_table
from tillhouse.model.tables import TABLES
from tillhouse.plans.compaction import compact
from tillhouse.plans.merges import append_facts, merge_tables
from tillhouse.plans.refresh import MONTHLY_REVENUE, refresh_monthly_revenue
from tillhouse.reports.totals import SalesTotals
from tillhouse.sources.inputs import read_staged_batches
from tillhouse.sources.store import TableStore
from tillhouse.warehouse.loading import shallow_clone_warehouse
from tillhouse.warehouse.stored import open_warehouse

NULL_KEYS = {"store_state": "", "store_location": None, "supplier_email": None}
STAGED_RECORDS = [
    make_staged_record(
        1, customer_email="first", supplier_address="first", **NULL_KEYS
    ),
    make_staged_record(
        2, product_name=None, customer_email="refused", store_name="New", **NULL_KEYS
    ),
    make_staged_record(
        3, id=2, customer_email="later record", store_name="New", **NULL_KEYS
    ),
    make_staged_record(
        3, id=1, customer_email="last", supplier_address="last", **NULL_KEYS
    ),
]


def count_column_values(warehouse, table, column_path):
    return Counter(
        row[0] for row in warehouse.view(table, {"value": column_path}).collect()
    )


def test_new_facts_get_unique_ids_when_max_bigint_id_exists(spark, tmp_path):
    existing_facts = facts({"id": -5}, {"id": 7}, {"id": 2**63 - 1})
    data_dir = write_data_dir(
        tmp_path / "data",
        wh_fact=existing_facts,
        staged_batches=[make_staged_record()] * 2,
    )
    store = shallow_clone_warehouse(spark, data_dir, str(tmp_path / "copy"))
    for _ in range(2):
        merged = merge_tables(store, read_staged_batches(spark, data_dir), "fact_sales")
    assert merged.table("fact_sales").count() == 7
    assert_unique_ids(merged.table("fact_sales"))


def test_store_with_dangling_state_reference_matches_no_record(spark, tmp_path):
    location = {
        "store_location": None,
        "store_city": "Oak",
        "store_state": "",
        "store_country": "A",
    }
    data_dir = write_data_dir(
        tmp_path,
        wh_country=[{"id": 1, "name": "A"}],
        wh_city=[
            {"id": 1, "name": "Oak", "state_id": 99, "country_id": 1},
            {"id": 2, "name": "Oak", "country_id": 1},
        ],
        wh_store=[
            {"id": 1, "name": "Twin", "city_id": 1},
            {"id": 2, "name": "Twin", "city_id": 2},
            {"id": 3, "name": "Single", "city_id": 1},
        ],
        staged_batches=[
            make_staged_record(store_name=name, **location)
            for name in ("Twin", "Single")
        ],
    )
    store = shallow_clone_warehouse(spark, data_dir, str(tmp_path / "copy"))
    merged = merge_tables(store, read_staged_batches(spark, data_dir), "fact_sales")
    assert count_column_values(merged, "store", "name") == {"Twin": 2, "Single": 2}
    assert count_column_values(merged, "fact_sales", "store.city_id") == {2: 2}
    assert collect_row_counts(
        append_facts(spark, data_dir).select("stored_store_id")
    ) == {(2,): 1, (None,): 1}


def test_repeated_merge_appends_facts_and_leaves_dimensions_unchanged(
    spark, tmp_path, awkward_dir
):
    store = shallow_clone_warehouse(spark, awkward_dir, str(tmp_path / "copy"))
    batches_df = read_staged_batches(spark, awkward_dir)
    original = open_warehouse(spark, awkward_dir)
    merged_once = merge_tables(store, batches_df, *TABLES)
    merged_twice = merge_tables(store, batches_df.repartition(3), *TABLES)
    for name, table in TABLES.items():
        assert_unique_ids(merged_twice.table(name))
        if name != "fact_sales":
            assert collect_row_counts(merged_twice.table(name)) == collect_row_counts(
                merged_once.table(name)
            )
        if table.unique:
            assert collect_row_counts(original.table(name)) <= collect_row_counts(
                merged_once.table(name)
            )
    before, after_first, after_second = (
        collect_row_counts(w.table("fact_sales"))
        for w in (original, merged_once, merged_twice)
    )
    assert before < after_first < after_second
    assert (
        after_second.total() - after_first.total()
        == after_first.total() - before.total()
    )


def test_monthly_refresh_rewrites_only_affected_months_and_applies_each_batch_once(
    spark, tmp_path, caplog
):
    data_dir = write_data_dir(
        tmp_path / "data",
        wh_fact=facts(
            {"sale_date": date(2023, 1, 5)}, {"sale_date": date(2023, 11, 5)}
        ),
        staged_batches=[
            make_staged_record(1, sale_date="1/9/2023"),
            make_staged_record(2, sale_date="5/1/2024"),
        ],
    )
    totals = SalesTotals.open(spark, data_dir)
    batches_df = read_staged_batches(spark, data_dir)
    store = TableStore(spark, str(tmp_path / "report"))
    initial_snapshot = refresh_monthly_revenue(
        totals, batches_df.filter("false"), store
    )
    refresh_monthly_revenue(totals, batches_df.filter("batch_no = 1"), store)
    final_snapshot = refresh_monthly_revenue(totals, batches_df, store)

    expected = [(2023, 1, Decimal(2)), (2023, 11, Decimal(1)), (2024, 5, Decimal(1))]
    assert collect_row_counts(final_snapshot.read(MONTHLY_REVENUE)) == Counter(expected)
    (unchanged_path,) = set(initial_snapshot.tables[MONTHLY_REVENUE].paths) & set(
        final_snapshot.tables[MONTHLY_REVENUE].paths
    )
    assert unchanged_path.endswith("2023-11")

    rerun_snapshot = refresh_monthly_revenue(
        totals, batches_df.union(batches_df), store
    )
    assert collect_row_counts(rerun_snapshot.read(MONTHLY_REVENUE)) == Counter(expected)
    assert "delivery 2 has changed by +1 rows" in caplog.text
