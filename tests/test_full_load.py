"""Test rebuilding the warehouse and reports from source records."""

import json
from collections import Counter
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_matches_sql, collect_row_counts
from tests.made_up import make_raw_record, write_data_dir
from tillhouse.drilldowns.intake import assigned_ids
from tillhouse.model.records import RAW_SCHEMA
from tillhouse.model.tables import TABLES
from tillhouse.operators.keys import hashed_id
from tillhouse.plans import dimensions_sql
from tillhouse.plans.end_to_end import run_pipeline
from tillhouse.plans.full_load import build_load_summary, load_typed, rebuild
from tillhouse.plans.staging import quarantine
from tillhouse.sources.csv_export import write_export
from tillhouse.sources.frames import create_small_dataframe
from tillhouse.sources.inputs import read_flat_sales
from tillhouse.sources.store import TableStore
from tillhouse.warehouse import identity
from tillhouse.warehouse.loading import ID_SEEDS
from tillhouse.warehouse.stored import Warehouse


def create_raw_df(spark, *records):
    return create_small_dataframe(spark, (row.values() for row in records), RAW_SCHEMA)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "warehouse"))


def test_foreign_keys_resolve_to_source_values(spark, store, awkward_dir):
    source_df = read_flat_sales(spark, awkward_dir)
    load_result = rebuild(store, source_df.repartition(5))
    warehouse = Warehouse(store.current())
    queries = {
        "state": dimensions_sql.STATES,
        "city": dimensions_sql.CITIES,
        "supplier": dimensions_sql.SUPPLIERS,
        "pet": dimensions_sql.PETS,
        "store": dimensions_sql.STORES,
    }
    for name, query in queries.items():
        assert_matches_sql(
            warehouse.spelled_out(name).drop("id", "batch_no"), awkward_dir, query
        )
    products_df = warehouse.spelled_out("product").drop("batch_no")
    assert_matches_sql(products_df, awkward_dir, dimensions_sql.PRODUCTS)
    for name, table in TABLES.items():
        assert warehouse.table(name).dtypes == list(table.stored_columns.items())

    rejected_df = quarantine(source_df, store.folder.location)
    assert rejected_df.columns == [*source_df.columns, "reasons"]
    assert (
        0
        < rejected_df.count()
        == source_df.count() - load_result.row_counts["fact_sales"]
    )


def test_assigned_ids_report_matches_loaded_surrogate_keys(spark, store, awkward_dir):
    assert rebuild(store, read_flat_sales(spark, awkward_dir)).sound
    warehouse = Warehouse(store.current())
    expected = Counter()
    for table in (table for table in TABLES.values() if table.identity):
        for row in warehouse.spelled_out(table.name).collect():
            natural_key = [row[column] for column in table.identity]
            if table.name == "store" and row.city is None:
                natural_key[2:] = [None] * 3
            expected[table.name, tuple(natural_key), row.id] += 1
    report_rows = assigned_ids(spark, awkward_dir).collect()
    assert (
        Counter((name, tuple(json.loads(key)), id_) for name, key, id_ in report_rows)
        == expected
    )


def test_facts_are_sorted_by_date_within_each_file(spark, store, awkward_dir):
    rebuild(store, read_flat_sales(spark, awkward_dir).repartition(2))
    files = Warehouse(store.current()).table("fact_sales").inputFiles()
    dates_per_file = [
        pq.read_table(urlparse(file).path)["sale_date"].to_pylist() for file in files
    ]
    assert len(dates_per_file) == 2
    assert all(
        dates == sorted(dates) and dates[0] < dates[-1] for dates in dates_per_file
    )


def test_typed_staging_breaks_ties_numerically(spark, store):
    country_by_age = {"9": "Nine", "10": "Ten"}
    records = [
        make_raw_record(customer_age=age, customer_country=name)
        for age, name in country_by_age.items()
    ]
    assert load_typed(create_raw_df(spark, *records), store.folder.location).sound
    customers_df = Warehouse(store.current()).spelled_out("customer")
    assert customers_df.select("age", "country").collect() == [(9, "Nine")]


def test_hash_collision_reseeds_only_affected_table(
    spark, store, tmp_path, monkeypatch
):
    def hash_with_initial_collision(table, *parts, seed):
        masked_parts = [
            f"if({table} = 'store' AND {seed} = 0, 'same', {part})" for part in parts
        ]
        return hashed_id(table, *masked_parts, seed=seed)

    records = [make_raw_record(store_name="A"), make_raw_record(store_name="B")]
    data_dir = write_data_dir(tmp_path / "data", flat_sales=records)
    baseline_ids = collect_row_counts(
        assigned_ids(spark, data_dir).filter("table_name != 'store'")
    )
    monkeypatch.setattr(identity, "hashed_id", hash_with_initial_collision)
    assert rebuild(store, create_raw_df(spark, *records)).sound
    warehouse = Warehouse(store.current())
    assert collect_row_counts(
        warehouse.view("fact_sales", {"store": "store.name"})
    ) == Counter([("A",), ("B",)])
    assert store.current().notes[ID_SEEDS] == {"store": 1}

    report_df = assigned_ids(spark, data_dir)
    assert collect_row_counts(report_df.filter("table_name != 'store'")) == baseline_ids
    store_ids_df = report_df.filter("table_name = 'store'").select("id")
    assert collect_row_counts(store_ids_df) == collect_row_counts(
        warehouse.table("store").select("id")
    )
