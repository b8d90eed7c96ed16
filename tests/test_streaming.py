"""Test that streaming results match batch results regardless of arrival order or restarts."""

import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests.compare import run_duckdb_query, assert_matches_sql, collect_row_counts
from tests.made_up import generate_edge_case_tables, make_staged_record, write_table
from tillhouse.plans.merges_sql import DELIVERED_CUSTOMERS
from tillhouse.sources.store import TableStore
from tillhouse.streaming import customers, facts, revenue
from tillhouse.streaming.arrivals import await_all, read_sales_stream
from tillhouse.streaming.facts_sql import DELIVERED_FACTS
from tillhouse.streaming.revenue_sql import DAILY_SALES_BY_COUNTRY, MONTHLY_SALES

NUM_CHUNKS = 3


@pytest.fixture
def run_in_pieces(spark, tmp_path):
    """Stream shuffled edge-case records in chunks, replaying each to simulate crash recovery."""
    source_dir = tmp_path / "inbox"
    target_dir = tmp_path / "target"
    source_dir.mkdir()
    rows = generate_edge_case_tables(seed=1)["staged_batches"]
    random.Random(0).shuffle(rows)

    def run_stream(start_queries):
        for chunk_index in range(NUM_CHUNKS):
            write_table(
                source_dir / f"{chunk_index}.parquet",
                "staged_batches",
                rows[chunk_index::NUM_CHUNKS],
            )
            await_all(
                start_queries(
                    read_sales_stream(spark, str(source_dir)), str(target_dir)
                )
            )
            # Without its commit file, Spark treats the micro-batch as incomplete and replays it.
            commit_files = list(
                target_dir.glob(f"_checkpoints/*/commits/{chunk_index}")
            )
            assert commit_files
            for commit_file in commit_files:
                commit_file.unlink()
                commit_file.with_name(f".{chunk_index}.crc").unlink()
            await_all(
                start_queries(
                    read_sales_stream(spark, str(source_dir)), str(target_dir)
                )
            )
        return str(target_dir)

    return run_stream


def group_sales_by_store(rows):
    """Group sales by store, dropping the store ids so that comparisons do not depend on them."""
    sales_by_store = defaultdict(Counter)
    for *sale_fields, store_id, quantity, total, price in rows:
        sales_by_store[store_id][*sale_fields, quantity, total, price] += 1
    return Counter(frozenset(sales.items()) for sales in sales_by_store.values())


def test_stream_fact_load_matches_batch_result(spark, data_dir):
    expected_dtypes, expected_rows = run_duckdb_query(data_dir, DELIVERED_FACTS)
    actual_df = facts.stream_fact_load(spark, data_dir)
    assert actual_df.dtypes == expected_dtypes
    assert group_sales_by_store(actual_df.collect()) == group_sales_by_store(
        expected_rows
    )


def test_every_record_is_loaded_exactly_once_or_quarantined(
    spark, run_in_pieces, awkward_dir
):
    target_dir = run_in_pieces(facts.start_fact_load)
    fact_rows = spark.read.parquet(f"{target_dir}/fact_sales").collect()
    assert group_sales_by_store(fact_rows) == group_sales_by_store(
        run_duckdb_query(awkward_dir, DELIVERED_FACTS)[1]
    )
    quarantined_count = spark.read.parquet(f"{target_dir}/{facts.QUARANTINE}").count()
    assert len(fact_rows) + quarantined_count == len(
        run_duckdb_query(awkward_dir, "FROM staged_batches")[1]
    )


def test_monthly_revenue_matches_batch_result(spark, run_in_pieces, awkward_dir):
    target_dir = run_in_pieces(
        lambda stream_df, path: [revenue.start_monthly_revenue(stream_df, path)]
    )
    actual_df = TableStore(spark, target_dir).current().read(revenue.MONTHLY_SALES)
    assert_matches_sql(actual_df, awkward_dir, MONTHLY_SALES)


def test_daily_revenue_matches_batch_result(spark, run_in_pieces, awkward_dir):
    target_dir = run_in_pieces(
        lambda stream_df, path: [
            revenue.start_daily_revenue(stream_df, awkward_dir, path)
        ]
    )
    actual_df = TableStore(spark, target_dir).current().read(revenue.DAILY_SALES)
    assert_matches_sql(actual_df, awkward_dir, DAILY_SALES_BY_COUNTRY)


def test_customer_upsert_matches_batch_result(spark, run_in_pieces, awkward_dir):
    target_dir = run_in_pieces(
        lambda stream_df, path: [customers.start_customer_upsert(stream_df, path)]
    )
    actual_df = customers.get_current_customers(TableStore(spark, target_dir).current())
    assert_matches_sql(actual_df, awkward_dir, DELIVERED_CUSTOMERS)


def test_small_micro_batch_does_not_rewrite_customer_table(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(customers, "_MAX_FOLDERS", 2)
    source_dir = tmp_path / "inbox"
    target_dir = tmp_path / "target"
    source_dir.mkdir()

    def upsert_and_count_written_rows(batch_no, customer_ids):
        rows = [
            make_staged_record(batch_no, sale_customer_id=n, customer_email=f"{n}")
            for n in customer_ids
        ]
        write_table(source_dir / f"{batch_no}.parquet", "staged_batches", rows)
        existing_files = set(target_dir.glob("data/*/*/part-*"))
        await_all(
            [
                customers.start_customer_upsert(
                    read_sales_stream(spark, str(source_dir)), str(target_dir)
                )
            ]
        )
        new_files = set(target_dir.glob("data/*/*/part-*")) - existing_files
        return sum(pq.read_metadata(file).num_rows for file in new_files)

    assert upsert_and_count_written_rows(2, range(5000)) == 5000
    assert upsert_and_count_written_rows(3, range(10)) == 10
    # This micro-batch also compacts the two small folders into one.
    assert upsert_and_count_written_rows(1, range(4995, 5005)) == 10 + 20
    actual_df = customers.get_current_customers(
        TableStore(spark, str(target_dir)).current()
    )
    assert collect_row_counts(actual_df.select("batch_no")) == {
        (1,): 5,
        (2,): 4990,
        (3,): 10,
    }
