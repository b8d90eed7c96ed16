"""Test the error bounds of sketch-based estimates against exact results."""

import re
from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from tests.compare import run_duckdb_query
from tests.made_up import facts, write_data_dir
from tillhouse.analytics import estimates
from tillhouse.reports.wide_sql import WIDE_SALES


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write sales with cardinality far above sketch capacity, skewed so one store has a third."""
    rng, size = np.random.default_rng(0), 150_000
    skewed_product_ids = rng.zipf(1.1, size) % 100_000
    columns = {
        "product_id": np.where(
            rng.random(size) < 0.5, skewed_product_ids, rng.integers(0, 10**9, size)
        ),
        "customer_id": rng.integers(0, 10**6, size),
        "store_id": np.maximum(rng.integers(-10, 20, size), 0),
        "total_price": rng.integers(-100, 10**6, size),
    }
    rows = zip(*(values.tolist() for values in columns.values()), strict=True)
    sales = facts(*(dict(zip(columns, row, strict=True)) for row in rows))
    return write_data_dir(tmp_path_factory.mktemp("crowded"), wh_fact=sales)


@pytest.fixture(params=["sample", "awkward", "empty", "crowded"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def test_approx_distinct_customers_are_within_five_percent(spark, data_dir):
    query = f"""
    SELECT store_country, year(sale_date) AS y, count(*), count(DISTINCT customer_id)
    FROM ({WIDE_SALES}) GROUP BY store_country, ROLLUP (y)
    """
    exact_counts = {row[:2]: row[2:] for row in run_duckdb_query(data_dir, query)[1]}
    rows = estimates.approx_customers_by_country_year(spark, data_dir).collect()
    for country, year, orders, customers in rows:
        exact_orders, exact_customers = exact_counts.pop((country, year))
        assert orders == exact_orders
        assert abs(customers - exact_customers) <= max(2, 0.05 * exact_customers)
    assert not exact_counts


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    query = "SELECT store_id, list(total_price ORDER BY total_price) FROM wh_fact GROUP BY ALL"
    amounts_by_store = dict(run_duckdb_query(data_dir, query)[1])
    for store_id, count, *quantiles in estimates.approx_check_quantiles(
        spark, data_dir
    ).collect():
        amounts = amounts_by_store.pop(store_id)
        tolerance = 0.005 * count + 1
        assert count == len(amounts)
        assert quantiles == sorted(quantiles)
        for probability, amount in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(amounts, amount) + 1
            max_rank = bisect_right(amounts, amount)
            assert min_rank <= max_rank
            assert min_rank - tolerance <= probability * count <= max_rank + tolerance
    assert not amounts_by_store


def test_per_store_sketches_are_merged_in_two_stages(spark, sample_dir, capsys):
    estimates.approx_check_quantiles(spark, sample_dir).explain()
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*), \d+\)", capsys.readouterr().out
    )
    assert ["merge_group" in key for key in shuffle_keys] == [False, True]


def test_approx_best_sellers_include_frequent_and_exclude_rare_products(
    spark, data_dir
):
    query = """
    SELECT year(sale_date) AS y, product_id, count(*), sum(count(*)) OVER (PARTITION BY y)
    FROM wh_fact GROUP BY y, product_id
    """
    exact_counts = {row[:2]: row[2:] for row in run_duckdb_query(data_dir, query)[1]}
    best_sellers = estimates.approx_best_sellers(spark, data_dir).collect()
    for year, product, year_orders, orders in best_sellers:
        exact_orders, exact_year_orders = exact_counts.pop((year, product))
        assert year_orders == exact_year_orders
        assert abs(orders - exact_orders) <= 0.001 * year_orders <= exact_orders
    assert all(
        orders < 0.002 * year_orders for orders, year_orders in exact_counts.values()
    )
