"""Test the ML models for goodness of fit and accuracy on held-out months."""

import math
import random
from datetime import date

import numpy as np
import pytest

from tests.compare import run_duckdb_query, assert_matches_sql
from tests.made_up import facts, write_data_dir
from tillhouse.analytics.forecast import backtest, category_revenue_forecast
from tillhouse.analytics.forecast_sql import TEST_MONTH_REVENUE
from tillhouse.analytics.segments import customer_segments
from tillhouse.analytics.segments_sql import BUYING_HABITS
from tillhouse.sources.frames import create_small_dataframe

MONTHS = range(2020 * 12, 2023 * 12)


def test_segments_form_compact_clusters(spark, data_dir):
    segments_df = customer_segments(spark, data_dir)
    assert_matches_sql(segments_df.drop("segment"), data_dir, BUYING_HABITS)
    rows = segments_df.collect()
    if not rows:
        return
    features = np.array(
        [(r[1], math.log1p(r[2]), math.log1p(max(r[3], 0))) for r in rows]
    )
    scaled_features = (features - features.mean(0)) / features.std(0)
    labels = np.array([row.segment for row in rows])
    assert set(labels) == set(range(5))
    centroids = np.array(
        [scaled_features[labels == label].mean(0) for label in range(5)]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(2)
    assert (squared_distances.argmin(1) == labels).mean() >= 0.9
    assert (
        squared_distances[np.arange(len(rows)), labels].sum()
        <= 0.35 * (scaled_features**2).sum()
    )


@pytest.mark.parametrize("totals", [[5], [5, 5, 5], [-3, 0, 900, 900]])
def test_customers_with_identical_features_share_a_segment(spark, tmp_path, totals):
    sales = facts(
        *({"customer_id": n, "total_price": total} for n, total in enumerate(totals))
    )
    rows = customer_segments(spark, write_data_dir(tmp_path, wh_fact=sales)).collect()
    assert [row.segment for row in sorted(rows)] == [
        int(total == 900) for total in totals
    ]


def compute_relative_error(rows):
    """Return the absolute forecast error relative to a seasonal naive (prior-year) baseline."""
    error = sum(abs(float(row.actual_revenue) - row.forecast_revenue) for row in rows)
    return error / float(
        sum(abs(row.actual_revenue - row.last_year_revenue) for row in rows)
    )


def run_backtest(spark, revenue_cents_fn):
    rng = random.Random(0)
    rows = [
        (
            f"category {n}",
            month,
            round(revenue_cents_fn(n, month) * rng.uniform(0.97, 1.03)),
        )
        for n in range(1, 9)
        for month in MONTHS
    ]
    monthly_df = create_small_dataframe(
        spark, rows, "product_category string, month int, cents bigint"
    )
    return sorted(backtest(monthly_df).collect())


def growing(category, month):
    return (
        category
        * 1e6
        * 1.01 ** (month - MONTHS[0])
        * (2 + math.sin(month * math.pi / 6))
    )


def test_forecast_covers_every_category_and_test_month(spark, data_dir):
    forecast_df = category_revenue_forecast(spark, data_dir)
    assert_matches_sql(
        forecast_df.drop("forecast_revenue"), data_dir, TEST_MONTH_REVENUE
    )
    assert all(math.isfinite(row.forecast_revenue) for row in forecast_df.collect())


def test_forecast_beats_seasonal_naive_baseline_on_sample(spark, sample_dir):
    assert run_duckdb_query(sample_dir, "SELECT count(*) >= 10000 FROM wh_fact")[1] == [
        (True,)
    ]
    assert (
        compute_relative_error(category_revenue_forecast(spark, sample_dir).collect())
        < 1
    )


@pytest.mark.parametrize(
    "cents",
    [
        growing,
        lambda n, month: 1e6 * (2 + math.sin((month + 2 * n) * math.pi / 6)),
        lambda n, month: growing(n, month) * (20 if month == MONTHS[-28] else 1),
        lambda n, month: growing(n, month)
        * (20 if (n, month) == (1, MONTHS[-9]) else 1),
        lambda n, month: growing(n, month) * (n > 1 or month >= MONTHS[-18]),
        lambda n, month: growing(n, month) * (n > 1 or month < MONTHS[-18]),
    ],
    ids=[
        "trend",
        "own seasons",
        "old spike",
        "recent spike",
        "new category",
        "dropped category",
    ],
)
def test_forecast_error_is_at_most_ten_percent_above_baseline(spark, cents):
    assert compute_relative_error(run_backtest(spark, cents)) <= 1.1


def test_forecast_has_no_leakage_from_test_months(spark):
    original = run_backtest(spark, growing)
    perturbed = run_backtest(
        spark, lambda n, m: growing(n, m) * (-n if m in MONTHS[-6:] else 1)
    )
    assert [row.forecast_revenue for row in perturbed] == [
        row.forecast_revenue for row in original
    ]


def test_oldest_month_affects_forecast(spark):
    original = run_backtest(spark, growing)
    perturbed = run_backtest(
        spark, lambda n, m: growing(n, m) * (1.05 if m == MONTHS[0] else 1)
    )
    relative_changes = [
        abs(a.forecast_revenue / b.forecast_revenue - 1)
        for a, b in zip(perturbed, original)
    ]
    assert 1e-4 < min(relative_changes) and max(relative_changes) < 0.01


def test_forecast_uses_series_level_with_under_one_year_of_history(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path,
        wh_fact=facts(
            *({"sale_date": date(2023, m, 1), "total_price": 7} for m in range(1, 10))
        ),
        wh_product=[{"id": 1, "name": "Lead", "category_id": 1}],
        wh_lookup=[{"id": 1, "dim_name": "product_category", "name": "Walks"}],
    )
    rows = category_revenue_forecast(spark, data_dir).collect()
    assert [row.forecast_revenue for row in rows] == [7.0] * 6
