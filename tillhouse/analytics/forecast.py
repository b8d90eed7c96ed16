"""Monthly revenue forecast per category, backtested on the warehouse's most recent months.

A single category is too noisy to estimate trend and seasonality, so the model pools categories::

    forecast = growth * (category share * chain seasonal level + persistence * category deviation)

Growth and the seasonal level are estimated across all categories. A category's deviation is its
residual in the same month a year earlier: actual revenue minus the revenue implied by its share.
Persistence is the fraction of that residual that recurs the next year: near 1 if categories have
their own seasonality, near 0 if the residuals are noise.

Growth, levels and shares are exponentially weighted means over the training months, with a
one-year half-life. Values are first clipped to a band around a baseline, so that a single outlier
month cannot distort the model.
"""

from collections.abc import Mapping
from statistics import fmean, median

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from tillhouse.functions.money import to_money
from tillhouse.functions.periods import month_number
from tillhouse.functions.statistics import least_squares
from tillhouse.reports.totals import SalesTotals, sum_measures
from tillhouse.sources.frames import create_small_dataframe
from tillhouse.sources.scratch import materialize

TEST_MONTHS = 6

_MONTHS_PER_YEAR = 12

# Growth tends to slow, so the yearly growth factor is damped by raising it to this power.
_DAMPING = 0.5

# Maximum relative deviation from the baseline before a monthly value is clipped as an outlier.
_CLIP_FRACTION = 0.1


def revenue_by_category_and_month(totals: SalesTotals) -> DataFrame:
    """Sum ``cents`` by ``product_category`` (including null) and sequential ``month`` number."""
    columns = {"product_id": "id", "product_category": "category.name"}
    categories_df = totals.warehouse.view("product", columns)
    return (
        totals.facts.groupBy(
            "product_id", trunc("sale_date", "month").alias("first_day")
        )
        .agg(*sum_measures("cents"))
        .join(categories_df, "product_id", "left")
        .groupBy("product_category", month_number("first_day").alias("month"))
        .agg(*sum_measures("cents"))
    )


def backtest(monthly_df: DataFrame) -> DataFrame:
    """Hold out the last six months and return their forecast, actual and prior-year revenue."""
    monthly_df = materialize(monthly_df)
    categorised_cents = F.sum(
        when(isnotnull("product_category"), col("cents")).otherwise(0)
    )
    monthly_totals = dict(monthly_df.groupBy("month").agg(categorised_cents).collect())
    first_test_month = max(monthly_totals, default=0) - TEST_MONTHS + 1
    months = range(
        min([first_test_month - _MONTHS_PER_YEAR, *monthly_totals]),
        first_test_month + TEST_MONTHS,
    )
    history = {
        month: monthly_totals[month]
        for month in months[:-TEST_MONTHS]
        if monthly_totals.get(month, 0) > 0
    }

    growth = _estimate_yearly_growth(history)
    seasonal_levels = {
        month: _estimate_seasonal_level(history, month, growth)
        for month in months[-TEST_MONTHS:]
    }
    calendar_df = create_small_dataframe(
        monthly_df.sparkSession,
        [(month, history.get(month), seasonal_levels.get(month)) for month in months],
        "month int, chain_cents bigint, level double",
    )
    category_months_df = (
        monthly_df.filter(
            f"product_category IS NOT NULL AND month < {first_test_month}"
        )
        .select("product_category")
        .distinct()
        .selectExpr(
            "product_category", f"explode(sequence({months[0]}, {months[-1]})) AS month"
        )
        .join(monthly_df, ["product_category", "month"], "left")
        .fillna(0, ["cents"])
        .join(calendar_df, "month")
    )
    fitted_df = _with_shares(category_months_df, first_test_month)
    recurring_deviation = _estimate_persistence(fitted_df) * zeroifnull(
        "last_deviation"
    )
    base_forecast = col("share") * col("level") + recurring_deviation
    forecast = coalesce(base_forecast * growth**_DAMPING, "last_year_cents") / 100
    return fitted_df.filter(col("month") >= first_test_month).select(
        "product_category",
        expr(f"int(month div {_MONTHS_PER_YEAR}) AS sales_year"),
        expr(f"pmod(month, {_MONTHS_PER_YEAR}) + 1 AS sales_month"),
        to_money("cents").alias("actual_revenue"),
        to_money("last_year_cents").alias("last_year_revenue"),
        forecast.alias("forecast_revenue"),
    )


def _recency_weight(age):
    """Return the exponential decay weight for ``age`` in months, given as a number or Column."""
    return 0.5 ** (age / _MONTHS_PER_YEAR)


def _clipped_weighted_mean(
    values_by_month: Mapping[int, float], baseline: float
) -> float:
    clipped_ratios = [
        min(max(value / baseline, 1 - _CLIP_FRACTION), 1 + _CLIP_FRACTION)
        for value in values_by_month.values()
    ]
    latest_month = max(values_by_month)
    return baseline * fmean(
        clipped_ratios,
        [_recency_weight(latest_month - month) for month in values_by_month],
    )


def _estimate_yearly_growth(history: Mapping[int, int]) -> float:
    yoy_ratios = {
        month: history[month] / history[month - _MONTHS_PER_YEAR]
        for month in history
        if month - _MONTHS_PER_YEAR in history
    }
    return (
        _clipped_weighted_mean(
            yoy_ratios, median(list(yoy_ratios.values())[-_MONTHS_PER_YEAR:])
        )
        if yoy_ratios
        else 1.0
    )


def _estimate_seasonal_level(
    history: Mapping[int, int], month: int, growth: float
) -> float | None:
    """Average this calendar month's chain revenue over prior years, growth-adjusted to last year."""
    prior_year_month = month - _MONTHS_PER_YEAR
    if prior_year_month not in history:
        # Seasonality cannot be estimated from under a year of history, so use the median level.
        return (
            float(median(history.values()))
            if history and prior_year_month < min(history)
            else None
        )
    adjusted_revenue, cumulative_growth = {}, 1.0
    for past_month in range(prior_year_month, min(history) - 1, -_MONTHS_PER_YEAR):
        if past_month in history:
            adjusted_revenue[past_month] = history[past_month] * cumulative_growth
        cumulative_growth *= growth
    return _clipped_weighted_mean(adjusted_revenue, history[prior_year_month])


def _with_shares(category_months_df: DataFrame, first_test_month: int) -> DataFrame:
    """Add each category's revenue share, monthly deviation and prior-year lag columns.

    Test months have null ``chain_cents``, so they do not leak into the shares or deviations.
    """
    ordered_window = Window.partitionBy("product_category").orderBy("month")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    age = first_test_month - col("month")
    monthly_share = col("cents") / col("chain_cents")
    baseline_share = F.median(when(age <= _MONTHS_PER_YEAR, monthly_share)).over(
        Window.partitionBy("product_category")
    )
    # Ignore months in which the category was not on sale, as they do not reflect its share.
    weight = when(monthly_share != 0, _recency_weight(age))
    clipped_ratio = least(
        greatest(try_divide(monthly_share, "usual"), lit(1 - _CLIP_FRACTION)),
        lit(1 + _CLIP_FRACTION),
    )
    mean_ratio = try_divide(
        F.sum(weight * clipped_ratio).over(unbounded_window),
        F.sum(weight).over(unbounded_window),
    )
    return (
        category_months_df.withColumn("usual", baseline_share)
        .withColumn("share", col("usual") * mean_ratio)
        .withColumn("deviation", expr("cents - share * chain_cents"))
        .withColumn(
            "last_deviation", lag("deviation", _MONTHS_PER_YEAR).over(ordered_window)
        )
        .withColumn(
            "last_year_cents", lag("cents", _MONTHS_PER_YEAR).over(ordered_window)
        )
    )


def _estimate_persistence(fitted_df: DataFrame) -> float:
    slope, _ = least_squares("last_deviation", "deviation")
    return min(max(fitted_df.agg(slope).first()[0] or 0.0, 0.0), 1.0)


def category_revenue_forecast(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return each category's out-of-sample forecast for the warehouse's last six months."""
    return backtest(
        revenue_by_category_and_month(SalesTotals.open(spark, warehouse_dir))
    )
