"""Catalog of the published report tables and their sort keys."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.functions.periods import YEAR_MONTH_COLUMNS
from tillhouse.reports import customer, period, product, quality, store, supplier
from tillhouse.reports.totals import SalesTotals


@dataclass(frozen=True)
class Report:
    """A report table definition. ``sort_key`` is the storage order, not necessarily a ranking.

    A ``ranked`` report is already sorted by its ranking step, so it is not shuffled again.
    """

    name: str
    build: Callable[[SalesTotals], DataFrame]
    sort_key: tuple[str, ...]
    ranked: bool = False

    @property
    def sort_expression(self) -> str:
        """The sort key as a column store ORDER BY expression, or ``tuple()`` if it is empty."""
        return ", ".join(self.sort_key) or "tuple()"


def _index_by_name(*reports: Report) -> dict[str, Report]:
    return {report.name: report for report in reports}


_PRODUCT = ("product_name",)
_CUSTOMER = ("customer_full_name",)
_STORE = ("store_name",)
_SUPPLIER = ("supplier_name",)

# Three tables for each of the six themes, one per business question.
REPORTS = _index_by_name(
    Report("product_top10_best_selling", product.best_sellers, _PRODUCT),
    Report(
        "product_revenue_by_category",
        product.revenue_by_category,
        ("product_category",),
    ),
    Report("product_rating_reviews", product.reviewed_products, _PRODUCT),
    Report("customer_top10_by_spending", customer.top_spenders, _CUSTOMER),
    Report(
        "customer_distribution_by_country",
        customer.purchases_by_country,
        ("customer_country",),
    ),
    Report("customer_avg_check", customer.average_checks, _CUSTOMER),
    Report("time_monthly_yearly_trends", period.monthly_revenue, YEAR_MONTH_COLUMNS),
    Report(
        "time_revenue_period_comparison", period.month_over_month, YEAR_MONTH_COLUMNS
    ),
    Report("time_avg_order_by_month", period.average_order_by_month, ("sales_month",)),
    Report("store_top5_by_revenue", store.top_stores, _STORE),
    Report(
        "store_distribution_city_country",
        store.revenue_by_place,
        ("store_country", "store_city"),
    ),
    Report("store_avg_check", store.average_checks, _STORE),
    Report("supplier_top5_by_revenue", supplier.top_suppliers, _SUPPLIER),
    Report("supplier_avg_product_price", supplier.average_prices, _SUPPLIER),
    Report(
        "supplier_distribution_by_country",
        supplier.revenue_by_country,
        ("supplier_country",),
    ),
    Report("quality_products_high_low_rating", quality.rating_extremes, _PRODUCT),
    Report("quality_rating_sales_correlation", quality.rating_sales_correlation, ()),
    Report("quality_most_reviewed_products", quality.most_reviewed, _PRODUCT),
)

# One wide mart per theme, covering all three of its business questions.
THEMES = _index_by_name(
    Report("product_sales_mart", product.product_theme, ("sales_rank",), ranked=True),
    Report(
        "customer_sales_mart", customer.customer_theme, ("spending_rank",), ranked=True
    ),
    Report("time_sales_mart", period.time_theme, YEAR_MONTH_COLUMNS),
    Report("store_sales_mart", store.store_theme, ("revenue_rank",), ranked=True),
    Report(
        "supplier_sales_mart", supplier.supplier_theme, ("revenue_rank",), ranked=True
    ),
    Report(
        "product_quality_mart", quality.quality_theme, ("reviews_rank",), ranked=True
    ),
)
