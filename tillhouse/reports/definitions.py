"""Table schemas and DDL for the 18 reports in a column store such as ClickHouse.

These stores reject nulls unless a column is declared nullable, and order each table by a sort key.
"""

from typing import NamedTuple

from tillhouse.functions.money import MONEY_TYPE
from tillhouse.functions.periods import YEAR_MONTH_COLUMNS
from tillhouse.reports.catalog import REPORTS
from tillhouse.reports.product import DESCRIPTION_COLUMNS

# Mapping from Spark SQL types to column store types.
_COLUMN_STORE_TYPES = {
    "string": "String",
    "int": "Int32",
    "bigint": "Int64",
    "double": "Float64",
    MONEY_TYPE: "Decimal(18,2)",
}


class ReportColumn(NamedTuple):
    """The name, Spark SQL type and nullability of a report column."""

    name: str
    kind: str
    nullable: bool = False

    @property
    def store_type(self) -> str:
        """The equivalent column store type."""
        return _COLUMN_STORE_TYPES[self.kind]


def _string_column(name: str) -> ReportColumn:
    return ReportColumn(name, "string")


def _money_column(name: str) -> ReportColumn:
    return ReportColumn(name, MONEY_TYPE)


_PRODUCT = [
    ReportColumn(name, "string", nullable=name != "product_name")
    for name in DESCRIPTION_COLUMNS
]
_YEAR, _MONTH = (ReportColumn(name, "int") for name in YEAR_MONTH_COLUMNS)
_CUSTOMER = _string_column("customer_full_name")
_SUPPLIER = _string_column("supplier_name")
_STORE = ReportColumn("store_name", "string", nullable=True)
_RATING = ReportColumn("avg_rating", "double", nullable=True)
_REVIEWS = ReportColumn("reviews_count", "bigint", nullable=True)

COLUMNS = {
    "product_top10_best_selling": [
        *_PRODUCT,
        ReportColumn("total_quantity_sold", "bigint"),
    ],
    "product_revenue_by_category": [
        _string_column("product_category"),
        _money_column("category_revenue"),
    ],
    "product_rating_reviews": [*_PRODUCT, _RATING, _REVIEWS],
    "customer_top10_by_spending": [_CUSTOMER, _money_column("total_revenue")],
    "customer_distribution_by_country": [
        _string_column("customer_country"),
        ReportColumn("customers_count", "bigint"),
    ],
    "customer_avg_check": [_CUSTOMER, _money_column("avg_check")],
    "time_monthly_yearly_trends": [_YEAR, _MONTH, _money_column("revenue")],
    "time_revenue_period_comparison": [
        _YEAR,
        _MONTH,
        _money_column("period_revenue"),
        ReportColumn("prev_period_revenue", MONEY_TYPE, nullable=True),
        _money_column("revenue_diff"),
        ReportColumn("revenue_growth_pct", "double", nullable=True),
    ],
    "time_avg_order_by_month": [_MONTH, _money_column("avg_order_amount")],
    "store_top5_by_revenue": [_STORE, _money_column("total_revenue")],
    "store_distribution_city_country": [
        _string_column("store_country"),
        _string_column("store_city"),
        _money_column("revenue"),
    ],
    "store_avg_check": [_STORE, _money_column("avg_check")],
    "supplier_top5_by_revenue": [_SUPPLIER, _money_column("total_revenue")],
    "supplier_avg_product_price": [
        _SUPPLIER,
        ReportColumn("avg_product_price", MONEY_TYPE, nullable=True),
    ],
    "supplier_distribution_by_country": [
        _string_column("supplier_country"),
        _money_column("revenue"),
    ],
    "quality_products_high_low_rating": [*_PRODUCT, _RATING],
    "quality_rating_sales_correlation": [
        ReportColumn("rating_sales_correlation", "double", nullable=True)
    ],
    "quality_most_reviewed_products": [*_PRODUCT, _REVIEWS],
}


def create_statement(name: str) -> str:
    """Build the ``CREATE TABLE`` statement for a report."""
    report, column_defs = REPORTS[name], []
    for column in COLUMNS[name]:
        column_type = (
            f"Nullable({column.store_type})" if column.nullable else column.store_type
        )
        column_defs.append(f"{column.name} {column_type}")
    statement = (
        f"CREATE TABLE {name} ({', '.join(column_defs)}) "
        f"ENGINE = MergeTree ORDER BY ({report.sort_expression})"
    )
    has_nullable_key = any(
        c.nullable and c.name in report.sort_key for c in COLUMNS[name]
    )
    return (
        f"{statement} SETTINGS allow_nullable_key = 1"
        if has_nullable_key
        else statement
    )
