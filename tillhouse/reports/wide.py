"""The snowflake schema denormalized to one row per sale, for ad hoc analysis."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.text import UNKNOWN
from tillhouse.model.tables import FACT
from tillhouse.operators.lookups import join_dimensions
from tillhouse.reports.product import DESCRIPTION_COLUMNS
from tillhouse.reports.totals import ATTRIBUTES
from tillhouse.warehouse.stored import Warehouse, open_warehouse

_SALE_COLUMNS = (
    "sale_date",
    "customer_id",
    "store_id",
    "quantity",
    "total_price",
    "unit_price",
)
_PRODUCT_ATTRIBUTES = {
    **{name: ATTRIBUTES["product"][name] for name in DESCRIPTION_COLUMNS},
    "product_rating": "rating",
    "product_reviews": "reviews",
}
_CUSTOMER_ATTRIBUTES = {
    "customer_first_name": "first_name",
    "customer_last_name": "last_name",
    "customer_country": "country.name",
}
_STORE_ATTRIBUTES = ATTRIBUTES["store"]
_SUPPLIER_ATTRIBUTES = {
    "supplier_id": "supplier.id",
    "supplier_name": "supplier.name",
    "supplier_country": "supplier.city.country.name",
}
_LOCATION_COLUMNS = [
    "customer_country",
    "store_city",
    "store_country",
    "supplier_country",
]


def denormalize_sales(warehouse: Warehouse) -> DataFrame:
    """Join each fact row to its product, customer, store and supplier attributes.

    Each dimension is flattened first, so the fact table needs only three joins, with the widest
    dimension joined last. ``product_id`` and ``supplier_id`` are null when unmatched.
    """
    product_columns = {
        "product_id": "id",
        "found_product_id": "id",
        **_PRODUCT_ATTRIBUTES,
        **_SUPPLIER_ATTRIBUTES,
    }
    dimensions = {
        "customer_id": warehouse.view(
            "customer", {"customer_id": "id", **_CUSTOMER_ATTRIBUTES}
        ),
        "store_id": warehouse.view("store", {"store_id": "id", **_STORE_ATTRIBUTES}),
        "product_id": warehouse.view("product", product_columns),
    }
    return (
        join_dimensions(warehouse.table(FACT.name), dimensions, spread_by=["id"])
        .fillna(UNKNOWN, _LOCATION_COLUMNS)
        .selectExpr(
            *_SALE_COLUMNS,
            "found_product_id AS product_id",
            *_PRODUCT_ATTRIBUTES,
            *_CUSTOMER_ATTRIBUTES,
            *_STORE_ATTRIBUTES,
            *_SUPPLIER_ATTRIBUTES
        )
    )


def sales_base(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return the denormalized 24-column view of all sales."""
    return denormalize_sales(open_warehouse(spark, warehouse_dir))
