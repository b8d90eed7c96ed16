"""Fact table aggregates by product, customer, store, supplier and month.

Reports aggregate before joining dimensions, so individual fact rows are never joined or shuffled.
Each task emits one partial aggregate per key, even for skewed keys such as best sellers.
"""

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, isnotnull, lit

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.money import sale_amount_to_cents
from tillhouse.functions.periods import year_and_month
from tillhouse.model.tables import FACT
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse.stored import Warehouse, open_warehouse

# Report attributes of each dimension, mapped to their lookup paths from the dimension table.
ATTRIBUTES = {
    "product": {
        "product_name": "name",
        "product_category": "category.name",
        "product_brand": "brand.name",
        "product_color": "color.name",
        "product_size": "size.name",
        "product_material": "material.name",
        "rating": "rating",
        "reviews": "reviews",
        "supplier_id": "supplier_id",
    },
    "customer": {
        "first_name": "first_name",
        "last_name": "last_name",
        "customer_country": "country.name",
    },
    "store": {
        "store_name": "name",
        "store_city": "city.name",
        "store_country": "country.name",
    },
    "supplier": {"supplier_name": "name", "supplier_country": "city.country.name"},
}


def sum_measures(*measures: str) -> list[Column]:
    """Return a sum expression per measure, aliased to the same name for further rollups."""
    return [expr(f"sum({measure}) AS {measure}") for measure in measures]


class SalesTotals:
    """Additive measures of a warehouse's sales. Each fact row is one order (or "check").

    ``orders_count`` counts fact rows, ``units`` sums quantity and ``cents`` sums revenue.
    ``price_cents`` sums the non-null unit prices and ``priced_orders`` counts them.

    Aggregates are evaluated lazily, so a single report reads only the columns and tables it needs.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    @classmethod
    def open(cls, spark: SparkSession, warehouse_dir: str) -> "SalesTotals":
        """Open the warehouse in the given directory and return its totals."""
        return cls(open_warehouse(spark, warehouse_dir))

    @cached_property
    def facts(self) -> DataFrame:
        """The fact table with a row-level column for each measure."""
        return self.warehouse.table(FACT.name).withColumns(
            {
                "orders_count": lit(1),
                "units": col("quantity"),
                "cents": sale_amount_to_cents("total_price"),
                "price_cents": sale_amount_to_cents("unit_price"),
                "priced_orders": isnotnull("unit_price").cast("int"),
            }
        )

    @cached_property
    def by_product(self) -> DataFrame:
        """Totals per ``product_id``, including IDs missing from the product dimension."""
        measures = sum_measures(
            "orders_count", "units", "cents", "price_cents", "priced_orders"
        )
        return self.facts.groupBy("product_id").agg(*measures)

    @cached_property
    def by_month(self) -> DataFrame:
        """Totals per month with sales, pre-aggregated by day to extract date parts once per day."""
        measures = sum_measures("orders_count", "units", "cents")
        daily_df = self.facts.groupBy("sale_date").agg(*measures)
        return daily_df.groupBy(*year_and_month("sale_date")).agg(*measures)

    def products(self, *attributes: str) -> DataFrame:
        """Return totals per sold product in the dimension, with at least the given attributes."""
        return self._described("product", self.by_product, attributes, "inner")

    def customers(self, *attributes: str) -> DataFrame:
        """Return totals per ``customer_id``. IDs not in the dimension have null attributes."""
        totals_df = self.facts.groupBy("customer_id").agg(
            *sum_measures("orders_count", "cents")
        )
        return self._described("customer", totals_df, attributes, "left")

    def stores(self, *attributes: str) -> DataFrame:
        """Return totals per ``store_id``. IDs not in the dimension have null attributes."""
        totals_df = self.facts.groupBy("store_id").agg(
            *sum_measures("orders_count", "cents")
        )
        return self._described("store", totals_df, attributes, "left")

    def suppliers(self, *attributes: str) -> DataFrame:
        """Sum product totals per supplier in the dimension, with at least the given attributes."""
        measures = sum_measures("cents", "price_cents", "priced_orders")
        by_supplier = self.products("supplier_id").groupBy("supplier_id")
        totals_df = by_supplier.agg(count("*").alias("products_sold"), *measures)
        return self._described("supplier", totals_df, attributes, "inner")

    def _described(
        self, dimension: str, totals_df: DataFrame, attributes: Iterable[str], how: str
    ) -> DataFrame:
        join_key = f"{dimension}_id"
        paths = {name: ATTRIBUTES[dimension][name] for name in attributes}
        return totals_df.join(
            self.warehouse.view(dimension, {join_key: "id", **paths}), join_key, how
        )


class MaterializedTotals(SalesTotals):
    """Totals computed once, with all attributes, for reuse across reports.

    They are materialized as tables in the shared scratch directory, so executor loss never
    triggers a rescan of the fact table, and each report queries one small table.
    """

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._kept: dict[str, DataFrame] = {}
        # Supplier totals are rolled up from product totals, which materializes those as well.
        monthly_df, *_ = run_concurrently(
            warehouse.spark,
            lambda: materialize(self.by_month),
            self.suppliers,
            self.customers,
            self.stores,
        )
        # One row per month fits in a single partition, which avoids shuffles in the time reports.
        self.by_month = monthly_df.coalesce(1)

    def _described(
        self, dimension: str, totals_df: DataFrame, attributes: Iterable[str], how: str
    ) -> DataFrame:
        if dimension not in self._kept:
            enriched_df = super()._described(
                dimension, totals_df, ATTRIBUTES[dimension], how
            )
            self._kept[dimension] = materialize(enriched_df)
        return self._kept[dimension]
