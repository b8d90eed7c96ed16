"""Test the physical plan properties that jobs need in order to scale."""

import re

import pytest

from tests.made_up import write_data_dir
from tillhouse.drilldowns import earnings, sales
from tillhouse.model.records import RECORD_COLUMNS
from tillhouse.model.tables import PRODUCT, TABLES
from tillhouse.reports import customer, period, product, quality, store, supplier, wide
from tillhouse.sources.inputs import read_flat_sales
from tillhouse.warehouse.changes import build_upsert_rows
from tillhouse.warehouse.matching import known_ids
from tillhouse.warehouse.members import extract_members
from tillhouse.warehouse.stored import open_warehouse

# These jobs end in a single partition by design. It holds only one row per period, or one partial
# aggregate per upstream task.
SINGLE_PARTITION_JOBS = {
    period.time_revenue_period_comparison.__name__,
    earnings.yearly_growth.__name__,
    quality.quality_products_high_low_rating.__name__,
    quality.quality_rating_sales_correlation.__name__,
    sales.price_quantity_correlation.__name__,
}


@pytest.fixture
def executed_plan(capsys):
    def get_executed_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_executed_plan


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (product.product_top10_best_selling, ["product_id", "quantity", "total_price"]),
        (product.product_rating_reviews, ["product_id"]),
        (customer.customer_avg_check, ["customer_id", "total_price"]),
        (period.time_yearly_trends, ["sale_date", "total_price"]),
        (store.store_distribution_city_country, ["store_id", "total_price"]),
        (supplier.supplier_avg_product_price, ["product_id", "unit_price"]),
    ],
)
def test_reports_prune_fact_columns_and_aggregate_before_join_or_shuffle(
    spark, sample_dir, executed_plan, job, columns
):
    plan_lines = executed_plan(job(spark, sample_dir)).splitlines()
    (scan_index,) = (i for i, line in enumerate(plan_lines) if "wh_fact" in line)
    assert (
        re.findall(r"(\w+):", plan_lines[scan_index].partition("ReadSchema: ")[2])
        == columns
    )
    downstream_ops = (
        line
        for line in reversed(plan_lines[:scan_index])
        if re.search("Aggregate|Join|Exchange", line)
    )
    assert "HashAggregate" in next(downstream_ops)


@pytest.mark.parametrize("table", TABLES.values(), ids=TABLES)
def test_full_load_never_joins_and_never_shuffles_facts(
    spark, sample_dir, executed_plan, table
):
    incoming_df = extract_members(table.name, read_flat_sales(spark, sample_dir))
    plan = executed_plan(build_upsert_rows(table, incoming_df, known={}))
    assert "Join" not in plan
    assert plan.count("Exchange") == (0 if table.name == "fact_sales" else 1)


def test_wide_view_broadcasts_small_dimensions_without_shuffling_facts(
    spark, sample_dir, executed_plan
):
    plan = executed_plan(wide.sales_base(spark, sample_dir))
    assert plan.count("BroadcastHashJoin") == 3
    assert "Exchange hashpartitioning" not in plan


@pytest.mark.usefixtures("as_if_large")
def test_wide_view_salts_joins_with_large_dimensions(spark, sample_dir, executed_plan):
    joins = re.findall(r"Join .*", executed_plan(wide.sales_base(spark, sample_dir)))
    assert len(joins) == 3
    assert all("salt" in join for join in joins)


@pytest.mark.usefixtures("as_if_large")
def test_aqe_splits_skewed_supplier_partition(
    spark, configure, tmp_path, executed_plan
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    column_exprs = dict.fromkeys(RECORD_COLUMNS, "string(NULL)") | {
        "sale_product_id": "id",
        "supplier_name": "if(id % 3 > 0, 'dominant', string(id))",
    }
    records_df = spark.range(30_000).selectExpr(
        *(f"{expr} AS {name}" for name, expr in column_exprs.items())
    )
    data_dir = write_data_dir(tmp_path, wh_supplier=[{"id": 1, "name": "dominant"}])
    existing_ids = known_ids(open_warehouse(spark, data_dir), ["supplier"])
    assert "skew=true" in executed_plan(
        build_upsert_rows(PRODUCT, extract_members("product", records_df), existing_ids)
    )
