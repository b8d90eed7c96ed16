"""Compare every job that has a SQL equivalent with DuckDB on sample, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import (
    run_duckdb_query,
    assert_matches_sql,
    assert_unique_ids,
    parametrize_sql_cases,
)
from tillhouse.audits import integrity, integrity_sql, source, source_sql
from tillhouse.drilldowns import (
    assortment,
    assortment_sql,
    directories,
    directories_sql,
    earnings,
    earnings_sql,
    intake,
    intake_sql,
    sales,
    sales_sql,
)
from tillhouse.plans import (
    dimensions,
    dimensions_sql,
)
from tillhouse.reports import (
    quality,
    quality_sql,
    store,
)
from tillhouse.streaming import customers

AUDITS = {
    source.source_column_profile: source_sql.COLUMN_PROFILE,
    source.source_attribute_conflicts: source_sql.ATTRIBUTE_CONFLICTS,
    source.check_not_null: source_sql.MISSING_VALUES,
    integrity.check_unique: integrity_sql.DUPLICATE_KEYS,
    integrity.check_foreign_keys: integrity_sql.ORPHANED_FOREIGN_KEYS,
    integrity.repeated_facts: integrity_sql.DUPLICATE_FACTS,
}

DRILLDOWNS = {
    assortment.brand_ratings: assortment_sql.BRAND_RATINGS,
    assortment.clearance_list: assortment_sql.CLEARANCE_LIST,
    assortment.current_stock: assortment_sql.CURRENT_STOCK,
    assortment.expiring_stock: assortment_sql.EXPIRING_STOCK,
    assortment.last_sales: assortment_sql.LAST_SALES,
    assortment.price_coverage: assortment_sql.PRICE_COVERAGE,
    assortment.product_catalog: assortment_sql.PRODUCT_CATALOG,
    assortment.realised_prices: assortment_sql.REALISED_PRICES,
    directories.people_on_file: directories_sql.PEOPLE_ON_FILE,
    directories.pet_owners: directories_sql.PET_OWNERS,
    directories.seller_directory: directories_sql.SELLER_DIRECTORY,
    directories.store_directory: directories_sql.STORE_DIRECTORY,
    directories.supplier_contacts: directories_sql.SUPPLIER_CONTACTS,
    earnings.best_and_worst_month: earnings_sql.BEST_AND_WORST_MONTH,
    earnings.cross_border_revenue: earnings_sql.CROSS_BORDER_REVENUE,
    earnings.revenue_by_brand: earnings_sql.REVENUE_BY_BRAND,
    earnings.seller_ranking: earnings_sql.SELLER_RANKING,
    earnings.store_assortments: earnings_sql.STORE_ASSORTMENTS,
    earnings.store_trends: earnings_sql.STORE_TRENDS,
    earnings.yearly_growth: earnings_sql.YEARLY_GROWTH,
    intake.delivered_sales: intake_sql.LOADABLE_SALES,
    intake.delivery_periods: intake_sql.DELIVERY_PERIODS,
    intake.email_addresses: intake_sql.EMAIL_ADDRESSES,
    intake.ignored_supplier_changes: intake_sql.IGNORED_SUPPLIER_CHANGES,
    intake.postal_code_coverage: intake_sql.POSTAL_CODE_COVERAGE,
    intake.resent_sales: intake_sql.RESENT_SALES,
    intake.store_matches: intake_sql.STORE_MATCHES,
    intake.supplier_city_matches: intake_sql.SUPPLIER_CITY_MATCHES,
    intake.unreadable_numbers: intake_sql.UNPARSEABLE_NUMBERS,
    sales.discounted_sales: sales_sql.DISCOUNTED_SALES,
    sales.first_purchases: sales_sql.FIRST_PURCHASES,
    sales.irregular_sales: sales_sql.IRREGULAR_SALES,
    sales.largest_sales: sales_sql.LARGEST_SALES,
    sales.price_quantity_correlation: sales_sql.PRICE_QUANTITY_CORRELATION,
    sales.sales_ledger: sales_sql.SALES_LEDGER,
    sales.sales_without_copies: sales_sql.DEDUPLICATED_SALES,
}


@pytest.fixture(scope="module")
def running_jobs(request, spark):
    """Run the selected tests' jobs in a thread pool, since planning a query uses only one core."""

    def run_job(job, input_dir):
        result_df = job(spark, input_dir)
        return result_df.dtypes, result_df.collect()

    pool, futures = ThreadPoolExecutor(4), {}
    for test in request.session.items:
        if "outcome" in test.fixturenames:
            job, dataset = (test.callspec.params[name] for name in ("job", "data_dir"))
            input_dir = request.getfixturevalue(f"{dataset}_dir")
            futures[job, input_dir] = pool.submit(run_job, job, input_dir)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def outcome(running_jobs, job, data_dir):
    """Wait for the job and return its dtypes and collected rows."""
    return running_jobs.pop((job, data_dir)).result()


def test_facts_reference_matching_store_dimension_rows(spark, data_dir):
    facts_df = dimensions.fact_sales(spark, data_dir)
    assert_matches_sql(facts_df.drop("id", "store_id"), data_dir, dimensions_sql.FACTS)
    assert_unique_ids(facts_df)
    key_columns = ["id", "name", "location", "city", "state", "country"]
    referenced_stores = facts_df.select(
        [f"store_{column}" for column in key_columns]
    ).collect()
    assert set(referenced_stores) <= set(
        dimensions.dim_store(spark, data_dir).select(key_columns).collect()
    )


@parametrize_sql_cases(
    {
        quality.quality_most_reviewed_products: quality_sql.MOST_REVIEWED,
        assortment.clearance_list: assortment_sql.CLEARANCE_LIST,
        sales.largest_sales: sales_sql.LARGEST_SALES,
    }
)
def test_row_order_matches_sql(spark, data_dir, job, statement):
    assert job(spark, data_dir).collect() == run_duckdb_query(data_dir, statement)[1]
