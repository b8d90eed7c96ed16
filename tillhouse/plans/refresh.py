"""Refresh reports incrementally, without rescanning historical facts for each batch."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, zeroifnull

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.money import to_cents, to_money
from tillhouse.functions.periods import YEAR_MONTH_COLUMNS, year_and_month
from tillhouse.plans.incremental_load import report_late_rows
from tillhouse.reports.period import monthly_revenue
from tillhouse.reports.totals import SalesTotals
from tillhouse.sources.inputs import read_staged_batches
from tillhouse.sources.scratch import materialize, new_scratch_path, temporary_steps
from tillhouse.sources.store import Draft, Snapshot, TableFiles, TableStore
from tillhouse.warehouse.members import get_latest_records, sales

MONTHLY_REVENUE = "monthly_revenue"
MONTHLY_CHANGES = "monthly_revenue_changes"

_CHANGES_SCHEMA = (
    "batch_no int, sales_year int, sales_month int, sales_added bigint, "
    "revenue_added decimal(18,2), revenue decimal(18,2)"
)

# Table store metadata keys for the applied batches and their source row counts when applied.
_APPLIED_BATCHES = "monthly_revenue_batches"
_SOURCE_ROWS = "monthly_revenue_source_rows"

# Month partitions are tiny but each needs its own file, so write them with parallel tasks.
_NUM_WRITERS = 8


def refresh_monthly_revenue(
    totals: SalesTotals, batches_df: DataFrame, store: TableStore
) -> Snapshot:
    """Apply pending batches to the monthly revenue report, with one commit per batch.

    The first run initializes the report from ``totals``, which must not include the batches. The
    report is partitioned by month, and a batch overwrites only the partitions it has sales in,
    regardless of age. Each change is also logged in ``monthly_revenue_changes``. Late-arriving
    rows for an already applied batch are skipped with a warning.
    """
    snapshot = store.current()
    pending_df = batches_df.filter(
        ~col("batch_no").isin(snapshot.notes.get(_APPLIED_BATCHES, []))
    )
    monthly_df = (
        sales(pending_df)
        .groupBy("batch_no", *year_and_month("sale_date"))
        .agg(
            count("*").alias("sales_added"),
            F.sum(to_cents("total_price")).alias("cents"),
        )
    )
    with temporary_steps(store.spark):
        snapshot, increments_df, batch_row_counts = run_concurrently(
            store.spark,
            partial(_initialize_report, store, snapshot, totals),
            partial(materialize, monthly_df),
            lambda: dict(batches_df.groupBy("batch_no").count().collect()),
        )
        report_late_rows(dict(snapshot.notes.get(_SOURCE_ROWS, [])), batch_row_counts)
        changes_df = materialize(
            _changes(snapshot.read(MONTHLY_REVENUE), increments_df)
        )
        return _publish_changes(store, snapshot, changes_df, batch_row_counts)


def _initialize_report(
    store: TableStore, current: Snapshot, totals: SalesTotals
) -> Snapshot:
    if MONTHLY_REVENUE in current:
        return current
    draft = store.begin(current)
    draft.tables[MONTHLY_REVENUE] = _write_months(draft, monthly_revenue(totals))
    draft.tables[MONTHLY_CHANGES] = TableFiles(_CHANGES_SCHEMA)
    draft.notes[_APPLIED_BATCHES] = []
    return draft.commit()


def _changes(existing_df: DataFrame, increments_df: DataFrame) -> DataFrame:
    """Return the increments per batch and month, with the month's running revenue total."""
    cumulative_cents = F.sum("cents").over(
        Window.partitionBy(*YEAR_MONTH_COLUMNS).orderBy("batch_no")
    )
    return increments_df.join(existing_df, list(YEAR_MONTH_COLUMNS), "left").select(
        "batch_no",
        *YEAR_MONTH_COLUMNS,
        "sales_added",
        to_money("cents").alias("revenue_added"),
        to_money(zeroifnull(to_cents("revenue")) + cumulative_cents).alias("revenue"),
    )


def _publish_changes(
    store: TableStore,
    snapshot: Snapshot,
    changes_df: DataFrame,
    batch_row_counts: dict[int, int],
) -> Snapshot:
    """Write the changes for all batches at once, then commit them one batch at a time."""
    staging_draft = store.begin(snapshot)
    labelled_df = changes_df.selectExpr("*", "batch_no AS delivery")
    log_files, month_files, batch_numbers = run_concurrently(
        store.spark,
        partial(staging_draft.write, MONTHLY_CHANGES, labelled_df, "delivery"),
        partial(_write_months, staging_draft, labelled_df, "delivery"),
        changes_df.select("batch_no").distinct().collect,
    )
    for (batch_no,) in sorted(batch_numbers):
        draft = store.begin(snapshot)
        draft.attach(MONTHLY_CHANGES, log_files.partitions("delivery", batch_no))
        updated_partitions = month_files.partitions("delivery", batch_no)
        draft.tables[MONTHLY_REVENUE] = draft.tables[MONTHLY_REVENUE].with_partitions(
            updated_partitions
        )
        draft.notes[_APPLIED_BATCHES] = [*draft.notes[_APPLIED_BATCHES], batch_no]
        applied_row_counts = draft.notes.get(_SOURCE_ROWS, [])
        draft.notes[_SOURCE_ROWS] = [
            *applied_row_counts,
            [batch_no, batch_row_counts[batch_no]],
        ]
        snapshot = draft.commit()
    return snapshot


def _write_months(draft: Draft, rows: DataFrame, *labels: str) -> TableFiles:
    monthly_df = rows.select(
        *YEAR_MONTH_COLUMNS,
        "revenue",
        *labels,
        concat_ws("-", *YEAR_MONTH_COLUMNS).alias("month"),
    )
    repartitioned_df = monthly_df.repartition(_NUM_WRITERS, "month")
    return draft.write(MONTHLY_REVENUE, repartitioned_df, *labels, "month")


def category_revenue_change(totals: SalesTotals, batches_df: DataFrame) -> DataFrame:
    """Return revenue per category before and after applying the batches.

    The product dimension keeps no history (SCD Type 1). When a batch changes a product's category,
    its historical sales move to the new category, so revenue is first aggregated per product.
    """
    existing_revenue_df = totals.by_product.selectExpr(
        "product_id", "cents AS stored_cents"
    )
    incoming_revenue_df = (
        sales(batches_df)
        .groupBy("product_id")
        .agg(F.sum(to_cents("total_price")).alias("delivered_cents"))
    )
    old_categories_df = totals.warehouse.view(
        "product", {"product_id": "id", "old_category": "category.name"}
    )
    latest_df = get_latest_records(
        batches_df, "sale_product_id", ["product_name", "product_category"]
    )
    new_categories_df = latest_df.selectExpr(
        "sale_product_id AS product_id", "batch_no", "product_category"
    )
    products_df = (
        existing_revenue_df.join(incoming_revenue_df, "product_id", "full")
        .join(old_categories_df, "product_id", "left")
        .join(new_categories_df, "product_id", "left")
    )
    unpivoted_df = products_df.selectExpr("""stack(2,
            old_category, stored_cents, NULL,
            if(batch_no IS NULL, old_category, product_category), NULL,
            coalesce(stored_cents, 0) + coalesce(delivered_cents, 0)
        ) AS (product_category, before, after)""")
    return (
        unpivoted_df.filter(
            "product_category IS NOT NULL AND coalesce(before, after) IS NOT NULL"
        )
        .fillna(0)
        .groupBy("product_category")
        .agg(
            to_money(F.sum("before")).alias("revenue_before"),
            to_money(F.sum("after")).alias("revenue_after"),
        )
    )


def monthly_revenue_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh monthly revenue with the batches in ``data_dir`` and return the change log."""
    store = TableStore(spark, new_scratch_path(spark, "monthly-revenue"))
    totals = SalesTotals.open(spark, data_dir)
    batches_df = read_staged_batches(spark, data_dir)
    return refresh_monthly_revenue(totals, batches_df, store).read(MONTHLY_CHANGES)


def category_revenue_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category revenue for the warehouse in ``data_dir``, before and after its batches."""
    totals = SalesTotals.open(spark, data_dir)
    return category_revenue_change(totals, read_staged_batches(spark, data_dir))
