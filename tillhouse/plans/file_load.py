"""Load a directory of CSV files into an existing warehouse as one batch.

The merged tables and the loaded file names are committed atomically, so the job is idempotent
and can be rerun whenever new files arrive.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.money import MONEY_TYPE
from tillhouse.functions.parsing import with_parsed_columns
from tillhouse.model.records import NUMBER_TYPES
from tillhouse.model.tables import FACT, TABLES
from tillhouse.operators.merging import anti_join
from tillhouse.plans.staging import FILE_AUDIT, TYPED_STAGING, build_file_audit
from tillhouse.settings import require_settings
from tillhouse.sources.csv_files import CsvFiles
from tillhouse.sources.csv_grammar import OK
from tillhouse.sources.frames import create_small_dataframe
from tillhouse.sources.scratch import temporary_steps
from tillhouse.sources.store import Draft, TableFiles, TableStore
from tillhouse.warehouse import loading
from tillhouse.warehouse.stored import Warehouse

_SUMMARY_SCHEMA = (
    "table_name string, loaded boolean, rows_added bigint, rows_updated bigint, "
    f"revenue_added {MONEY_TYPE}"
)


def load_files(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Merge valid, not yet loaded CSV files from ``source`` into the warehouse at ``target``.

    Files are tracked by name. Their records overwrite the typed staging table, and the validation
    results of all new files overwrite the ``file_audit`` table. If any product would have a null
    name, the whole batch is rejected. Its files, like invalid ones, are not marked as loaded and
    are picked up once corrected.

    Returns a per-table summary of the changes, including the revenue added to the fact table.
    """
    require_settings(source=source, target=target)
    txn = TableStore(spark, target).begin()
    with temporary_steps(spark):
        staged_df, counts_before = run_concurrently(
            spark,
            lambda: _stage_new_files(txn, source),
            lambda: loading.row_counts(txn),
        )
        changes = None if staged_df.isEmpty() else loading.stage_changes(txn, staged_df)
        loaded, change_counts, revenue = (
            changes is None or changes.findings.sound,
            {},
            0,
        )
        if changes and loaded:
            loading.apply_changes(txn, changes)
            change_counts = changes.findings.row_counts
            revenue = (
                changes.files[FACT.name]
                .read(spark)
                .agg(F.sum("total_price"))
                .first()[0]
                or 0
            )
    valid_files = (
        txn.snapshot().read(FILE_AUDIT).filter(col("status") == OK).select("file_name")
    )
    if loaded and not valid_files.isEmpty():
        txn.append(loading.LOADED_FILES, valid_files)

    counts_after = loading.row_counts(txn)
    summary_rows = []
    for name in TABLES:
        added = counts_after[name] - counts_before[name]
        updated = change_counts.get(name, 0) - added
        summary_rows.append(
            (name, loaded, added, updated, revenue if name == FACT.name else None)
        )
    return (
        create_small_dataframe(spark, summary_rows, _SUMMARY_SCHEMA)
        .join(Warehouse(txn.commit()).row_counts(), "table_name")
        .select(
            "table_name",
            "loaded",
            "rows_added",
            "rows_updated",
            "row_count",
            "revenue_added",
        )
    )


def _stage_new_files(txn: Draft, source: str) -> DataFrame:
    files = CsvFiles(txn.spark, source)
    loaded_df = txn.tables.get(
        loading.LOADED_FILES, TableFiles("file_name string")
    ).read(txn.spark)
    pending_df = anti_join(files.listed(), loaded_df, ["file_name"])
    file_statuses, records = files.read(skipped=loaded_df)
    run_concurrently(
        txn.spark,
        lambda: txn.replace(TYPED_STAGING, with_parsed_columns(records, NUMBER_TYPES)),
        lambda: txn.replace(FILE_AUDIT, build_file_audit(pending_df, file_statuses)),
    )
    return txn.snapshot().read(TYPED_STAGING)
