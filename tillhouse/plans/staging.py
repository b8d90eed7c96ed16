"""Stage source records in Parquet once, for all downstream steps to read.

CSV parsing is the most expensive step of a load. With a columnar copy, each of the 17 tables
reads only the few columns it needs.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.parsing import with_parsed_columns
from tillhouse.model.records import NUMBER_TYPES, SALE_REQUIRED_COLUMNS
from tillhouse.operators.merging import anti_join
from tillhouse.settings import require_settings
from tillhouse.sources.csv_export import read_export
from tillhouse.sources.csv_files import WHOLE_FILE_BYTES, CsvFiles
from tillhouse.sources.csv_grammar import OK
from tillhouse.sources.inputs import read_flat_sales
from tillhouse.sources.scratch import new_scratch_path, temporary_steps
from tillhouse.sources.store import Snapshot, TableStore
from tillhouse.warehouse.members import get_rejected_records

STAGING = "staging"
TYPED_STAGING = "staging_typed"
FILE_AUDIT = "file_audit"
QUARANTINE = "quarantine"


class ImportResult(NamedTuple):
    """An import's staged records, and its rejected files with their rejection reasons."""

    records: DataFrame
    refused: DataFrame


def stage_export(
    spark: SparkSession, source: str, target: str, max_bytes: int = WHOLE_FILE_BYTES
) -> DataFrame:
    """Overwrite the staging table with a CSV export. A malformed record fails the job."""
    require_settings(source=source, target=target)
    with temporary_steps(spark):
        return TableStore(spark, target).replace(
            STAGING, read_export(spark, source, max_bytes)
        )


def stage_large_file(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Overwrite the staging table with one CSV file, split across all cores regardless of size."""
    return stage_export(spark, source, target, max_bytes=0)


def import_files(
    spark: SparkSession, source: str, target: str, max_bytes: int = WHOLE_FILE_BYTES
) -> ImportResult:
    """Overwrite the staging table with a directory's valid CSV files and list the rejected ones.

    Each file's validation result is published to the ``file_audit`` table in the same commit.
    """
    require_settings(source=source, target=target)
    files = CsvFiles(spark, source)
    draft = TableStore(spark, target).begin()
    with temporary_steps(spark):
        validation_df, records_df = files.read(max_bytes)
        run_concurrently(
            spark,
            lambda: draft.replace(STAGING, records_df),
            lambda: draft.replace(
                FILE_AUDIT, build_file_audit(files.listed(), validation_df)
            ),
        )
    snapshot = draft.commit()
    return ImportResult(snapshot.read(STAGING), get_rejected_files(snapshot))


def build_file_audit(listing_df: DataFrame, validation_df: DataFrame) -> DataFrame:
    """Combine per-file validation results with the status of files listed but not read."""
    unread_df = anti_join(listing_df, validation_df, ["file_name"])
    return validation_df.unionByName(unread_df, allowMissingColumns=True)


def get_rejected_files(snapshot: Snapshot) -> DataFrame:
    """Return the files rejected by the last import, with their rejection reasons."""
    return snapshot.read(FILE_AUDIT).filter(col("status") != OK)


def stage_typed(records_df: DataFrame, target: str) -> DataFrame:
    """Overwrite the typed staging table, parsing numeric columns and leaving dates as strings."""
    store = TableStore(records_df.sparkSession, target)
    return store.replace(TYPED_STAGING, with_parsed_columns(records_df, NUMBER_TYPES))


def quarantine(records_df: DataFrame, target: str) -> DataFrame:
    """Overwrite the quarantine table with the full records the fact load rejects, plus reasons."""
    return TableStore(records_df.sparkSession, target).replace(
        QUARANTINE, get_rejected_records(records_df)
    )


def staging_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw records in ``data_dir`` into typed staging. Unparseable numbers become null."""
    return stage_typed(
        read_flat_sales(spark, data_dir), new_scratch_path(spark, "staging")
    )


def rejected_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records the fact load rejects. Rejects plus facts reconcile to the source."""
    rejected_df = quarantine(
        read_flat_sales(spark, data_dir), new_scratch_path(spark, "quarantine")
    )
    return rejected_df.select("id", *SALE_REQUIRED_COLUMNS, "reasons")
