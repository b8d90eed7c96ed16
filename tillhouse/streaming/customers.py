"""Streaming upserts into a merge-on-read customer table, keeping each customer's latest record.

Each micro-batch is deduplicated and appended, so its cost scales with the batch size. Readers
deduplicate appended rows against older ones, and occasional compaction persists the result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.model.records import CUSTOMER_COLUMNS
from tillhouse.operators.merging import anti_join
from tillhouse.sources.filesystem import Folder
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.sources.store import Draft, Snapshot, TableFiles, TableStore
from tillhouse.streaming.arrivals import start_update_stream, read_staged_stream
from tillhouse.warehouse.members import as_customers, get_latest_records
from tillhouse.warehouse.stored import get_denormalized_columns

# Latest customer records, deduplicated within each directory. Older directories are larger.
CUSTOMER_RECORDS = "customer_records"

_CUSTOMER_ID_COLUMN = "sale_customer_id"
_MAX_FOLDERS = 16


def start_customer_upsert(
    stream_df: DataFrame, target: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert one row per customer, taking the first record of their highest ``batch_no``.

    The result is independent of arrival order, even if a delivery arrives in parts or out of
    order. The table is the only state; read it with :func:`get_current_customers`.
    """
    records_df = stream_df.select(
        _CUSTOMER_ID_COLUMN, "batch_no", "id", *CUSTOMER_COLUMNS
    )
    return start_update_stream(
        records_df,
        target,
        CUSTOMER_RECORDS,
        records_df.schema.toDDL(),
        _upsert_batch,
        trigger_interval,
    )


def get_current_customers(snapshot: Snapshot) -> DataFrame:
    """Return the latest row for each customer.

    Rows in the base (oldest and largest) directory are only deduplicated if the customer also
    appears in a newer directory.
    """
    records_df = snapshot.read(CUSTOMER_RECORDS)
    files = snapshot.tables[CUSTOMER_RECORDS]
    if len(files.paths) > 1:
        base_files = TableFiles(files.schema, files.paths[:1])
        base_df = base_files.read(snapshot.spark)
        updates_df = (files - base_files).read(snapshot.spark)
        candidates_df = base_df.join(
            updates_df, _CUSTOMER_ID_COLUMN, "left_semi"
        ).unionByName(updates_df)
        records_df = anti_join(base_df, updates_df, [_CUSTOMER_ID_COLUMN]).unionByName(
            _deduplicate_customers(candidates_df)
        )
    return as_customers(records_df).select(
        *get_denormalized_columns("customer"), "batch_no"
    )


def _deduplicate_customers(records_df: DataFrame) -> DataFrame:
    return get_latest_records(records_df, _CUSTOMER_ID_COLUMN, CUSTOMER_COLUMNS)


def _upsert_batch(draft: Draft, batch: DataFrame) -> None:
    draft.append(CUSTOMER_RECORDS, _deduplicate_customers(batch))
    files = draft.tables[CUSTOMER_RECORDS]
    if len(files.paths) <= _MAX_FOLDERS:
        return
    # To limit write amplification, compact from the first directory that is no larger than all
    # newer ones combined. If there is none, compact the last two.
    sizes = [Folder(draft.spark, path).size() for path in files.paths]
    start_index = next(
        (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])), -2
    )
    files_to_compact = TableFiles(files.schema, files.paths[start_index:])
    compacted_files = draft.write(
        CUSTOMER_RECORDS, _deduplicate_customers(files_to_compact.read(draft.spark))
    )
    draft.tables[CUSTOMER_RECORDS] = files - files_to_compact + compacted_files


def stream_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the deliveries in ``data_dir`` into a new customer table and return it."""
    target = new_scratch_path(spark, "customer-stream")
    start_customer_upsert(
        read_staged_stream(spark, data_dir), target
    ).awaitTermination()
    return get_current_customers(TableStore(spark, target).current())
