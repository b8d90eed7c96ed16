"""Read deliveries as a stream and commit each micro-batch exactly once."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.model.records import DELIVERY_SCHEMA
from tillhouse.settings import require_settings
from tillhouse.sources.inputs import table_path
from tillhouse.sources.store import Draft, TableFiles, TableStore

# Limits how much data is reprocessed after a failure, even when catching up on a large backlog.
_BYTES_PER_MICRO_BATCH = 256 * 2**30


def read_sales_stream(spark: SparkSession, source: str) -> DataFrame:
    """Stream Parquet files from a directory or glob pattern using the delivery schema."""
    require_settings(source=source)
    reader = spark.readStream.option("maxBytesPerTrigger", _BYTES_PER_MICRO_BATCH)
    return reader.schema(DELIVERY_SCHEMA).parquet(source)


def read_staged_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged deliveries in ``data_dir`` as a stream."""
    # A file stream source needs a directory or glob. This glob matches only that file or directory.
    return read_sales_stream(spark, table_path(data_dir, "{staged_batches}"))


def create_stream_writer(
    stream_df: DataFrame, target: str, name: str, trigger_interval: str | None
) -> DataStreamWriter:
    """Create a checkpointed writer that runs at ``trigger_interval``, or until caught up if unset."""
    require_settings(target=target)
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    checkpoint = f"{target}/_checkpoints/{name}"
    return stream_df.writeStream.option("checkpointLocation", checkpoint).trigger(
        **trigger
    )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. On the first failure, stop the others and raise it."""
    running = list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in running:
            query.stop()


def start_merge_stream(
    stream_df: DataFrame,
    target: str,
    table: str,
    schema: str,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Overwrite an initially empty table with ``merge(existing_df, batch_df)`` per micro-batch."""

    def merge_batch(draft: Draft, batch_df: DataFrame) -> None:
        draft.replace(table, merge(draft.snapshot().read(table), batch_df))

    return start_update_stream(
        stream_df, target, table, schema, merge_batch, trigger_interval
    )


def start_update_stream(
    stream_df: DataFrame,
    target: str,
    table: str,
    schema: str,
    update: Callable[[Draft, DataFrame], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Apply ``update`` to an initially empty table for each micro-batch.

    The batch ID is committed with the table to make writes idempotent. Spark replays any
    micro-batch whose completion was not checkpointed; those already committed are skipped.
    """
    store, batch_id_key = (
        TableStore(stream_df.sparkSession, target),
        f"{table}_micro_batch",
    )
    snapshot = store.current()

    def commit_batch(draft: Draft, batch_id: int) -> None:
        nonlocal snapshot
        draft.notes[batch_id_key] = batch_id
        snapshot = draft.commit()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > snapshot.notes[batch_id_key]:
            draft = store.begin(snapshot)
            update(draft, batch_df)
            commit_batch(draft, batch_id)

    if table not in snapshot:
        initial_draft = store.begin(snapshot)
        initial_draft.tables[table] = TableFiles(schema)
        commit_batch(initial_draft, -1)
    return (
        create_stream_writer(stream_df, target, table, trigger_interval)
        .foreachBatch(process_batch)
        .start()
    )
