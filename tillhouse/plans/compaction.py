"""Compact the small data directories that incremental loads create in a warehouse."""

from pyspark.sql import SparkSession

from tillhouse.concurrency import map_concurrently
from tillhouse.model.tables import TABLES
from tillhouse.sources.filesystem import Folder
from tillhouse.sources.store import TableFiles, TableStore
from tillhouse.warehouse.loading import LOAD_LOG, LOADED_FILES

SMALL_FOLDER_BYTES = 2**30


def compact(
    spark: SparkSession, target: str, max_bytes: int = SMALL_FOLDER_BYTES
) -> list[str]:
    """Merge each table's directories under ``max_bytes`` and return the compacted table names.

    Every batch adds a directory to most tables, and each adds read overhead. Rows and ids are
    preserved, and large directories, such as most of the fact data, are not rewritten.
    """
    txn = TableStore(spark, target).begin()

    def compact_table(name: str) -> bool:
        files = txn.tables[name]
        small_paths = tuple(
            path for path in files.paths if Folder(spark, path).size() < max_bytes
        )
        if len(small_paths) < 2:
            return False
        small = TableFiles(files.schema, small_paths)
        txn.tables[name] = (
            files - small + txn.write(name, small.read(spark).hint("rebalance"))
        )
        return True

    table_names = [
        name for name in (*TABLES, LOAD_LOG, LOADED_FILES) if name in txn.tables
    ]
    compacted = map_concurrently(spark, compact_table, table_names)
    if any(compacted.values()):
        txn.commit()
    return [name for name in table_names if compacted[name]]
