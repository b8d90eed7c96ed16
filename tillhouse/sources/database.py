"""Parallel JDBC reads and writes for relational database tables."""

import logging
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise
from math import ceil
from typing import NamedTuple
from urllib.parse import urlparse

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tillhouse.settings import MissingSetting, require_settings
from tillhouse.sources.frames import create_small_dataframe
from tillhouse.sources.scratch import new_scratch_path

# Spark config prefix for the database URL and any connection properties.
SETTINGS_PREFIX = "spark.tillhouse.database."

_WRITE_ATTEMPTS = 3
_HISTOGRAM_BUCKETS = 1024
_TRANSFER_OPTIONS = {"batchsize": "10000", "fetchsize": "10000"}

_log = logging.getLogger(__name__)


class RowCountMismatchError(RuntimeError):
    """Raised when a table's row count differs from the number of rows written to it."""


def staging_table_name(table: str) -> str:
    """Return the name of the staging table used to load ``table``."""
    return f"incoming_{table}"


def quote_columns(columns: Iterable[str]) -> str:
    """Quote and comma-separate column names, preserving the case Spark creates them with."""
    return ", ".join(f'"{name}"' for name in columns)


class _IdRange(NamedTuple):
    low: int
    high: int
    rows: int


@dataclass(frozen=True)
class Database:
    """JDBC database client. ``connections`` limits the connections a job opens per table."""

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def __post_init__(self) -> None:
        require_settings(url=self.url)

    def create(self, table: str, schema: str, options: str = "") -> None:
        """Create an empty table, replacing any existing one. Append ``options`` to CREATE TABLE."""
        writer = self._writer(create_small_dataframe(self.spark, [], schema), table)
        writer.option("createTableOptions", options).mode("overwrite").save()

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to an existing table, in one transaction per connection."""
        self._writer(df, table).mode("append").save()

    def append_whole(self, table: str, df: DataFrame) -> None:
        """Append rows to a populated table atomically and exactly once, via a staging table."""
        self.replace(staging_table_name(table), df)
        columns = quote_columns(df.columns)
        insert_sql = f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging_table_name(table)}"
        self.execute([insert_sql, f"DROP TABLE {staging_table_name(table)}"])

    def replace(
        self,
        table: str,
        df: DataFrame,
        schema: str = "",
        options: str = "",
        created_by: Sequence[str] = (),
    ) -> None:
        """Overwrite a table with ``df``, recreating it from a schema or the ``created_by`` DDL.

        A task lost just after committing is retried and writes duplicate rows. The row count is
        therefore verified after each write, and the table is rewritten on a mismatch.
        """
        expected_count = df.count()
        for _ in range(_WRITE_ATTEMPTS):
            if created_by:
                self.execute(created_by, together=False)
            else:
                self.create(table, schema or df.schema.toDDL(), options)
            self.append(table, df)
            actual_count = self.count(table)
            if actual_count == expected_count:
                return
            _log.warning(
                "%s holds %d rows instead of %d", table, actual_count, expected_count
            )
        raise RowCountMismatchError(
            f"{table} holds {actual_count} rows instead of {expected_count}"
        )

    def execute(self, statements: Iterable[str], together: bool = True) -> None:
        """Execute statements without fetching rows, in a single transaction if ``together``."""
        jvm = self.spark._jvm
        properties = getattr(jvm, "java.util.Properties")()
        properties.putAll(dict(self.properties))
        connection = getattr(jvm, "java.sql.DriverManager").getConnection(
            self.url, properties
        )
        try:
            connection.setAutoCommit(not together)
            for statement in statements:
                connection.createStatement().execute(statement)
            if together:
                connection.commit()
        finally:
            if together:
                connection.rollback()
            connection.close()

    def count(self, table: str) -> int:
        """Return a table's row count, computed in the database."""
        return int(self._ask(f"SELECT COUNT(*) AS n FROM {table}")[0][0])

    def outer_ids(self, table: str, block_size: int) -> DataFrame:
        """Fetch only the minimum and maximum positive ``id`` per block of ``block_size`` IDs."""
        bucket_query = f'SELECT "id" AS k, "id" - MOD("id", {block_size}) AS bucket FROM {table} WHERE "id" > 0'
        aggregates = "MIN(k) AS low_id, MAX(k) AS high_id"
        bounds = self._ask(
            f"SELECT {aggregates} FROM ({bucket_query}) ids GROUP BY bucket"
        )
        return create_small_dataframe(
            self.spark, ((bound,) for pair in bounds for bound in pair), "id bigint"
        )

    def read(self, table: str, split_on: str | None = None) -> DataFrame:
        """Read a table, optionally in balanced range partitions of integer column ``split_on``."""
        return self.spark.read.jdbc(
            self.url,
            table,
            predicates=(
                self._balanced_ranges(table, f'"{split_on}"') if split_on else None
            ),
            properties={**_TRANSFER_OPTIONS, **self.properties},
        )

    def _writer(self, df: DataFrame, table: str) -> DataFrameWriter:
        options = {
            **_TRANSFER_OPTIONS,
            **self.properties,
            "numPartitions": self.connections,
        }
        return df.write.format("jdbc").options(url=self.url, dbtable=table, **options)

    def _ask(self, query: str) -> list:
        return self.read(f"({query}) answer").collect()

    def _balanced_ranges(self, table: str, column: str) -> list[str] | None:
        """Build partition predicates by row count, as one outlier ID skews equal-width ranges."""
        aggregates = (
            f"MIN({column}) AS low_id, MAX({column}) AS high_id, COUNT({column}) AS n"
        )
        full_range = _IdRange(*self._ask(f"SELECT {aggregates} FROM {table}")[0])
        rows_per_partition = ceil(full_range.rows / self.connections)
        boundaries, cumulative_rows = [], 0
        for bucket in self._histogram(table, column, full_range, rows_per_partition):
            if cumulative_rows and cumulative_rows >= rows_per_partition * (
                len(boundaries) + 1
            ):
                boundaries.append(bucket.low)
            cumulative_rows += bucket.rows
        if not boundaries:
            return None
        inner_predicates = [
            f"{column} >= {low} AND {column} < {high}"
            for low, high in pairwise(boundaries)
        ]
        return [
            f"{column} < {boundaries[0]} OR {column} IS NULL",
            *inner_predicates,
            f"{column} >= {boundaries[-1]}",
        ]

    def _histogram(
        self, table: str, column: str, id_range: _IdRange, max_rows: int
    ) -> list[_IdRange]:
        """Split a range into sorted buckets of one ID or at most ``max_rows``, counted in the database."""
        if id_range.rows <= max_rows or id_range.low == id_range.high:
            return [id_range]
        bucket_width = (id_range.high - id_range.low) // _HISTOGRAM_BUCKETS + 1
        bucket_query = (
            f"SELECT {column} AS k, {column} - MOD({column}, {bucket_width}) AS bucket FROM {table} "
            f"WHERE {column} BETWEEN {id_range.low} AND {id_range.high}"
        )
        aggregates = "MIN(k) AS low_id, MAX(k) AS high_id, COUNT(*) AS n"
        buckets = sorted(
            self._ask(f"SELECT {aggregates} FROM ({bucket_query}) ids GROUP BY bucket")
        )
        return [
            subrange
            for bucket in buckets
            for subrange in self._histogram(table, column, _IdRange(*bucket), max_rows)
        ]


def get_configured_database(spark: SparkSession) -> Database:
    """Return the database specified in the Spark session config."""
    settings = {
        name.removeprefix(SETTINGS_PREFIX): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(SETTINGS_PREFIX)
    }
    require_settings(**{f"{SETTINGS_PREFIX}url": settings.get("url")})
    url = settings.pop("url")
    connections = int(settings.pop("connections", Database.connections))
    return Database(spark, url, settings, connections)


def get_or_create_database(spark: SparkSession) -> Database:
    """Return the configured database, or create an embedded one if no database settings exist."""
    is_configured = any(name.startswith(SETTINGS_PREFIX) for name in spark.conf.getAll)
    return (
        get_configured_database(spark)
        if is_configured
        else create_embedded_database(spark)
    )


def create_embedded_database(spark: SparkSession) -> Database:
    """Create a temporary Apache Derby database in the driver JVM, for experiments and tests.

    Other processes cannot connect to it, so it works only in local mode.
    """
    if not re.fullmatch(r"local(\[.*])?", spark.sparkContext.master):
        raise MissingSetting(f"missing setting: {SETTINGS_PREFIX}url")
    folder = urlparse(new_scratch_path(spark, "database")).path
    system = getattr(spark._jvm, "java.lang.System")
    system.setProperty("derby.stream.error.method", "java.io.Writer.nullWriter")
    system.setProperty("derby.system.durability", "test")
    # Disable predicate pushdown: Derby stores strings as CLOBs, which it cannot compare.
    return Database(
        spark, f"jdbc:derby:{folder};create=true", {"pushDownPredicate": "false"}
    )
