"""Command-line interface, run with ``python -m tillhouse <job> ...`` or ``spark-submit``.

Each job is a function below. Its parameters other than ``spark`` become command-line options, and
those without a default are required. The master, shared directory and database are read from the
Spark configuration.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import Literal, get_args

from pyspark.sql import SparkSession

from tillhouse import queries
from tillhouse.plans import (
    column_store,
    compaction,
    database_load,
    end_to_end,
    file_load,
    full_load,
    incremental_load,
    key_repair,
    nosql,
    publishing,
    relational,
    staging,
)
from tillhouse.reports.catalog import THEMES
from tillhouse.settings import MissingSetting
from tillhouse.sources.csv_export import BadExport
from tillhouse.sources.database import get_configured_database
from tillhouse.sources.store import ConcurrentChange, MissingTable, TableStore
from tillhouse.streaming import arrivals, customers, facts, revenue
from tillhouse.warehouse.loading import ID_SEEDS, shallow_clone_warehouse
from tillhouse.warehouse.stored import resolve_snapshot, open_warehouse
from tillhouse.warehouse.validation import ConstraintViolation

_MAX_DISPLAY_ROWS = 100
_MAX_COLUMN_WIDTH = 40

# Input and configuration errors. These are logged as a single line, without a stack trace.
_EXPECTED_ERRORS = (
    BadExport,
    ConcurrentChange,
    ConstraintViolation,
    MissingSetting,
    MissingTable,
)

_log = logging.getLogger("tillhouse")


def run_all(spark: SparkSession, source: str, warehouse: str, reports: str) -> None:
    """Load a CSV export into the warehouse and publish the 18 reports from it."""
    end_to_end.run_pipeline(spark, source, warehouse, reports).require_sound()
    publishing.control_totals(TableStore(spark, reports).current()).show(truncate=False)


def load(spark: SparkSession, source: str, target: str) -> None:
    """Overwrite the staging table and the entire warehouse with a CSV export."""
    validation_result = full_load.load_export(spark, source, target)
    full_load.build_load_summary(TableStore(spark, target), validation_result).show()
    validation_result.require_sound()


def import_files(spark: SparkSession, source: str, target: str) -> None:
    """Overwrite the staging table with a directory's valid CSV files and show the rejected ones."""
    staging.import_files(spark, source, target).refused.show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


def load_staged(spark: SparkSession, target: str) -> None:
    """Rebuild the entire warehouse from the staging table and quarantine invalid sale records."""
    store = TableStore(spark, target)
    records = store.current().read(staging.STAGING)
    staging.quarantine(records, target)
    full_load.rebuild(store, records).require_sound()


def adopt(spark: SparkSession, source: str, target: str) -> None:
    """Create a warehouse as a shallow clone of an extract or another warehouse."""
    shallow_clone_warehouse(spark, source, target)


def load_deliveries(spark: SparkSession, source: str, target: str) -> None:
    """Merge each new typed batch into the warehouse atomically."""
    log = incremental_load.load_deliveries(spark, source, target)
    log.filter("table_name = 'fact_sales'").orderBy("batch_no", ascending=False).show(
        _MAX_DISPLAY_ROWS
    )


def load_files(spark: SparkSession, source: str, target: str) -> None:
    """Merge a directory's new CSV files into the warehouse as a single batch."""
    summary = file_load.load_files(spark, source, target)
    staging.get_rejected_files(TableStore(spark, target).current()).show(
        _MAX_DISPLAY_ROWS, truncate=False
    )
    summary.show()
    if not summary.first().loaded:
        raise ConstraintViolation("the files would leave a product without a name")


def repair_keys(spark: SparkSession, target: str) -> None:
    """Deduplicate cities, stores and suppliers, and remap the foreign keys that reference them."""
    key_repair.repair_keys(spark, target).show(_MAX_DISPLAY_ROWS)


def compact(spark: SparkSession, target: str) -> None:
    """Compact the small data directories that incremental loads leave in a warehouse."""
    _log.info(
        "compacted: %s", ", ".join(compaction.compact(spark, target)) or "nothing"
    )


def publish_reports(spark: SparkSession, source: str, target: str) -> None:
    """Rebuild the 18 reports from a warehouse."""
    published = publishing.publish_reports(spark, source, target)
    publishing.control_totals(published).show(truncate=False)


def publish_themes(spark: SparkSession, source: str, target: str) -> None:
    """Rebuild the six theme tables from a warehouse."""
    publishing.publish_reports(spark, source, target, THEMES.values())


def send_staging(
    spark: SparkSession, source: str, table: str = staging.STAGING
) -> None:
    """Overwrite a table in the configured database with the staged source records."""
    relational.send_staging(
        TableStore(spark, source).current(), get_configured_database(spark), table
    )


def fetch_staging(
    spark: SparkSession, target: str, table: str = staging.STAGING
) -> None:
    """Overwrite the staging table with the sale records from a table in the configured database."""
    relational.fetch_staging(get_configured_database(spark), table, target)


def send_warehouse(
    spark: SparkSession, source: str, keys: Literal["all", "ids", "none"] = "all"
) -> None:
    """Overwrite the 17 warehouse tables in the configured database and add key constraints."""
    database = get_configured_database(spark)
    database_load.fill_database(
        open_warehouse(spark, source), database, keep_faults=keys == "none"
    )
    if keys != "none":
        relational.declare_keys(database, natural_keys=keys == "all")


def send_deliveries(spark: SparkSession, source: str) -> None:
    """Merge new typed batches into the tables of the configured database."""
    log = database_load.load_into_database(get_configured_database(spark), source)
    log.orderBy("batch_no", ascending=False).show(_MAX_DISPLAY_ROWS)


def fetch_warehouse(spark: SparkSession, target: str) -> None:
    """Overwrite a warehouse with the 17 tables from the configured database."""
    relational.fetch_warehouse(get_configured_database(spark), target)


def send_reports(spark: SparkSession, source: str, table_options: str = "") -> None:
    """Write all published reports to the configured database, overwriting their tables."""
    published = TableStore(spark, source).current()
    relational.send_reports(published, get_configured_database(spark), table_options)


def send_column_store(spark: SparkSession, source: str) -> None:
    """Validate the 18 published reports and overwrite them in the configured column store."""
    published = TableStore(spark, source).current()
    column_store.export_to_column_store(published, get_configured_database(spark))


def report_tables() -> None:
    """Print the column store DDL for the 18 report tables."""
    print(column_store.build_ddl_script(), end="")


def export_nosql(spark: SparkSession, source: str, target: str) -> None:
    """Export the published theme tables as bulk-load files for four types of NoSQL store."""
    nosql.export_themes(TableStore(spark, source).current(), target).show(
        _MAX_DISPLAY_ROWS
    )
    print(nosql.get_latest_export_path(spark, target))


def stream(
    spark: SparkSession, source: str, warehouse: str, target: str, every: str = ""
) -> None:
    """Stream incoming files into facts, revenue and customers, once or on a trigger interval."""
    sales_stream = arrivals.read_sales_stream(spark, source)
    id_seeds = resolve_snapshot(spark, warehouse).notes.get(ID_SEEDS, {})
    streaming_queries = [
        *facts.start_fact_load(sales_stream, f"{target}/facts", every, id_seeds),
        revenue.start_monthly_revenue(sales_stream, f"{target}/monthly", every),
        revenue.start_daily_revenue(sales_stream, warehouse, f"{target}/daily", every),
        customers.start_customer_upsert(sales_stream, f"{target}/customers", every),
    ]
    arrivals.await_all(streaming_queries)


def query(spark: SparkSession, name: str, source: str, target: str = "") -> None:
    """Run a report, audit or analysis on a directory, show it and optionally save it as a table."""
    queries_by_name = queries.get_queries_by_name()
    if name not in queries_by_name:
        raise MissingSetting(f"no query is named {name}; see list-queries")
    result_df = queries_by_name[name](spark, source)
    if target:
        result_df = TableStore(spark, target).replace(name, result_df)
    result_df.show(_MAX_DISPLAY_ROWS, truncate=_MAX_COLUMN_WIDTH)


def list_queries() -> None:
    """List the query names accepted by the query job."""
    for topic, queries_by_name in queries.get_queries_by_topic().items():
        print(topic)
        for name, function in queries_by_name.items():
            print(f"  {name:34} {inspect.getdoc(function).splitlines()[0]}")


def tables(spark: SparkSession, target: str) -> None:
    """List the Parquet directories of each table in the current snapshot."""
    for name, files in TableStore(spark, target).current().tables.items():
        print(name, *files.paths, sep="\n    ")


def unused_folders(spark: SparkSession, target: str, keep_versions: int = 1) -> None:
    """List the directories and files that the latest versions no longer reference."""
    print(*TableStore(spark, target).unused_folders(keep_versions), sep="\n")


_JOBS: Sequence[Callable[..., None]] = (
    run_all,
    load,
    import_files,
    load_staged,
    adopt,
    load_deliveries,
    load_files,
    repair_keys,
    compact,
    publish_reports,
    publish_themes,
    send_staging,
    fetch_staging,
    send_warehouse,
    send_deliveries,
    fetch_warehouse,
    send_reports,
    send_column_store,
    report_tables,
    export_nosql,
    stream,
    query,
    list_queries,
    tables,
    unused_folders,
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="Run a sales warehouse job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in _JOBS:
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        parameters = inspect.signature(job).parameters.values()
        for option in (
            parameter for parameter in parameters if parameter.name != "spark"
        ):
            choices = get_args(option.annotation) or None
            subparser.add_argument(
                f"--{option.name.replace('_', '-')}",
                type=str if choices else option.annotation,
                choices=choices,
                required=option.default is option.empty,
                default=option.default,
            )
    return parser


def _create_spark_session(job_name: str) -> SparkSession:
    """Create a session without the Spark UI, as jobs run unattended. See the event log instead."""
    builder = SparkSession.builder.appName(f"tillhouse {job_name}")
    return builder.config("spark.ui.enabled", "false").getOrCreate()


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. Return exit code 1 if its input is rejected or a setting is missing."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    _log.setLevel(logging.INFO)
    if "spark" in inspect.signature(job).parameters:
        options["spark"] = _create_spark_session(job.__name__)
    try:
        job(**options)
    except _EXPECTED_ERRORS as error:
        _log.error("%s", error)
        return 1
    return 0
