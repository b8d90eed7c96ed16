"""Export the six theme marts for wide-column, graph, document and key-value stores.

Each export is a new directory under the target. It contains text files partitioned by store and
dataset, plus the DDL and headers that the bulk loaders need::

    store=document/dataset=product_sales_mart/part-....txt
    _definitions/wide_column/product_sales_mart.cql
    _definitions/graph/Product.csv

An export replaces the previous one only after it is complete and its file sizes are verified.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr

from tillhouse.functions.periods import YEAR_MONTH_COLUMNS
from tillhouse.operators.merging import union_all
from tillhouse.plans.publishing import publish_reports
from tillhouse.reports.catalog import THEMES
from tillhouse.settings import require_settings
from tillhouse.sources import bulk_files
from tillhouse.sources.filesystem import Folder
from tillhouse.sources.frames import create_small_dataframe
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.sources.store import MissingTable, Snapshot, TableFiles, TableStore

_EXPORT = "export"


class Entity(NamedTuple):
    """A mart's primary key, graph node label and single outgoing relationship."""

    key: tuple[str, ...]
    label: str
    relationship: str
    end_label: str
    end_column: str


class Dataset(NamedTuple):
    """Serialized records for one store, with any DDL or header needed to load them."""

    store: str
    name: str
    lines: DataFrame
    definition: str = ""


ENTITIES = {
    "product_sales_mart": Entity(
        ("product_id",), "Product", "IN_CATEGORY", "Category", "product_category"
    ),
    "customer_sales_mart": Entity(
        ("customer_id",), "Customer", "LIVES_IN", "Country", "customer_country"
    ),
    "time_sales_mart": Entity(
        YEAR_MONTH_COLUMNS, "Month", "IN_YEAR", "Year", "sales_year"
    ),
    "store_sales_mart": Entity(
        ("store_id",), "Store", "LOCATED_IN", "Country", "store_country"
    ),
    "supplier_sales_mart": Entity(
        ("supplier_id",), "Supplier", "BASED_IN", "Country", "supplier_country"
    ),
    "product_quality_mart": Entity(
        ("product_id",), "Quality", "RATES", "Product", "product_id"
    ),
}

_DEFINITION_SUFFIXES = {"wide_column": "cql", "graph": "csv"}


def export_themes(snapshot: Snapshot, target: str) -> DataFrame:
    """Replace the export at ``target`` with the published theme marts, for all four stores.

    Returns the record count and size in bytes of each dataset written.
    """
    require_settings(target=target)
    spark = snapshot.spark
    marts = {name: snapshot.read(name) for name in ENTITIES}
    datasets = [*_table_datasets(marts), *_graph_datasets(marts)]
    draft = TableStore(spark, target).begin()
    export_dir = draft.new_folder(_EXPORT)
    write_metrics = _write_datasets(datasets, export_dir)
    for store, name, _, definition in datasets:
        if definition:
            definition_path = (
                f"_definitions/{store}/{name}.{_DEFINITION_SUFFIXES[store]}"
            )
            export_dir.create_text(definition_path, definition)
    for store, name, _, n_bytes in write_metrics:
        dataset_dir = Folder(
            spark, f"{export_dir.location}/store={store}/dataset={name}"
        )
        if n_bytes and dataset_dir.size() != n_bytes:
            raise OSError(
                f"{dataset_dir.location} holds {dataset_dir.size()} bytes instead of {n_bytes}"
            )
    draft.tables[_EXPORT] = TableFiles("value string", (export_dir.location,))
    draft.commit()
    return create_small_dataframe(
        spark, write_metrics, "store string, dataset string, records long, bytes long"
    )


def get_latest_export_path(spark: SparkSession, target: str) -> str:
    """Return the directory of the latest complete export."""
    snapshot = TableStore(spark, target).current()
    if _EXPORT not in snapshot:
        raise MissingTable(f"nothing has been exported to {target}")
    return snapshot.tables[_EXPORT].paths[0]


def _write_datasets(
    datasets: list[Dataset], export_dir: Folder
) -> list[tuple[str, str, int, int]]:
    """Write all datasets in one job, counting the records and bytes that reach the writer."""
    lines_df = union_all(
        [
            df.toDF("value").selectExpr(
                f"'{store}' AS store",
                f"'{name}' AS dataset",
                f"{index} AS number",
                "value",
            )
            for index, (store, name, df, _) in enumerate(datasets)
        ]
    )
    metric_exprs = (
        f"array(count_if(number = {n}), sum(if(number = {n}, octet_length(value) + 1L, 0)))"
        for n in range(len(datasets))
    )
    observation = Observation()
    observed_df = lines_df.observe(
        observation, expr(f"array({', '.join(metric_exprs)}) AS sizes")
    )
    observed_df.drop("number").write.partitionBy("store", "dataset").text(
        export_dir.location, "none"
    )
    return [
        (dataset.store, dataset.name, n_records, n_bytes or 0)
        for dataset, (n_records, n_bytes) in zip(
            datasets, observation.get["sizes"], strict=True
        )
    ]


def _concat_key_sql(key_columns: tuple[str, ...]) -> str:
    return f"concat_ws(':', {', '.join(key_columns)})"


def _table_datasets(marts: Mapping[str, DataFrame]) -> Iterator[Dataset]:
    for name, df in marts.items():
        key_expr = _concat_key_sql(ENTITIES[name].key)
        ddl = bulk_files.build_cassandra_ddl(df, name, ENTITIES[name].key)
        commands = bulk_files.to_valkey_commands(df, f"'{name}:' || {key_expr}")
        yield Dataset(
            "wide_column", name, df.select(bulk_files.to_cassandra_json(df)), ddl
        )
        yield Dataset(
            "document", name, df.select(bulk_files.to_mongo_json(df, key_expr))
        )
        yield Dataset("key_value", name, df.select(commands))


def _graph_datasets(marts: Mapping[str, DataFrame]) -> Iterator[Dataset]:
    def build_node_dataset(
        df: DataFrame, key_columns: tuple[str, ...], label: str
    ) -> Dataset:
        lines_df = df.select(
            bulk_files.to_neo4j_csv(_concat_key_sql(key_columns), *df.columns)
        )
        return Dataset(
            "graph", label, lines_df, bulk_files.build_node_header(df, label)
        )

    end_nodes_by_label: dict[str, list[DataFrame]] = {}
    for name, (
        key_columns,
        label,
        relationship,
        end_label,
        end_column,
    ) in ENTITIES.items():
        yield build_node_dataset(marts[name], key_columns, label)
        linked_df = marts[name].dropna(subset=end_column)
        edges_df = linked_df.select(
            bulk_files.to_neo4j_csv(_concat_key_sql(key_columns), end_column)
        )
        header = bulk_files.build_relationship_header(label, end_label)
        yield Dataset("graph", relationship, edges_df, header)
        end_nodes_by_label.setdefault(end_label, []).append(
            linked_df.select(col(end_column).alias("name"))
        )

    # Categories, countries and years have no mart, so derive their nodes from relationship targets.
    for label in sorted(
        end_nodes_by_label.keys() - {entity.label for entity in ENTITIES.values()}
    ):
        yield build_node_dataset(
            union_all(end_nodes_by_label[label]).distinct(), ("name",), label
        )


def marts_export_nosql(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Build the six theme marts and export them for the four NoSQL store types."""
    snapshot = publish_reports(
        spark, warehouse_dir, new_scratch_path(spark, "reports"), THEMES.values()
    )
    return export_themes(snapshot, new_scratch_path(spark, "nosql"))
