"""Read a stored warehouse and resolve its foreign keys to names."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tillhouse.model.tables import PRODUCT_LABELS, TABLES
from tillhouse.operators.merging import union_all
from tillhouse.sources.inputs import table_path
from tillhouse.sources.store import Snapshot, TableFiles, TableStore

# Extracts store nine small tables in one file, tagged by dim_name, with ids unique across the file.
LOOKUP = "lookup"
LOOKUP_TABLES = (*PRODUCT_LABELS, "state", "pet_breed", "pet")
_LOOKUP_SCHEMA = (
    "id bigint, dim_name string, name string, type_name string, country_id bigint, "
    "pet_breed_id bigint"
)
_LOOKUP_SOURCES = {"breed_name": "name", "batch_no": "int(NULL)"}

# File name for each table in an extract.
EXTRACT_FILES = {
    "fact_sales": "wh_fact",
    "product": "wh_product",
    "customer": "wh_customer",
    "seller": "wh_seller",
    "store": "wh_store",
    "supplier": "wh_supplier",
    "city": "wh_city",
    "country": "wh_country",
    LOOKUP: "wh_lookup",
}

# Columns that replace each table's foreign keys when it is denormalized, with their join paths.
_NAMED_REFERENCES = {
    "state": {"country": "country.name"},
    "city": {"state": "state.name", "country": "country.name"},
    "supplier": {"city": "city.name", "country": "city.country.name"},
    "product": {
        "pet_category": "pet_category.name",
        "category": "category.name",
        "brand": "brand.name",
        "material": "material.name",
        "color": "color.name",
        "size": "size.name",
        "supplier_name": "supplier.name",
        "supplier_email": "supplier.email",
        "supplier_phone": "supplier.phone",
    },
    "pet": {"type_name": "pet_breed.type_name", "breed_name": "pet_breed.breed_name"},
    "customer": {
        "country": "country.name",
        "pet_name": "pet.name",
        "pet_type": "pet.pet_breed.type_name",
        "pet_breed": "pet.pet_breed.breed_name",
    },
    "seller": {"country": "country.name"},
    "store": {"city": "city.name", "state": "state.name", "country": "country.name"},
}


def get_denormalized_columns(table: str) -> dict[str, str]:
    """Map a dimension's columns to their join paths, replacing foreign keys with names."""
    reference_paths = _NAMED_REFERENCES.get(table, {})
    columns = {"id": "id"}
    for column in TABLES[table].columns:
        path_prefix = f"{column.removesuffix('_id')}."
        resolved_columns = {
            name: path
            for name, path in reference_paths.items()
            if path.startswith(path_prefix)
        }
        columns |= resolved_columns or {column: column}
    return columns


class Warehouse:
    """Reader for a snapshot's 17 tables. The nine small ones may be partly in a lookup file."""

    def __init__(self, source: Snapshot):
        self.spark = source.spark
        self._source = source
        self._opened: dict[str, DataFrame] = {}

    def __contains__(self, table: str) -> bool:
        return table in self._source or self._in_lookup(table)

    def _in_lookup(self, table: str) -> bool:
        return table in LOOKUP_TABLES and LOOKUP in self._source

    def _open(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._source.read(name)
        return self._opened[name]

    def _rows(self, table: str, lookup_condition: str) -> DataFrame:
        if not self._in_lookup(table):
            return self._open(table)
        columns = [
            f"{_LOOKUP_SOURCES.get(c, c)} AS {c}" for c in TABLES[table].stored_columns
        ]
        lookup_df = self._open(LOOKUP).filter(lookup_condition).selectExpr(*columns)
        return (
            union_all([lookup_df, self._open(table)])
            if table in self._source
            else lookup_df
        )

    def table(self, name: str) -> DataFrame:
        """Return a table's rows, leaving foreign keys as ids."""
        return self._rows(name, f"dim_name = '{name}'")

    def added_since(self, base_snapshot: Snapshot, name: str) -> DataFrame:
        """Return the rows added to a table since ``base_snapshot``, reading only the new files."""
        return (self._source.tables[name] - base_snapshot.tables[name]).read(self.spark)

    def targets(self, name: str) -> DataFrame:
        """Return the rows a foreign key to a table can match. Lookup file rows match on id only."""
        return self._rows(name, "true")

    def view(self, table: str, columns: Mapping[str, str]) -> DataFrame:
        """Return one row per row of ``table``, with a column for each join path in ``columns``.

        The path ``supplier.city.name`` joins on ``supplier_id``, then ``city_id``, and selects
        ``name``. The value is null if any foreign key on the path is null or unmatched. Only tables
        on the paths are joined, since Spark would not prune an outer join with unused columns.
        """
        column_paths = {name: tuple(path.split(".")) for name, path in columns.items()}
        join_paths = {
            path[:length]
            for path in column_paths.values()
            for length in range(1, len(path))
        }
        df, table_by_path = self.table(table), {(): table}
        for join_path in sorted(join_paths):
            table_by_path[join_path] = TABLES[table_by_path[join_path[:-1]]].parents[
                f"{join_path[-1]}_id"
            ]
            parent_df, prefix = self.targets(table_by_path[join_path]), "__".join(
                join_path
            )
            parent_df = parent_df.toDF(
                *(f"{prefix}__{column}" for column in parent_df.columns)
            )
            df = df.join(parent_df, expr(f"{prefix}_id = {prefix}__id"), "left")
        return df.selectExpr(
            *(f"{'__'.join(path)} AS {name}" for name, path in column_paths.items())
        )

    def row_counts(self) -> DataFrame:
        """Return ``table_name`` and ``row_count`` for every table, with 0 for missing tables."""
        tagged_dfs = [
            self.table(name).selectExpr(f"{table_index} AS place", "1 AS rows")
            for table_index, name in enumerate(TABLES)
            if name in self
        ]
        zeros_df = self.spark.range(len(TABLES), numPartitions=1).selectExpr(
            "id place", "0 rows"
        )
        counts_df = (
            union_all([zeros_df, *tagged_dfs])
            .groupBy("place")
            .agg(F.sum("rows").alias("row_count"))
        )
        return counts_df.select(
            lit(list(TABLES))[col("place")].alias("table_name"), "row_count"
        )

    def spelled_out(self, table: str) -> DataFrame:
        """Return a denormalized dimension, including the ``batch_no`` that wrote each row."""
        return self.view(
            table, get_denormalized_columns(table) | {"batch_no": "batch_no"}
        )


def get_extract_snapshot(spark: SparkSession, data_dir: str) -> Snapshot:
    """Build a snapshot from the nine ``wh_*`` files in ``data_dir``."""
    schemas = {name: table.schema for name, table in TABLES.items()} | {
        LOOKUP: _LOOKUP_SCHEMA
    }
    files = {
        name: TableFiles(schemas[name], (table_path(data_dir, file),))
        for name, file in EXTRACT_FILES.items()
    }
    return Snapshot(spark, files)


def resolve_snapshot(spark: SparkSession, location: str) -> Snapshot:
    """Return the latest published snapshot at ``location``, falling back to the extract files."""
    store = TableStore(spark, location)
    snapshot = store.current()
    return (
        snapshot
        if snapshot.version
        else get_extract_snapshot(spark, store.folder.location)
    )


def open_warehouse(spark: SparkSession, location: str) -> Warehouse:
    """Open the warehouse at ``location``, which may hold a load's output or an extract."""
    return Warehouse(resolve_snapshot(spark, location))
