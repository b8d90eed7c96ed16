"""Build table rows by assigning surrogate IDs and resolving foreign keys.

A foreign key resolves to the parent row's existing ID, or else to the hashed ID that the new parent
row will get. Tables can therefore be written without waiting for their parents, and a load into an
empty warehouse needs no joins.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from tillhouse.model.tables import LOOKUP_TABLES, MergeStrategy, Table
from tillhouse.operators.keys import generate_surrogate_id
from tillhouse.operators.lookups import join_dimensions
from tillhouse.operators.merging import anti_join
from tillhouse.warehouse.identity import INITIAL_SEEDS, NAME_KEY, Seeds, natural_key

# Salting columns that distribute the sales of a hot store key across tasks.
_SALE_DETAILS = ("sale_date", "customer_id", "product_id", "total_price")


def build_new_name_rows(
    names_df: DataFrame, known: Mapping[str, DataFrame], seeds: Seeds = INITIAL_SEEDS
) -> DataFrame:
    """Build rows for names not yet in the lookup tables, each tagged with its ``table_name``."""
    shared_ids_df = next((known[name] for name in LOOKUP_TABLES if name in known), None)
    if shared_ids_df is not None:
        names_df = anti_join(
            names_df.withColumn("key", NAME_KEY.text), shared_ids_df, ["key"]
        )
    return names_df.select(
        "table_name", NAME_KEY.new_id(seeds).alias("id"), "name", "batch_no"
    )


def build_upsert_rows(
    table: Table,
    source_df: DataFrame,
    known: Mapping[str, DataFrame],
    seeds: Seeds = INITIAL_SEEDS,
    last_fact_id: int = 0,
) -> DataFrame:
    """Build the rows to insert or update in a table.

    ``known`` maps existing tables to their ID lookups (see :mod:`tillhouse.warehouse.matching`).
    """
    df = source_df
    if table.merge is MergeStrategy.INSERT_IF_ABSENT:
        key = natural_key(table.name)
        df = df.withColumn("id", key.new_id(seeds))
        if table.name in known:
            df = anti_join(df.withColumn("key", key.text), known[table.name], ["key"])
    for column, foreign_key in table.foreign_keys.items():
        if foreign_key.names:
            df = _resolve_foreign_key(df, table, column, known, seeds)
    if table.merge is MergeStrategy.APPEND:
        # Sort by date so that date range queries can skip most Parquet pages.
        df = df.sortWithinPartitions("sale_date").withColumn(
            "id", generate_surrogate_id(last_fact_id)
        )
    return df.selectExpr(*table.stored_columns)


def _resolve_foreign_key(
    df: DataFrame,
    table: Table,
    column: str,
    known: Mapping[str, DataFrame],
    seeds: Seeds,
) -> DataFrame:
    """Add a foreign key column, using the existing parent ID or falling back to its hashed ID."""
    foreign_key = table.foreign_keys[column]
    key = natural_key(foreign_key.parent, foreign_key.names)
    if foreign_key.parent not in known:
        return df.withColumn(column, key.new_id(seeds))
    parent_ids_df = known[foreign_key.parent].withColumnRenamed("id", column)
    # Compute the fallback ID first so the natural key columns can be pruned before the join.
    df = df.withColumns({"key": key.text, "new_id": key.new_id(seeds)})
    if table.merge is MergeStrategy.APPEND:
        df = join_dimensions(df, {"key": parent_ids_df}, spread_by=_SALE_DETAILS)
    else:
        df = df.join(parent_ids_df, "key", "left")
    return df.withColumn(column, coalesce(column, "new_id"))
