"""Union, deduplication, anti-join and upsert helpers."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, xxhash64


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def first_row_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row by ``order_by`` (ascending, nulls first).

    Only the key and ordering columns are returned, so tied rows are identical and the result
    does not depend on partitioning. Using ``min`` allows map-side aggregation, so even a heavily
    skewed key shuffles only one row per task.
    """
    first_row = F.min(struct(*order_by)).alias("first")
    # Spark uses a sort aggregate here. String keys often share a prefix, so sort by hash first.
    hash_prefix = (
        [xxhash64(*key_cols)] if dict(df.dtypes)[key_cols[0]] == "string" else []
    )
    return (
        df.groupBy(*hash_prefix, *key_cols).agg(first_row).select(*key_cols, "first.*")
    )


def anti_join(df: DataFrame, other_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` with no matching key in ``other_df``. Null keys never match."""
    return df.join(other_df.select(*key_cols), list(key_cols), "left_anti")


def upsert(target: DataFrame, updates: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Upsert ``updates`` into ``target`` by key. Matched rows are overwritten, even with nulls."""
    return (
        anti_join(target, updates, key_cols)
        .unionByName(updates)
        .select(*target.columns)
    )
