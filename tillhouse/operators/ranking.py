"""Ranking and group totals without window functions, which put a whole group in one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id, shiftright

from tillhouse.operators.lookups import materialize_unless_small
from tillhouse.sources.scratch import materialize

# monotonically_increasing_id stores the row number in these low bits and the partition id above.
_ROW_BITS = 33


def top_rows(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows. Each task keeps only its local top ``n``, avoiding a full sort."""
    return df.orderBy(*order_by).limit(n)


def with_row_number(
    df: DataFrame, name: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a consecutive, 1-based row number. ``order_by`` must define a total order.

    Rows are range-partitioned, then sorted and numbered within each partition. Only the partition
    sizes are collected, to compute each partition's offset.
    """
    indexed = materialize(
        df.orderBy(*order_by).withColumn(name, monotonically_increasing_id())
    )
    partition = shiftright(name, _ROW_BITS).cast("int")
    sizes = dict(indexed.groupBy(partition).count().collect())
    prior_sizes = (sizes.get(index, 0) for index in range(max(sizes, default=0)))
    offsets = expr(
        f"array({', '.join(f'{n}L' for n in accumulate(prior_sizes, initial=1))})"
    )
    return indexed.withColumn(
        name, offsets[partition] + col(name).bitwiseAND(2**_ROW_BITS - 1)
    )


def with_group_totals(
    df: DataFrame, total: Column, /, **groups: Sequence[str]
) -> DataFrame:
    """Add one column per named grouping, holding the aggregate ``total`` for the row's group.

    The total is null for rows with a null in any of the grouping columns.
    """
    result_df = df
    for name, group_cols in groups.items():
        totals_df = materialize_unless_small(
            df.groupBy(*group_cols).agg(total.alias(name))
        )
        result_df = result_df.join(totals_df, list(group_cols), "left")
    return result_df
