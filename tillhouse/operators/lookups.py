"""Row-level lookups from a large table into dimensions that may be too large to broadcast."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillhouse.concurrency import map_concurrently
from tillhouse.sources.scratch import materialize

# Minimum fraction of rows for a key to count as hot. This also caps hot keys at 50 per column.
HOT_KEY_THRESHOLD = 0.02

_SAMPLE_FRACTION = 0.01


def join_dimensions(
    df: DataFrame, dimensions: Mapping[str, DataFrame], spread_by: Sequence[str]
) -> DataFrame:
    """Left-join ``dimensions``, a mapping of join key to dimension, to ``df``.

    A dimension within the session's broadcast threshold is broadcast, which avoids shuffling
    ``df``. Larger dimensions use a shuffle join, with hot keys salted by the ``spread_by``
    columns. Milder skew is left to adaptive query execution.
    """
    prepared = map_concurrently(
        df.sparkSession,
        lambda key: materialize_unless_small(dimensions[key]),
        dimensions,
    )
    shuffle_keys = [
        key for key, dimension in prepared.items() if not _fits_broadcast(dimension)
    ]
    hot_keys = detect_hot_keys(df, shuffle_keys) if shuffle_keys else {}
    # Run the shuffle joins first, while the rows are still narrow.
    for key in shuffle_keys:
        df = salted_join(df, prepared.pop(key), key, hot_keys[key], spread_by)
    for key, dimension in prepared.items():
        df = df.join(dimension, key, "left")
    return df


def materialize_unless_small(dimension: DataFrame) -> DataFrame:
    """Materialize a derived dimension before a join, unless it fits the broadcast threshold.

    Spark estimates a join's size as the product of its input sizes, and an aggregate's as roughly
    its input size. It would shuffle the other side before the actual size is known, and it cannot
    split a skewed join directly on top of an aggregate. Materializing avoids both problems.
    """
    return dimension if _fits_broadcast(dimension) else materialize(dimension)


def detect_hot_keys(df: DataFrame, columns: Sequence[str]) -> dict[str, list]:
    """Estimate the most frequent non-null values of each column from a sample.

    The estimate only affects partitioning, so errors cost performance but never change results.
    """
    sample_df = df.select(*columns).sample(_SAMPLE_FRACTION, seed=0)
    frequent_items = sample_df.freqItems(list(columns), HOT_KEY_THRESHOLD).first()
    return {
        column: [key for key in keys if key is not None]
        for column, keys in zip(columns, frequent_items, strict=True)
    }


def salted_join(
    df: DataFrame,
    dimension: DataFrame,
    key: str,
    hot_keys: Sequence,
    spread_by: Sequence[str],
) -> DataFrame:
    """Left-join ``dimension`` on ``key``, salting hot and null keys across all partitions.

    Only the dimension rows of hot keys are replicated. The salt is a hash of the ``spread_by``
    columns, so partitioning is deterministic across task retries.
    """
    # Salts are hash-partitioned, so use several per partition to even out the distribution.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = 8 * num_partitions
    fanout = (
        when(isnull(key) | col(key).isin(list(hot_keys)), num_salts)
        .otherwise(1)
        .cast("bigint")
    )
    salted_df = df.withColumn("salt", pmod(xxhash64(*spread_by), fanout))
    replicated_df = dimension.withColumn("salt", explode(sequence(lit(0), fanout - 1)))
    if _fits_broadcast(dimension, pieces=num_partitions):
        # Each dimension partition fits in memory, so use a shuffle hash join to avoid a sort.
        replicated_df = replicated_df.hint("shuffle_hash")
    return salted_df.join(replicated_df, [key, "salt"], "left").drop("salt")


def _fits_broadcast(df: DataFrame, pieces: int = 1) -> bool:
    """Check if Spark's size estimate, divided by ``pieces``, is within the broadcast threshold."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        estimated_bytes <= pieces * df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )
