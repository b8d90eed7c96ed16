"""Distributed surrogate key generation, without a shared sequence or a global sort."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
    try_add,
)

# Existing ids are aggregated in blocks of 2^53; the positive bigint range has 1,024 such blocks.
_BLOCK_BITS = 53
ID_BLOCK_SIZE = 2**_BLOCK_BITS


class FreeIdRange(NamedTuple):
    """A range of unused ids. Both bounds are exclusive."""

    after: int = 0
    before: int = 2**63 - 1


def key_text(*parts: str) -> Column:
    """Encode SQL string expressions as one key that matches if and only if all parts match.

    Null equals null and differs from the empty string, so joining or grouping on the result is
    null-safe for composite keys with nullable parts. The values precede their lengths so that a
    sort can distinguish most keys by their prefix.
    """
    lengths = ", ".join(f"octet_length({part})" for part in parts)
    return expr(f"concat_ws('', {', '.join(parts)}, string(array({lengths})))")


def hashed_id(*parts: str, seed: int | str = 0) -> Column:
    """Hash a key's SQL expressions to a deterministic id that child tables derive without a join.

    The hash skips nulls, so each part includes a null flag. The collision probability for n keys
    is about n^2 / 2^65. Loads detect collisions and retry with the next ``seed``.
    """
    hash_args = ", ".join(f"{part}, isnull({part})" for part in parts)
    return expr(f"xxhash64({seed}, {hash_args})")


def generate_surrogate_id(offset: int = 0) -> Column:
    """Generate a unique id above ``offset`` for rows without a natural key; null on overflow.

    Each task uses its own id range, so ids stay unique across task retries.
    They are not consecutive, and must be assigned after the last shuffle.
    """
    return try_add(monotonically_increasing_id() + 1, lit(offset))


def find_free_id_range(df: DataFrame) -> FreeIdRange:
    """Find a large range of positive values that are unused in the ``id`` column.

    Returns the range above the maximum id, unless an outlier leaves a larger gap below it.
    """
    blocks = df.filter("id > 0").groupBy(shiftright("id", _BLOCK_BITS))
    used_blocks = sorted(
        blocks.agg(F.min("id").alias("low"), F.max("id").alias("high")).collect()
    )
    gap_starts = [FreeIdRange().after, *(block.high for block in used_blocks)]
    gap_ends = [*(block.low for block in used_blocks), FreeIdRange().before]
    return max(
        map(FreeIdRange, gap_starts, gap_ends), key=lambda gap: gap.before - gap.after
    )
