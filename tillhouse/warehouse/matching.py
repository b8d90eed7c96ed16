"""Look up the IDs of existing dimension members by natural key.

Dimensions are denormalized to their natural keys instead of resolving records to IDs one level at
a time. Dimensions are far smaller than deliveries, and a sale then needs one lookup instead of four.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillhouse.concurrency import map_concurrently
from tillhouse.model.tables import CITY, STORE, SUPPLIER, TABLES
from tillhouse.operators.merging import union_all
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse.identity import natural_key
from tillhouse.warehouse.stored import Warehouse, get_denormalized_columns

_INSERT_ONLY_TABLES = (STORE.name, SUPPLIER.name)


class _MatchRule(NamedTuple):
    """Extra column paths needed for a key, and a SQL predicate for the rows eligible to match."""

    paths: Mapping[str, str] = {}
    possible: str = "true"


# City and store keys both include a city, which may have a dangling state or country reference.
# That is not equivalent to a null reference, so such a city and its stores never match a record.
_HAS_VALID_STATE_REFERENCE = "(state_id IS NULL OR state IS NOT NULL)"
_MATCH_RULES = {
    CITY.name: _MatchRule({"state_id": "state_id"}, _HAS_VALID_STATE_REFERENCE),
    STORE.name: _MatchRule(
        {
            "state_id": "city.state_id",
            "state": "city.state.name",
            "country": "city.country.name",
        },
        f"{_HAS_VALID_STATE_REFERENCE} AND (city IS NULL OR country IS NOT NULL)",
    ),
}


def known_ids(stored: Warehouse, tables: Sequence[str]) -> dict[str, DataFrame]:
    """Return a :func:`get_stored_ids` lookup for each table that exists and has a natural key.

    Stores and suppliers grow with the business, so each has its own lookup. All other tables share
    one, so a product resolves its six lookup attributes against a single small table.
    """
    groups: dict[str, list[str]] = {}
    for name in tables:
        if TABLES[name].identity and name in stored:
            groups.setdefault(
                name if name in _INSERT_ONLY_TABLES else "others", []
            ).append(name)

    def materialize_lookup(group: str) -> DataFrame:
        return materialize(get_stored_ids(stored, *groups[group]))

    id_lookups = map_concurrently(stored.spark, materialize_lookup, groups)
    return {
        name: ids_df for group, ids_df in id_lookups.items() for name in groups[group]
    }


def get_stored_ids(stored: Warehouse, *tables: str) -> DataFrame:
    """Return the ``id`` for each natural ``key`` in the tables, using the lowest for duplicates."""

    def select_keys_and_ids(table: str) -> DataFrame:
        rule = _MATCH_RULES.get(table, _MatchRule())
        key = natural_key(table)
        column_paths = {
            name: get_denormalized_columns(table)[name]
            for name in ("id", *TABLES[table].identity)
        }
        return (
            stored.view(table, {**column_paths, **rule.paths})
            .filter(key.complete & expr(rule.possible))
            .select(key.text.alias("key"), "id")
        )

    min_id = F.min("id").alias("id")
    return (
        union_all([select_keys_and_ids(table) for table in tables])
        .groupBy("key")
        .agg(min_id)
    )
