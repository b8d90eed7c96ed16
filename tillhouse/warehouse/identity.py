"""Natural keys and hash-based surrogate IDs for dimension members."""

from collections.abc import Mapping, Sequence
from types import MappingProxyType
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from tillhouse.model.tables import STORE, TABLES
from tillhouse.operators.keys import hashed_id, key_text

# Each table's IDs are hashed with seed 0 until a collision occurs.
Seeds = Mapping[str, int]
INITIAL_SEEDS: Seeds = MappingProxyType({})

_LOCATION_COLUMNS = ("city", "state", "country")


class NaturalKey(NamedTuple):
    """A dimension's natural key, as SQL expressions for the table name and the key parts."""

    table: str
    parts: Sequence[str]
    needed_parts: Sequence[str]

    @property
    def complete(self) -> Column:
        """Whether all required key parts are non-null."""
        return F.expr(" AND ".join(f"{part} IS NOT NULL" for part in self.needed_parts))

    @property
    def text(self) -> Column:
        """The key serialized as a string that is unique across all tables."""
        return key_text(*self.parts, self.table)

    def new_id(self, seeds: Seeds = INITIAL_SEEDS) -> Column:
        """Return the hashed surrogate ID for a new member, or null if the key is incomplete."""
        cases = " ".join(f"WHEN '{table}' THEN {seed}" for table, seed in seeds.items())
        seed = f"CASE {self.table} {cases} ELSE 0 END" if seeds else 0
        return when(self.complete, hashed_id(self.table, *self.parts, seed=seed))


# Natural key for a DataFrame that combines rows from the name-only lookup tables.
NAME_KEY = NaturalKey("table_name", ["name"], ["name"])


def natural_key(
    table: str, source_columns: Sequence[str | None] | None = None
) -> NaturalKey:
    """Build the natural key of ``table`` from its own columns or from ``source_columns``."""
    spec = TABLES[table]
    source_exprs = (
        column or "string(NULL)" for column in source_columns or spec.identity
    )
    parts = dict(zip(spec.identity, source_exprs, strict=True))
    if spec is STORE:
        # A store is keyed on its city. Without one, state and country must not affect the key.
        has_city = f"{parts['city']} IS NOT NULL AND {parts['country']} IS NOT NULL"
        parts |= {
            part: f"if({has_city}, {parts[part]}, NULL)" for part in _LOCATION_COLUMNS
        }
    required_parts = [expr for part, expr in parts.items() if part not in spec.optional]
    return NaturalKey(f"'{table}'", list(parts.values()), required_parts)
