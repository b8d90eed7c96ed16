"""DuckDB SQL for the typed staging and quarantine tables."""

from tillhouse.functions.rules_sql import parse_date_sql, number
from tillhouse.model.records import NUMBER_TYPES, SALE_REQUIRED_COLUMNS


def _typed_value_sql(column: str) -> str:
    if column in NUMBER_TYPES:
        return number(column, NUMBER_TYPES[column])
    return parse_date_sql(column) if column == "sale_date" else column


TYPED_RECORDS = f"""
SELECT * REPLACE ({", ".join(f"{_typed_value_sql(name)} AS {name}" for name in NUMBER_TYPES)}) FROM flat_sales
"""

_MISSING_COLUMN_CHECKS = ", ".join(
    f"if({_typed_value_sql(name)} IS NULL, '{name}', NULL)"
    for name in SALE_REQUIRED_COLUMNS
)

REJECTED_RECORDS = f"""
SELECT id, {", ".join(SALE_REQUIRED_COLUMNS)}, concat_ws(',', {_MISSING_COLUMN_CHECKS}) AS reasons
FROM flat_sales WHERE reasons <> ''
"""
