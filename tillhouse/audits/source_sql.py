"""DuckDB SQL for the source record audits, with one query per column."""

from tillhouse.functions.rules_sql import parse_date_sql, number
from tillhouse.model.records import (
    DATE_COLUMNS,
    NUMBER_TYPES,
    RECORD_COLUMNS,
    SALE_REQUIRED_COLUMNS,
    columns_with_prefix,
)


def _unparseable_count_sql(column: str) -> str:
    if column in NUMBER_TYPES:
        return f"count({column}) - count({number(column, NUMBER_TYPES[column])})"
    return (
        f"count({column}) - count({parse_date_sql(column)})"
        if column in DATE_COLUMNS
        else "NULL::bigint"
    )


COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{column}' AS column_name, count(*) - count({column}) AS null_count,
        count(*) FILTER ({column} = '') AS empty_count, count(DISTINCT {column}) AS distinct_count,
        max(length({column}))::int AS max_length, {_unparseable_count_sql(column)} AS unreadable_count
    FROM flat_sales
    """ for column in RECORD_COLUMNS)

_OTHER_PREFIXES = {
    "customer": (),
    "seller": (),
    "product": ("pet_category", "supplier_name"),
}

ATTRIBUTE_CONFLICTS = " UNION ALL ".join(
    f"""
    SELECT '{entity}' AS entity, '{column}' AS column_name, count(*) AS members,
        count(*) FILTER (variants > 1) AS conflicting_members,
        coalesce(max(variants), 0) AS max_values
    FROM (
        SELECT {number(f"sale_{entity}_id")} AS member, count(DISTINCT {column}) AS variants
        FROM flat_sales GROUP BY ALL
    ) WHERE member IS NOT NULL
    """
    for entity, other_prefixes in _OTHER_PREFIXES.items()
    for column in columns_with_prefix(f"{entity}_", *other_prefixes)
)

MISSING_VALUES = " UNION ALL ".join(f"""
    SELECT batch_no, '{column}' AS column_name, count(*) AS total_rows,
        count(*) - count({parse_date_sql(column) if column in DATE_COLUMNS else column}) AS null_rows
    FROM staged_batches GROUP BY batch_no
    """ for column in ("product_name", *SALE_REQUIRED_COLUMNS))
