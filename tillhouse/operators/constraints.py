"""Equivalents of the NOT NULL, PRIMARY KEY, UNIQUE and REFERENCES database constraints.

Each check takes multiple tables, keyed by name, and validates them all in one shuffle. Every table
must have a ``bigint`` column ``id``.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, shiftright

Tables = Mapping[str, DataFrame]


def _union_tables(tables: Tables, exprs: Mapping[str, Sequence[str]]) -> DataFrame:
    """Select each table's SQL expressions and union the results, tagged with ``table_name``."""
    dfs = (
        tables[name].selectExpr(f"'{name}' table_name", *cols)
        for name, cols in exprs.items()
    )
    return reduce(DataFrame.union, dfs)


def count_incomplete_rows(
    tables: Tables,
    required_columns: Mapping[str, Sequence[str]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Count rows with a null in a required column as ``broken_rows``, per table and ``by`` group.

    Since this check scans every row, it also reports ``row_count`` and the maximum id, ``last_id``.
    """
    null_check_exprs = {
        name: [
            "id",
            *by,
            " OR ".join(f"{column} IS NULL" for column in columns) + " AS lacking",
        ]
        for name, columns in required_columns.items()
    }
    return (
        _union_tables(tables, null_check_exprs)
        .groupBy("table_name", *by)
        .agg(
            count_if("lacking").alias("broken_rows"),
            count("*").alias("row_count"),
            F.max("id").alias("last_id"),
        )
    )


def count_duplicate_ids(tables: Tables, within: Mapping[str, str]) -> DataFrame:
    """Count duplicate ids per table as ``broken_rows``, excluding each id's first occurrence.

    For a table listed in ``within``, uniqueness is checked per value of that integer column.
    Ids are packed into 64-bit bitmasks before the shuffle. Fact ids are mostly consecutive, so a
    fact table shuffles one row per 64 facts.
    """
    counts = (
        _union_tables(
            tables, {name: ["id", f"{within.get(name, 0)} AS scope"] for name in tables}
        )
        .filter("id IS NOT NULL")
        .groupBy("table_name", "scope", shiftright("id", 6))
        .agg(
            expr("count(*) - bit_count(bit_or(shiftleft(1L, int(id & 63)))) AS surplus")
        )
    )
    return (
        counts.filter("surplus > 0")
        .groupBy("table_name")
        .agg(expr("sum(surplus) broken_rows"))
    )


def find_duplicate_keys(
    tables: Tables, unique_keys: Mapping[str, Sequence[str]], suspect: str = "true"
) -> DataFrame:
    """Return one row per table and duplicated key value, using null-safe equality.

    ``broken_rows`` counts the key's rows that match the SQL predicate ``suspect``. Keys with no
    matching row are excluded, so a load can limit validation to the rows it inserts.
    """
    key_exprs = {
        name: [
            "id",
            f"to_json(struct({', '.join(key)})) AS key",
            f"{suspect} AS suspect",
        ]
        for name, key in unique_keys.items()
    }
    return (
        _union_tables(tables, key_exprs)
        .groupBy("table_name", "key")
        .agg(
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            count("*").alias("row_count"),
            count_if("suspect").alias("broken_rows"),
        )
        .filter("row_count > 1 AND broken_rows > 0")
        .drop("key")
    )


def find_orphaned_foreign_keys(
    tables: Tables, foreign_keys: Mapping[str, Mapping[str, str]], parents: Tables
) -> DataFrame:
    """Return one row per table, column and non-null foreign key value missing from the parent.

    ``foreign_keys`` maps each table's columns to their parent tables. References are aggregated
    by value before the join, so even a hot key has only one row on each side.
    """
    fks = [
        (table, column, parent)
        for table, references in foreign_keys.items()
        for column, parent in references.items()
    ]
    # Encode foreign keys and parent tables as list indexes to keep all shuffle keys numeric.
    targets = sorted({parent for _, _, parent in fks})
    stack_args = {table: [] for table, _, _ in fks}
    for fk_index, (table, column, _) in enumerate(fks):
        stack_args[table].append(f"{fk_index}, {column}")
    unpivot_exprs = {
        table: ["id", f"stack({len(pairs)}, {', '.join(pairs)}) AS (link, missing_id)"]
        for table, pairs in stack_args.items()
    }
    fk_counts = (
        _union_tables(tables, unpivot_exprs)
        .filter("missing_id IS NOT NULL")
        .groupBy("link", "missing_id")
        .agg(count("*").alias("row_count"), F.min("id").alias("first_id"))
    )
    ids = _union_tables(
        parents, {name: ["id", f"{i} AS target"] for i, name in enumerate(targets)}
    )
    target_sql = (
        f"array({', '.join(str(targets.index(parent)) for _, _, parent in fks)})[link]"
    )
    orphans = fk_counts.join(
        ids, expr(f"missing_id = id AND {target_sql} = target"), "left_anti"
    )
    fk_names = ", ".join(f"array('{table}', '{column}')" for table, column, _ in fks)
    return orphans.withColumn("link", expr(f"array({fk_names})[link]")).selectExpr(
        "link[0] AS table_name",
        "link[1] AS column_name",
        "missing_id",
        "row_count",
        "first_id",
    )
