"""Test the generic operators against plain Python results, using large-table query plans."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from tests.compare import collect_row_counts
from tillhouse.operators import constraints
from tillhouse.operators.components import connected_components
from tillhouse.operators.keys import (
    FreeIdRange,
    find_free_id_range,
    hashed_id,
    key_text,
    generate_surrogate_id,
)
from tillhouse.operators.lookups import join_dimensions
from tillhouse.operators.merging import first_row_per_key, upsert
from tillhouse.operators.ranking import with_group_totals, with_row_number
from tillhouse.sources.frames import create_small_dataframe

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_first_row_per_key_sorts_nulls_first_and_does_not_merge_rows(spark):
    rows = [
        (1, 2, "b"),
        (1, 2, "a"),
        (1, 10, None),
        (2, None, None),
        (2, 1, "z"),
        (None, 1, "n"),
    ]
    df = create_small_dataframe(
        spark, rows, "key int, rank int, text string"
    ).repartition(3)
    deduplicated_df = first_row_per_key(df, ["key"], ["rank", "text"])
    assert collect_row_counts(deduplicated_df) == Counter(
        [(1, 2, "a"), (2, None, None), (None, 1, "n")]
    )


def test_upsert_overwrites_existing_values_even_with_nulls(spark):
    target_df = create_small_dataframe(
        spark, [("old", 1), ("old", 2), ("old", 3)], "text string, id int"
    )
    updates_df = create_small_dataframe(
        spark, [(None, 2), ("x", 3), ("new", 4)], "text string, id int"
    )
    merged_df = upsert(target_df, updates_df, ["id"])
    assert collect_row_counts(merged_df) == Counter(
        [("old", 1), (None, 2), ("x", 3), ("new", 4)]
    )


@pytest.mark.parametrize("as_one", [key_text, hashed_id])
def test_similar_composite_keys_do_not_collide(spark, as_one):
    keys = [("a", None), (None, "a"), ("a", ""), ("a", "null")]
    keys += [
        ("ab", ""),
        ('a","', "b"),
        ("a", "b"),
        ("a[1, ", "0]"),
        (None, None),
        ("", ""),
    ]
    df = create_small_dataframe(spark, keys * 2, "x string, y string")
    id_counts = collect_row_counts(df.select(as_one("x", "y")))
    assert list(id_counts.values()) == [2] * len(keys)


def test_surrogate_ids_are_unique_start_after_last_id_and_do_not_overflow(spark):
    ids = [
        row[0]
        for row in spark.range(0, 100, 1, 5).select(generate_surrogate_id(41)).collect()
    ]
    assert (len(set(ids)), min(ids)) == (100, 42)
    assert spark.range(1).select(generate_surrogate_id(2**63 - 1)).first()[0] is None


@pytest.mark.parametrize(
    ("used", "free"),
    [
        ([], FreeIdRange()),
        ([-(2**63), -1], FreeIdRange()),
        ([3, 10**15], FreeIdRange(after=10**15)),
        ([3, 9, 2**63 - 5], FreeIdRange(9, 2**63 - 5)),
    ],
)
def test_find_free_id_range_returns_largest_gap(spark, used, free):
    assert (
        find_free_id_range(create_small_dataframe(spark, zip(used), "id bigint"))
        == free
    )


@pytest.mark.parametrize("size", [0, 1, 3000])
def test_row_numbers_are_consecutive_with_many_ties(spark, size):
    rng = random.Random(size)
    rows = [(row_id, rng.choice([7, 7, rng.randrange(50)])) for row_id in range(size)]
    df = create_small_dataframe(spark, rows, "id int, score int")
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[0]))
    ranked_df = with_row_number(df, "position", [desc("score"), "id"])
    assert collect_row_counts(ranked_df) == Counter(
        (*row, position) for position, row in enumerate(sorted_rows, 1)
    )


def test_group_total_is_null_for_null_key(spark):
    df = create_small_dataframe(
        spark, [("a", 1), ("a", 2), (None, 5)], "name string, amount int"
    )
    totals_df = with_group_totals(df, F.sum("amount"), total=["name"])
    assert collect_row_counts(totals_df) == Counter(
        [("a", 1, 3), ("a", 2, 3), (None, 5, None)]
    )


def test_join_dimensions_salts_skewed_and_null_keys_and_preserves_rows(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS key"
    facts_df = spark.range(60_000).selectExpr("id", key_expr)
    dimension_df = spark.range(30_000).selectExpr("id AS key", "string(id) AS name")
    joined_df = join_dimensions(facts_df, {"key": dimension_df}, spread_by=["id"])
    assert collect_row_counts(joined_df) == collect_row_counts(
        facts_df.join(dimension_df, "key", "left")
    )
    assert (
        max(collect_row_counts(joined_df.select(spark_partition_id())).values())
        < 60_000 / 4
    )


@pytest.mark.parametrize(
    "edges",
    [
        [],
        [(node, node + 1) for node in range(300)],
        [(0, node) for node in range(1, 400)]
        + [(500, 501), (501, 500), (600, 600), (7, None)],
        [
            (random.Random(n).randrange(300), random.Random(-n - 0.5).randrange(300))
            for n in range(170)
        ],
    ],
    ids=["no edges", "long chain", "hub, repeats and loops", "random"],
)
def test_connected_components_match_reference_implementation(spark, edges):
    expected: list[set[int]] = []
    for endpoints in (set(edge) for edge in edges if len(set(edge) - {None}) == 2):
        overlapping = [component for component in expected if component & endpoints]
        expected = [
            component for component in expected if not component & endpoints
        ] + [endpoints.union(*overlapping)]

    actual: dict[int, set[int]] = {}
    labels = connected_components(
        create_small_dataframe(spark, edges, "a bigint, b bigint")
    ).collect()
    for row in labels:
        actual.setdefault(row.component, set()).add(row.node)
    assert len(labels) == sum(map(len, expected))
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))
    assert all(label in nodes for label, nodes in actual.items())


def test_constraint_checks_detect_violations(spark):
    schema = "id bigint, name string, parent_id bigint, version int"
    child_rows = [(1, "a", 9, 1), (1, None, 9, 2), (65, None, None, 2)]
    child_rows += [(-1, "a", 5, 2), (63, "b", 5, 2)]
    tables = {
        "child": create_small_dataframe(spark, child_rows, schema),
        "parent": create_small_dataframe(
            spark, [(5, "p", None, 1), (1, "p", None, 1)], schema
        ),
    }
    columns_by_table = dict.fromkeys(tables, ["name"])
    incomplete_df = constraints.count_incomplete_rows(tables, columns_by_table)
    assert collect_row_counts(incomplete_df) == Counter(
        [("child", 2, 5, 65), ("parent", 0, 2, 5)]
    )
    assert constraints.count_duplicate_ids(tables, within={}).collect() == [
        ("child", 1)
    ]
    assert constraints.count_duplicate_ids(
        tables, within={"child": "version"}
    ).isEmpty()
    duplicates_df = constraints.find_duplicate_keys(
        tables, columns_by_table, suspect="version = 2"
    )
    assert collect_row_counts(duplicates_df) == Counter(
        [("child", -1, 1, 2, 1), ("child", 1, 65, 2, 2)]
    )
    orphans_df = constraints.find_orphaned_foreign_keys(
        tables, {"child": {"parent_id": "parent"}}, tables
    )
    assert orphans_df.collect() == [("child", "parent_id", 9, 2, 1)]
