"""Test published report files and NoSQL exports, reading them as a downstream loader would."""

import csv
import io
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.made_up import generate_edge_case_tables, write_data_dir
from tillhouse.plans.nosql import (
    ENTITIES,
    get_latest_export_path,
    export_themes,
    marts_export_nosql,
)


def content(export_dir, store, dataset):
    part_files = (export_dir / f"store={store}" / f"dataset={dataset}").glob("part-*")
    return b"".join(file.read_bytes() for file in part_files)


def index_by_key(entity_name, rows):
    """Map each row's entity key to its non-null column values."""
    return {
        ":".join(str(row[column]) for column in ENTITIES[entity_name].key): {
            column: value for column, value in row.items() if value is not None
        }
        for row in rows
    }


def cast_to_expected_types(expected, raw_values):
    return {
        column: type(expected[column])(value) for column, value in raw_values.items()
    }


def test_empty_warehouse_exports_no_records(spark, empty_dir):
    assert {row[2:] for row in marts_export_nosql(spark, empty_dir).collect()} == {
        (0, 0)
    }
