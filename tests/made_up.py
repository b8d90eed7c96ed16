"""Helpers for building small test datasets. All names, addresses and amounts are synthetic."""

import random
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.model.records import DATE_COLUMNS, NUMBER_TYPES, RECORD_COLUMNS
from tillhouse.model.tables import TABLES

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(14,2)": pa.decimal128(14, 2),
    "decimal(12,3)": pa.decimal128(12, 3),
    "decimal(4,2)": pa.decimal128(4, 2),
}

_RAW_COLUMN_TYPES = dict.fromkeys(RECORD_COLUMNS, "string")
_TABLE_SCHEMAS = {
    "flat_sales": _RAW_COLUMN_TYPES,
    "staged_batches": {"batch_no": "int", "received_at": "timestamp_ntz"}
    | _RAW_COLUMN_TYPES
    | NUMBER_TYPES,
    "sale_files": {"file_name": "string", "content": "string"},
    "wh_lookup": {
        "id": "bigint",
        "dim_name": "string",
        "name": "string",
        "type_name": "string",
        "country_id": "bigint",
        "pet_breed_id": "bigint",
    },
    **{
        f"wh_{name.removesuffix('_sales')}": {"id": "bigint", **TABLES[name].columns}
        for name in "fact_sales product customer seller store supplier city country".split()
    },
}


def write_table(path, table_name, rows):
    """Write dict rows to Parquet using the input table's schema. Missing columns are null."""
    schema = pa.schema(
        {
            column: _ARROW_TYPES[dtype]
            for column, dtype in _TABLE_SCHEMAS[table_name].items()
        }
    )
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)
    return str(path)


def write_data_dir(data_dir, **tables):
    """Write all input tables to a directory. Tables that are not provided are written empty."""
    data_dir.mkdir(exist_ok=True)
    for table_name in _TABLE_SCHEMAS:
        write_table(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(data_dir)


def make_raw_record(**overrides):
    """Build a valid raw sale record, then apply any field overrides."""
    placeholders = {name: name.replace("_", " ") for name in RECORD_COLUMNS}
    defaults = dict.fromkeys(NUMBER_TYPES, "1") | dict.fromkeys(
        DATE_COLUMNS, "1/2/2024"
    )
    return placeholders | defaults | overrides


def make_staged_record(batch_no=1, **overrides):
    """Build a valid typed sale record with batch metadata, then apply any field overrides."""
    batch_metadata = {"batch_no": batch_no, "received_at": datetime(2024, 2, 1)}
    return (
        make_raw_record() | dict.fromkeys(NUMBER_TYPES, 1) | batch_metadata | overrides
    )


def facts(*row_overrides):
    """Build fact rows with consecutive IDs, applying each dict of overrides to a default row."""
    defaults = dict.fromkeys(TABLES["fact_sales"].columns, 1) | {
        "sale_date": date(2023, 1, 1)
    }
    return [
        {"id": row_id, **defaults, **overrides}
        for row_id, overrides in enumerate(row_overrides, 1)
    ]


def generate_edge_case_tables(seed):
    """Generate low-cardinality input tables with many ties, duplicates, nulls and orphaned rows."""
    rng = random.Random(seed)
    texts = [
        "a",
        "a",
        "a",
        "b",
        "b",
        "",
        " ",
        "A",
        "Unknown",
        "é",
        "e\u0301",
        "\uffee",
        "🐾",
    ]
    dates = ["1/2/2024", "01/02/2024", "12/31/2022", "2/29/2024", "3/1/2023"] * 4
    dates += ["2/30/2024", "1/2/24", "2024-01-02", ""]
    integers = ["1", "2", "3", "9", "10", "01", " 2 ", "+3", "-1", "0"] * 3 + [
        "1.5",
        "",
        "n/a",
    ]
    decimals = ["1.005", "9.5", "10.01", "-2", "0", " 3.25", "1e1", ".5"] * 3
    decimals += ["1,5", "$2", "1e20"]
    amounts = [
        Decimal(text)
        for text in ("10.00", "10.01", "10.02", "-10.01", "0", "0.01", "4.9")
    ]
    values_by_type = {
        "string": texts,
        "int": [-1, 0, 1, 2, 9, 10],
        "bigint": range(1, 24),
        "date": [date(y, m, 28) for y in (2021, 2022, 2024) for m in (1, 2, 5, 12)],
    }

    def sample(values, required=False):
        return None if not required and rng.random() < 0.08 else rng.choice(values)

    def make_source_row(get_numeric_values):
        row = {name: sample(texts) for name in RECORD_COLUMNS}
        row |= {name: sample(dates) for name in DATE_COLUMNS} | {
            "product_name": sample(texts, True)
        }
        row |= {
            name: sample(texts[:6])
            for name in RECORD_COLUMNS
            if name.startswith("store_")
        }
        return row | {
            name: sample(get_numeric_values(dtype))
            for name, dtype in NUMBER_TYPES.items()
        }

    def add_duplicates(rows):
        near_duplicates = [
            row | {rng.choice(RECORD_COLUMNS[1:15]): None} for row in rows[:40]
        ]
        return [*rows, *rows[:20], *near_duplicates]

    def make_warehouse_rows(table_name, count, required=(), values=texts):
        choices = values_by_type | {"string": values}
        columns = {
            column: choices.get(dtype, amounts)
            for column, dtype in _TABLE_SCHEMAS[table_name].items()
        }
        return [
            {column: sample(columns[column], column in required) for column in columns}
            | {"id": n}
            for n in range(1, count + 1)
        ]

    raw = [
        make_source_row(lambda dtype: decimals if "decimal" in dtype else integers)
        for _ in range(300)
    ]
    staged = [
        make_source_row(lambda dtype: values_by_type.get(dtype, amounts))
        | {
            "batch_no": rng.choice([-1, 2, 3, 10]),
            "received_at": datetime(2024, 1, 2, n % 24),
        }
        for n in range(300)
    ]
    staged.append(make_staged_record(3, id=None, sale_product_id=99, product_name=None))
    staged.append(
        make_staged_record(
            7, sale_date=None, sale_product_id=None, sale_customer_id=None
        )
    )

    dimensions = [
        name
        for name in TABLES
        if f"wh_{name}" not in _TABLE_SCHEMAS and name != "fact_sales"
    ]
    lookups = make_warehouse_rows("wh_lookup", 21, ["name"])
    cities = make_warehouse_rows("wh_city", 21, ["name", "country_id"], texts[:5])
    stores = make_warehouse_rows("wh_store", 16, values=texts[:5])
    sales = make_warehouse_rows("wh_fact", 200, TABLES["fact_sales"].required)
    return {
        "flat_sales": add_duplicates(raw),
        "staged_batches": add_duplicates(staged),
        "wh_fact": sales
        + [row | {"id": 1000 + n} for n, row in enumerate(sales[:10] * 2)],
        "wh_product": make_warehouse_rows("wh_product", 20, ["name"]),
        "wh_customer": make_warehouse_rows("wh_customer", 20),
        "wh_seller": make_warehouse_rows("wh_seller", 30)[5:],
        "wh_store": stores + [row | {"id": 16 + row["id"]} for row in stores[:4]],
        "wh_supplier": make_warehouse_rows("wh_supplier", 20, ["name"]),
        "wh_city": [
            row
            | {
                "country_id": sample([1, 1, 2, 99], True),
                "state_id": sample([None, None, 1, 2, 99]),
            }
            for row in cities
        ],
        "wh_country": [
            {"id": n, "name": name} for n, name in enumerate(["a", "b", "Unknown"], 1)
        ],
        "wh_lookup": [row | {"dim_name": rng.choice(dimensions)} for row in lookups],
    }
