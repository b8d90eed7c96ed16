"""Extract denormalized rows for each warehouse table from flat sales records.

Records may be raw or typed, and may span any number of batches identified by ``batch_no``.
The result is the same as applying the batches sequentially in ascending order: the earliest
batch takes precedence for insert-only dimensions, and the latest for upserted dimensions.
Within a batch, ties are broken by the lowest ``id``, then by the lowest column values.
Records rejected as sales still contribute dimension members.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from tillhouse.functions.parsing import parse_record_columns, with_parsed_columns
from tillhouse.functions.text import all_not_null, null_if_empty
from tillhouse.model.records import (
    CUSTOMER_COLUMNS,
    PRODUCT_COLUMNS,
    SALE_REQUIRED_COLUMNS,
    SELLER_COLUMNS,
    STORE_COLUMNS,
    SUPPLIER_COLUMNS,
    SUPPLIER_KEY_COLUMNS,
)
from tillhouse.model.tables import LOOKUP_TABLES, PRODUCT_LABELS
from tillhouse.operators.merging import first_row_per_key
from tillhouse.warehouse.identity import natural_key

# Maps source record columns to sales output columns.
_SALE_COLUMNS = {
    "sale_date": "sale_date",
    "sale_customer_id": "customer_id",
    "sale_seller_id": "seller_id",
    "sale_product_id": "product_id",
    "store_name": "store_name",
    "store_location": "store_location",
    "store_city": "store_city",
    "store_state": "store_state",
    "store_country": "store_country",
    "sale_quantity": "quantity",
    "sale_total_price": "total_price",
    "product_price": "unit_price",
}

# Source columns for each name-only lookup table.
_NAME_SOURCES = {
    "country": (
        "customer_country",
        "seller_country",
        "store_country",
        "supplier_country",
    ),
    **{label: (label,) for label in PRODUCT_LABELS},
}


def extract_members(
    table: str, records: DataFrame, per_batch: bool = False
) -> DataFrame:
    """Return one row per member of ``table`` in the records, with its source ``batch_no``.

    With ``per_batch``, upserted dimensions return one row per member for each batch it appears in.
    """
    records = _with_batch_no(records)
    if table in LOOKUP_TABLES:
        return extract_distinct_names(records, [table]).drop("table_name")
    if table in _INSERT_ONLY_EXTRACTORS:
        return _INSERT_ONLY_EXTRACTORS[table](records)
    columns, to_dimension = _UPSERT_DIMENSIONS[table]
    return to_dimension(
        get_latest_records(records, f"sale_{table}_id", columns, per_batch)
    )


def extract_distinct_names(records: DataFrame, tables: Sequence[str]) -> DataFrame:
    """Extract distinct names for several lookup tables in one scan, tagged by ``table_name``."""
    stack_args = [
        f"{i}, {column}"
        for i, table in enumerate(tables)
        for column in _NAME_SOURCES[table]
    ]
    stack_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (place, name)"
    table_name = lit(list(tables))[col("place")].alias("table_name")
    return _select_distinct_candidates(_with_batch_no(records), stack_expr).select(
        table_name, "name", "batch_no"
    )


def sales(records: DataFrame, keep: Sequence[str] = ("batch_no",)) -> DataFrame:
    """Return one typed row per valid sales record, passing through the columns in ``keep``."""
    parsed_columns = parse_record_columns(records, _SALE_COLUMNS) | {
        "store_state": null_if_empty("store_state")
    }
    sale_struct = struct(
        *(parsed_columns[source].alias(name) for source, name in _SALE_COLUMNS.items())
    )
    # The generator blocks predicate pushdown, which would otherwise parse every value twice.
    parsed_df = records.select(*keep, inline(array(sale_struct)))
    return parsed_df.dropna(
        subset=[_SALE_COLUMNS[name] for name in SALE_REQUIRED_COLUMNS]
    )


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return invalid sales records as is, listing missing or unparseable columns in ``reasons``."""
    parsed_columns = parse_record_columns(records, SALE_REQUIRED_COLUMNS)
    reasons = concat_ws(
        ",", *(when(value.isNull(), name) for name, value in parsed_columns.items())
    )
    return records.withColumn("reasons", reasons).filter("reasons != ''")


def get_latest_records(
    records: DataFrame, id_column: str, columns: Sequence[str], per_batch: bool = False
) -> DataFrame:
    """Return the first record of each id's latest batch, keeping only the key and sort columns.

    The output is also valid input, so it can be stored and deduplicated against later records.
    """
    candidates_df = with_parsed_columns(records, ["id", id_column]).dropna(
        subset=id_column
    )
    if per_batch:
        return first_row_per_key(
            candidates_df, [id_column, "batch_no"], ["id", *columns]
        )
    sortable_df = candidates_df.withColumn(
        "latest_first", -col("batch_no").cast("bigint")
    )
    order_by = ["latest_first", "batch_no", "id", *columns]
    return first_row_per_key(sortable_df, [id_column], order_by).drop("latest_first")


def as_customers(winners: DataFrame) -> DataFrame:
    """Convert deduplicated records to customers, nulling pets that lack a name, type or breed."""
    pet_columns = ("pet_name", "pet_type", "pet_breed")
    return _to_entity(winners, "customer", CUSTOMER_COLUMNS).withColumns(
        {
            "postal_code": null_if_empty("postal_code"),
            **_null_unless(all_not_null(*pet_columns), *pet_columns),
        }
    )


def _with_batch_no(records: DataFrame) -> DataFrame:
    if "batch_no" in records.columns:
        return records
    return records.withColumn("batch_no", lit(None).cast("int"))


def _null_unless(condition: Column, *columns: str) -> dict[str, Column]:
    return {name: when(condition, col(name)) for name in columns}


def _strip_column_prefix(df: DataFrame, entity: str) -> DataFrame:
    return df.toDF(*(name.removeprefix(f"{entity}_") for name in df.columns))


def _to_entity(winners: DataFrame, entity: str, columns: Sequence[str]) -> DataFrame:
    id_column = f"sale_{entity}_id"
    passthrough_columns = [
        name for name in winners.columns if name not in (id_column, "id", *columns)
    ]
    entity_df = winners.selectExpr(f"{id_column} AS id", *columns, *passthrough_columns)
    return _strip_column_prefix(with_parsed_columns(entity_df, columns), entity)


def _select_distinct_candidates(
    records: DataFrame, *exprs: str, optional: str = ""
) -> DataFrame:
    """Select distinct values of the SQL ``exprs``, dropping rows with a null required column."""
    selected_df = records.selectExpr(*exprs, "batch_no")
    key_columns = selected_df.columns[:-1]
    complete_df = selected_df.dropna(
        subset=[name for name in key_columns if name != optional]
    )
    return complete_df.groupBy(*key_columns).agg(F.min("batch_no").alias("batch_no"))


def _extract_states(records: DataFrame) -> DataFrame:
    return _select_distinct_candidates(
        records, "nullif(store_state, '') AS name", "store_country AS country"
    )


def _extract_cities(records: DataFrame) -> DataFrame:
    store_args = "store_city, nullif(store_state, ''), store_country"
    supplier_args = "supplier_city, NULL, supplier_country"
    stack_expr = f"stack(2, {store_args}, {supplier_args}) AS (name, state, country)"
    return _select_distinct_candidates(records, stack_expr, optional="state")


_BREED_EXPRS = ("customer_pet_type AS type_name", "customer_pet_breed AS breed_name")


def _extract_pet_breeds(records: DataFrame) -> DataFrame:
    return _select_distinct_candidates(records, *_BREED_EXPRS)


def _extract_pets(records: DataFrame) -> DataFrame:
    return _select_distinct_candidates(
        records, "customer_pet_name AS name", *_BREED_EXPRS
    )


def _suppliers(records: DataFrame) -> DataFrame:
    candidates_df = with_parsed_columns(records.dropna(subset="supplier_name"), ["id"])
    non_key_columns = [
        name for name in SUPPLIER_COLUMNS if name not in SUPPLIER_KEY_COLUMNS
    ]
    deduped_df = first_row_per_key(
        candidates_df, SUPPLIER_KEY_COLUMNS, ["batch_no", "id", *non_key_columns]
    )
    has_location = all_not_null("city", "country")
    return _strip_column_prefix(deduped_df.drop("id"), "supplier").withColumns(
        _null_unless(has_location, "city", "country")
    )


def _extract_stores(records: DataFrame) -> DataFrame:
    key_columns = (
        "store_name",
        "store_location",
        "store_city",
        "known_state",
        "store_country",
    )
    candidates_df = (
        with_parsed_columns(records.dropna(subset="store_name"), ["id"])
        .withColumn("known_state", null_if_empty("store_state"))
        .withColumn("key", natural_key("store", key_columns).text)
    )
    deduped_df = first_row_per_key(
        candidates_df, ["key"], ["batch_no", "id", *STORE_COLUMNS]
    )
    return (
        _strip_column_prefix(deduped_df.drop("key", "id"), "store")
        .withColumn("state", null_if_empty("state"))
        .withColumns(_null_unless(isnotnull("country"), "city", "state"))
    )


def _to_products(winners: DataFrame) -> DataFrame:
    return _to_entity(winners, "product", PRODUCT_COLUMNS).withColumns(
        _null_unless(isnotnull("supplier_name"), "supplier_email", "supplier_phone")
    )


def _to_sellers(winners: DataFrame) -> DataFrame:
    sellers_df = _to_entity(winners, "seller", SELLER_COLUMNS)
    return sellers_df.withColumn("postal_code", null_if_empty("postal_code"))


_UPSERT_DIMENSIONS = {
    "product": (PRODUCT_COLUMNS, _to_products),
    "customer": (CUSTOMER_COLUMNS, as_customers),
    "seller": (SELLER_COLUMNS, _to_sellers),
}

_INSERT_ONLY_EXTRACTORS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "state": _extract_states,
    "city": _extract_cities,
    "supplier": _suppliers,
    "pet_breed": _extract_pet_breeds,
    "pet": _extract_pets,
    "store": _extract_stores,
    "fact_sales": sales,
}
