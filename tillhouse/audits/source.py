"""Profiling of source records, and checks for data that a load would discard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    length,
    lit,
    when,
)

from tillhouse.functions.parsing import parse_as, with_parsed_columns
from tillhouse.model.records import (
    RECORD_COLUMNS,
    SALE_REQUIRED_COLUMNS,
    VALUE_TYPES,
    columns_with_prefix,
)
from tillhouse.sources.csv_files import validate_file_contents
from tillhouse.sources.csv_grammar import VALIDATION_COLUMNS
from tillhouse.sources.frames import create_small_dataframe
from tillhouse.sources.inputs import (
    read_flat_sales,
    read_sale_files,
    read_staged_batches,
)

# A batch can be rejected for a missing product name; the others are required for a valid sale.
_REQUIRED_BATCH_COLUMNS = ("product_name", *SALE_REQUIRED_COLUMNS)

# The record columns that should be functionally dependent on each entity's id.
_ENTITY_ATTRIBUTES = {
    "customer": columns_with_prefix("customer_"),
    "seller": columns_with_prefix("seller_"),
    "product": columns_with_prefix("product_", "pet_category", "supplier_name"),
}


def profile_columns(records: DataFrame) -> DataFrame:
    """Return the null, empty, distinct and unparseable counts and max length of each raw column.

    A single scan computes value counts for all columns. The metrics are derived from those counts,
    so each distinct value is measured and parsed only once.
    """
    cells = records.selectExpr(
        f"posexplode(array({', '.join(RECORD_COLUMNS)})) AS (place, value)"
    )
    value_counts = cells.groupBy("place", "value").agg(count("*").alias("times"))
    value = col("value")
    is_unparseable = lit(False)
    for dtype in sorted(set(VALUE_TYPES.values())):
        positions = [
            i for i, name in enumerate(RECORD_COLUMNS) if VALUE_TYPES.get(name) == dtype
        ]
        is_unparseable |= col("place").isin(positions) & parse_as(value, dtype).isNull()
    stats_df = value_counts.groupBy("place").agg(
        F.sum(when(value.isNull(), col("times"))).alias("null_count"),
        F.sum(when(value == "", col("times"))).alias("empty_count"),
        count(value).alias("distinct_count"),
        F.max(length(value)).alias("max_length"),
        F.sum(when(value.isNotNull() & is_unparseable, col("times"))).alias(
            "unreadable"
        ),
    )
    columns_df = create_small_dataframe(
        records.sparkSession,
        [
            (position, name, name in VALUE_TYPES)
            for position, name in enumerate(RECORD_COLUMNS)
        ],
        "place int, column_name string, is_parsed boolean",
    )
    count_cols = ["null_count", "empty_count", "distinct_count"]
    return (
        columns_df.join(stats_df, "place", "left")
        .fillna(0, [*count_cols, "unreadable"])
        .selectExpr(
            "column_name",
            *count_cols,
            "max_length",
            "if(is_parsed, unreadable, NULL) unreadable_count",
        )
    )


def count_attribute_conflicts(records: DataFrame) -> DataFrame:
    """Count the ids with conflicting values for each entity and attribute.

    Also reports the maximum number of distinct values for any one id. A load keeps only the first
    record per id, so all other values are discarded.
    """
    pairs = [
        (entity, name) for entity, names in _ENTITY_ATTRIBUTES.items() for name in names
    ]
    stack_args = ", ".join(
        f"{i}, sale_{entity}_id, {name}" for i, (entity, name) in enumerate(pairs)
    )
    cells = with_parsed_columns(
        records, [f"sale_{entity}_id" for entity in _ENTITY_ATTRIBUTES]
    ).selectExpr(f"stack({len(pairs)}, {stack_args}) AS (place, member, value)")
    stats_df = (
        cells.dropna(subset="member")
        .groupBy("place", "member")
        .agg(count_distinct("value").alias("variants"))
        .groupBy("place")
        .agg(
            count("*").alias("members"),
            count_if(col("variants") > 1).alias("conflicting_members"),
            F.max("variants").alias("max_values"),
        )
    )
    attributes_df = create_small_dataframe(
        records.sparkSession,
        [(position, *pair) for position, pair in enumerate(pairs)],
        "place int, entity string, column_name string",
    )
    return attributes_df.join(stats_df, "place", "left").drop("place").fillna(0)


def count_missing_values(batches: DataFrame) -> DataFrame:
    """Count nulls per batch and required column. Unparseable dates count as null."""
    null_counts = (
        expr(f"count_if({name} IS NULL) AS {name}") for name in _REQUIRED_BATCH_COLUMNS
    )
    return (
        with_parsed_columns(batches, _REQUIRED_BATCH_COLUMNS)
        .groupBy("batch_no")
        .agg(count("*").alias("total_rows"), *null_counts)
        .unpivot(
            ["batch_no", "total_rows"],
            list(_REQUIRED_BATCH_COLUMNS),
            "column_name",
            "null_rows",
        )
        .select("batch_no", "column_name", "total_rows", "null_rows")
    )


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the 50 raw columns of the records in a data directory."""
    return profile_columns(read_flat_sales(spark, data_dir))


def source_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which raw columns are functionally dependent on the customer, seller or product id."""
    return count_attribute_conflicts(read_flat_sales(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing required values in each staged batch of a data directory."""
    return count_missing_values(read_staged_batches(spark, data_dir))


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the CSV files that would fail a strict load, and the first malformed record in each."""
    return validate_file_contents(read_sale_files(spark, data_dir)).select(
        *VALIDATION_COLUMNS
    )
