"""CSV parsing rules as column expressions, shared by all readers regardless of file size.

Fields are comma-delimited, LF or CRLF ends a record, and empty lines are skipped. A quote at the
start of a field opens a quoted value, which may contain commas, line breaks and doubled quotes, and
runs to the end of the text if unclosed. A quote anywhere else is literal, as in ``12" bowl``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    col,
    concat,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    substr,
    transform,
    when,
)

from tillhouse.model.records import RECORD_COLUMNS

OK = "ok"
MALFORMED = "malformed"
BAD_HEADER = "bad_header"

VALIDATION_COLUMNS = (
    "file_name",
    "status",
    "records",
    "bad_records",
    "first_bad_record",
)

EXPECTED_DELIMITER_COUNT = len(RECORD_COLUMNS) - 1

# Possessive quantifiers keep matching linear in time and avoid stack overflows on long values.
_QUOTED_PATTERN = r'"(?<![^,\n]")(?:[^"]++|"")*+"?'
_RECORD_PATTERN = rf'(?!\r\z)(?:[^"\r\n]++|{_QUOTED_PATTERN}|"|\r(?!\n))++'
_FIELD_PATTERN = rf",((?:{_QUOTED_PATTERN})?+[^,]*+)"


def strip_bom(text: Column) -> Column:
    """A file's text without the byte order mark that spreadsheets start it with."""
    return when(text.startswith("\ufeff"), substr(text, lit(2))).otherwise(text)


def records(text: Column | str) -> Column:
    """Split text into an array of records, including the header, without line terminators."""
    return regexp_extract_all(text, lit(_RECORD_PATTERN), 0)


def mask_quoted_values(text: Column | str) -> Column:
    """Replace each quoted value with a single placeholder character."""
    return regexp_replace(text, _QUOTED_PATTERN, "_")


def count_delimiters(masked_text: Column | str) -> Column:
    """Count the field delimiters in each record. Quoted values must already be masked."""
    lines = array_remove(array_remove(split(masked_text, "\n"), ""), "\r")
    return transform(
        lines, lambda line: octet_length(line) - octet_length(replace(line, lit(",")))
    )


def parse_header(text: Column | str) -> Column:
    """Parse the first record into an array of column names."""
    return _values(regexp_extract(text, _RECORD_PATTERN, 0))


def with_validation_status(files_df: DataFrame) -> DataFrame:
    """Add ``status`` and ``places`` based on each file's ``header`` and record counts.

    A header must contain exactly the 50 column names, in any order; ``places`` holds each column's
    index in the header. Counts are set to null when the header is invalid.
    """
    expected_names = split(lit(",".join(RECORD_COLUMNS)), ",")
    has_valid_header = sort_array("header") == sort_array(expected_names)
    status = when(
        has_valid_header, when(col("bad_records") > 0, MALFORMED).otherwise(OK)
    )
    column_indices = transform(
        expected_names, lambda name: array_position("header", name) - 1
    )
    return files_df.withColumns(
        {
            "status": status.otherwise(BAD_HEADER),
            "places": column_indices.cast("array<int>"),
            **{
                column: when(has_valid_header, col(column).cast("bigint"))
                for column in VALIDATION_COLUMNS[2:]
            },
        }
    )


def parse_records(df: DataFrame) -> DataFrame:
    """Parse each valid ``record`` into 50 string columns using the indices in ``places``.

    ``file_name`` is retained. Empty fields become null; all other values are preserved.
    """

    def reorder_fields(values: Column) -> Column:
        return transform("places", lambda index: values[index])

    # Passing the split record as a lambda argument parses it once rather than once per column. Index
    # lookups in the final projection would make its generated code too large for the JVM to compile.
    fields = transform(array(_values(col("record"))), reorder_fields)[0]
    column_exprs = (
        f"get(fields, {index}) AS {name}" for index, name in enumerate(RECORD_COLUMNS)
    )
    return df.withColumn("fields", fields).selectExpr("file_name", *column_exprs)


def _values(record: Column) -> Column:
    def parse_field(field: Column) -> Column:
        unquoted = when(
            field.startswith('"'), regexp_replace(field, r'\A"|"\z|"(")', "$1")
        )
        return when(~field.isin("", '""', '"'), unquoted.otherwise(field))

    return transform(
        regexp_extract_all(concat(lit(","), record), lit(_FIELD_PATTERN)), parse_field
    )
