"""Parsers for numbers and dates in raw text. Invalid input yields null and never fails a job.

Spark's casts accept input that is invalid in an export, such as control characters around a number
or non-ASCII digits, so each parser first validates the text against a regex.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_to_date, when

from tillhouse.model.records import VALUE_TYPES

_MANTISSA_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_INTEGER_PATTERN = r"\A\s*+[+-]?\d++\s*+\z"
_PLAIN_DECIMAL_PATTERN = rf"\A\s*+{_MANTISSA_PATTERN}\s*+\z"
_SCIENTIFIC_DECIMAL_PATTERN = rf"\A\s*+{_MANTISSA_PATTERN}[eE][+-]?\d++\s*+\z"
_DATE_PATTERN = r"\A\d{1,2}/\d{1,2}/(?!0000)\d{4}\z"

# Below this magnitude, a number rounds to zero in every decimal type.
_UNDERFLOW_THRESHOLD = 1e-40


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse an integer with an optional sign and surrounding whitespace: ``' +07 '`` gives 7."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def parse_decimal(text: Column, data_type: str) -> Column:
    """Parse a number with an optional fraction and exponent, rounding half away from zero."""
    parsed = text.try_cast(data_type)
    # Casting '1e-999999999' directly would expand it to a billion digits.
    zero_on_underflow = when(
        F.abs(text.try_cast("double")) < _UNDERFLOW_THRESHOLD, lit(0).cast(data_type)
    )
    return when(text.rlike(_PLAIN_DECIMAL_PATTERN), parsed).when(
        text.rlike(_SCIENTIFIC_DECIMAL_PATTERN), zero_on_underflow.otherwise(parsed)
    )


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in month/day/year format, with or without zero padding."""
    return when(text.rlike(_DATE_PATTERN), try_to_date(text, "M/d/yyyy"))


def parse_as(text: Column, data_type: str) -> Column:
    """Parse text as ``data_type``, which is an integer, decimal or date type."""
    if data_type == "date":
        return parse_date(text)
    return (
        parse_decimal(text, data_type)
        if data_type.startswith("decimal")
        else parse_integer(text, data_type)
    )


def parse_record_columns(
    records: DataFrame, columns: Iterable[str]
) -> dict[str, Column]:
    """Return a typed expression for each given column, whether ``records`` is raw or typed."""
    unparsed_cols = {
        name
        for name, data_type in records.dtypes
        if data_type == "string" and name in VALUE_TYPES
    }
    return {
        name: (
            parse_as(col(name), VALUE_TYPES[name])
            if name in unparsed_cols
            else col(name)
        )
        for name in columns
    }


def with_parsed_columns(records: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace the numeric and date columns among ``columns`` with their parsed values."""
    parsed_cols = parse_record_columns(
        records, (name for name in columns if name in VALUE_TYPES)
    )
    return records.withColumns(parsed_cols) if parsed_cols else records
