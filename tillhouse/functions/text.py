"""Null and empty string handling. Text is otherwise never trimmed, case-folded or normalised."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, isnotnull, lit, nullif

UNKNOWN = "Unknown"


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return nullif(text, lit(""))


def coalesce_unknown(place_name: Column | str) -> Column:
    """Replace a null place name with the ``UNKNOWN`` label used in reports."""
    return coalesce(place_name, lit(UNKNOWN))


def full_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Join the non-null name parts with a space, returning an empty string if both are null."""
    return concat_ws(" ", first_name, last_name)


def all_not_null(*values: Column | str) -> Column:
    """Check that all values are non-null."""
    return reduce(and_, map(isnotnull, values))
