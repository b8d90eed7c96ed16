"""Calendar periods derived from a sale date."""

from pyspark.sql import Column
from pyspark.sql.functions import month, year

YEAR_MONTH_COLUMNS = ("sales_year", "sales_month")


def year_and_month(date_col: Column | str) -> tuple[Column, Column]:
    """Extract the ``sales_year`` and ``sales_month`` columns from a date."""
    return year(date_col).alias("sales_year"), month(date_col).alias("sales_month")


def month_number(date_col: Column | str) -> Column:
    """Return the number of months since year 0, so that consecutive months differ by one."""
    return year(date_col) * 12 + month(date_col) - 1
