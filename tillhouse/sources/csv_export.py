"""Strict reader and writer for CSV exports of sale records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from tillhouse.sources.csv_files import WHOLE_FILE_BYTES, CsvFiles
from tillhouse.sources.csv_grammar import OK

# Write a header, escape quotes by doubling them, and preserve whitespace in values. Only a quote
# escapes a quote; by default, Spark would also treat NUL as an escape character.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class BadExport(ValueError):
    """Raised when a CSV export does not match the sale record schema."""


def read_export(
    spark: SparkSession, source: str, max_bytes: int = WHOLE_FILE_BYTES
) -> DataFrame:
    """Read a CSV file, folder or glob pattern as 50 string columns; empty fields become null.

    Columns are mapped by each file's own header. All files are validated before any record is
    returned: a header without exactly the 50 names, or a record with too few or too many fields,
    fails the read. Files larger than ``max_bytes`` are split across tasks, with the same result.
    """
    validation_df, records_df = CsvFiles(spark, source).read(
        max_bytes, all_or_none=True
    )
    failure = when(col("status") != OK, struct("*"))
    n_files, first_failure = validation_df.agg(count("*"), F.min(failure)).first()
    if first_failure:
        raise BadExport(f"unsound file: {first_failure.asDict()}")
    if not n_files:
        raise BadExport(f"no file with a header in {source}")
    return records_df.drop("file_name")


def write_export(df: DataFrame, target: str, header: bool = True) -> None:
    """Write ``df`` to a new folder as CSV files compatible with :func:`read_export`.

    With ``header=False``, the part files are meant to be concatenated after a single header.
    """
    df.write.options(**_CSV_OPTIONS).csv(target, header=header)
