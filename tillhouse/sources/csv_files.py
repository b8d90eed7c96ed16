"""Reader for untrusted CSV files. Each file is validated and accepted or rejected as a whole.

Spark's CSV source applies one header and one line separator to all files, reads a multiline file
in a single task, and cannot report the position of a malformed record. Files are therefore read as
text and parsed by :mod:`tillhouse.sources.csv_grammar`. A file's size only determines whether it
is read by one task or split across several.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, posexplode_outer, transform

from tillhouse.settings import overriding
from tillhouse.sources import csv_grammar
from tillhouse.sources.csv_chunks import read_in_chunks
from tillhouse.sources.csv_grammar import (
    BAD_HEADER,
    OK,
    EXPECTED_DELIMITER_COUNT,
    VALIDATION_COLUMNS,
)
from tillhouse.sources.filesystem import Folder, list_input_files
from tillhouse.sources.frames import create_small_dataframe
from tillhouse.sources.scratch import materialize

# Spark ignores files whose names start with an underscore or a dot.
HIDDEN_NAME = "hidden_name"

# Maximum size of a file that a single task loads into memory.
WHOLE_FILE_BYTES = 32 * 2**20

_PATH = "_metadata.file_path AS file_name"
_SIZE = "_metadata.file_size"
_COMPRESSION_SUFFIXES = ("bz2", "deflate", "gz", "lz4", "snappy", "zst")
_IS_COMPRESSED = f"_metadata.file_name RLIKE '[.]({'|'.join(_COMPRESSION_SUFFIXES)})$'"
_TINY_FILE_BYTES = 64 * 2**10
_TINY_FILES_PER_TASK = 1000

# With the default open cost, Spark would not split a file of a few megabytes across all cores.
_SMALL_FILE_CONF = {"spark.sql.files.openCostInBytes": _TINY_FILE_BYTES}


class CsvReadResult(NamedTuple):
    """Per-file validation results, and valid files' records (``file_name`` and 50 string columns).

    Each result has a ``status``, counts of ``records`` and ``bad_records`` (those without 50
    fields), and the position of the first bad record. Positions are 1-based and exclude the header.
    """

    verdicts: DataFrame
    records: DataFrame


def validate_file_contents(files_df: DataFrame) -> DataFrame:
    """Validate CSV files given as rows of ``file_name`` and the file's full ``content``."""
    text_df = files_df.select(
        "file_name", csv_grammar.strip_bom(col("content")).alias("text")
    )
    comma_counts = csv_grammar.count_delimiters(csv_grammar.mask_quoted_values("text"))
    derived_columns = {
        "header": csv_grammar.parse_header("text"),
        "faults": transform(
            comma_counts, lambda count: count != EXPECTED_DELIMITER_COUNT
        ),
    }
    counts_df = text_df.withColumns(derived_columns).selectExpr(
        "*",
        "size(faults) - 1 AS records",
        "size(array_remove(faults, false)) AS bad_records",
        "nullif(array_position(faults, true), 0) - 1 AS first_bad_record",
    )
    return csv_grammar.with_validation_status(counts_df)


class CsvFiles:
    """CSV files in a folder or glob pattern, listed once without reading their contents."""

    def __init__(self, spark: SparkSession, source: str):
        self._spark, self._source = spark, source
        self._files = spark.read.format("binaryFile").load(source)
        self._cores = spark.sparkContext.defaultParallelism

    def listed(self) -> DataFrame:
        """List every ``file_name`` with the fallback ``status`` to use if the scan skips it.

        Scans skip empty files and CSV files that Spark treats as hidden.
        """
        visible_df = list_input_files(self._files).select(
            _extract_file_name("uri"), lit(BAD_HEADER).alias("status")
        )
        extensions = ",".join(
            ["csv", "CSV", *(f"csv.{suffix}" for suffix in _COMPRESSION_SUFFIXES)]
        )
        hidden_names = Folder(self._spark, self._source).names_like(
            f"[_.]*.{{{extensions}}}"
        )
        hidden_rows = [(name, HIDDEN_NAME) for name in hidden_names]
        return visible_df.union(
            create_small_dataframe(
                self._spark, hidden_rows, "file_name string, status string"
            )
        )

    def read(
        self,
        max_bytes: int = WHOLE_FILE_BYTES,
        skipped: DataFrame | None = None,
        all_or_none: bool = False,
    ) -> CsvReadResult:
        """Read all non-empty files, except those with a ``file_name`` in ``skipped``.

        Files larger than ``max_bytes`` are split across tasks. Each file is read once, so validation
        and parsing see the same snapshot even if it changes. With ``all_or_none``, small files are
        read twice instead, and their records may be used only if every file passes validation.
        """

        def exclude_skipped_files(df: DataFrame) -> DataFrame:
            named_df = df.withColumn("file_name", _extract_file_name("file_name"))
            return (
                named_df
                if skipped is None
                else named_df.join(skipped, "file_name", "left_anti")
            )

        is_large = f"({_SIZE} > {max_bytes} OR {_IS_COMPRESSED})"
        is_tiny = f"{_SIZE} <= {_TINY_FILE_BYTES}"
        metadata_df = self._files.select("_metadata").coalesce(self._cores)
        size_predicates = (is_large, is_tiny, f"NOT ({is_large} OR {is_tiny})")
        n_large, n_tiny, n_medium = metadata_df.selectExpr(
            [f"count_if({p})" for p in size_predicates]
        ).first()

        small_df = self._files.filter(f"NOT {is_large}")
        columns = (_PATH, "string(content) AS content")
        # By default, Spark packs only a few dozen files into a partition, however small they are.
        n_partitions = max(self._cores, n_tiny // _TINY_FILES_PER_TASK)
        text_df = small_df.filter(f"NOT {is_tiny}").selectExpr(*columns)
        text_df = exclude_skipped_files(
            text_df.union(
                small_df.filter(is_tiny).selectExpr(*columns).coalesce(n_partitions)
            )
        )
        validation_df = validate_file_contents(text_df).select(
            *VALIDATION_COLUMNS, "places", "text"
        )
        validation_df = validation_df if all_or_none else materialize(validation_df)
        valid_df = (
            validation_df if all_or_none else validation_df.filter(col("status") == OK)
        )
        exploded_records = posexplode_outer(csv_grammar.records("text")).alias(
            "position", "record"
        )
        records_df = valid_df.select("file_name", "places", exploded_records).filter(
            "position > 0"
        )
        if 0 < 2 * n_medium <= self._cores and not n_tiny:
            # Repartition, as so few files would leave most cores idle here and in the downstream load.
            records_df = records_df.repartition(self._cores, "file_name", "position")
        small_result = CsvReadResult(
            validation_df.select(*VALIDATION_COLUMNS),
            csv_grammar.parse_records(records_df),
        )
        if not n_large:
            return small_result

        with overriding(self._spark, _SMALL_FILE_CONF):
            large_result = read_in_chunks(self._lines(is_large))
        return CsvReadResult(
            *(
                a.unionByName(exclude_skipped_files(b))
                for a, b in zip(small_result, large_result, strict=True)
            )
        )

    def _lines(self, file_predicate: str) -> DataFrame:
        lines_df = self._spark.read.text(self._source, lineSep="\n").filter(
            file_predicate
        )
        return lines_df.selectExpr(
            _PATH,
            f"if({_IS_COMPRESSED}, NULL, {_SIZE}) AS size",
            "_metadata.file_block_start AS offset",
            "value || chr(10) AS line",
        )


def _extract_file_name(uri_column: str) -> Column:
    return expr(
        f"url_decode(replace(substring_index({uri_column}, '/', -1), '+', '%2B')) AS file_name"
    )
