"""Chunked reader for multiline CSV files that are too large for a single task.

Files are materialized as chunks of complete lines. A task cannot tell whether its chunk starts
inside a quoted value, so it summarizes the chunk for both quote states. These small summaries
determine the actual states, the field count of every record, and each file's validation result.
Validation never reassembles text, so an unclosed quote uses no extra memory. Valid files are then
parsed within each chunk's partition, and only records that span chunks are shuffled.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    isnull,
    last,
    lead,
    lit,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
    zeroifnull,
)

from tillhouse.operators.lookups import join_dimensions
from tillhouse.sources import csv_grammar
from tillhouse.sources.csv_grammar import (
    OK,
    EXPECTED_DELIMITER_COUNT,
    VALIDATION_COLUMNS,
)
from tillhouse.sources.scratch import materialize


def read_in_chunks(lines_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return per-file validation results and the records of the valid files.

    ``lines_df`` must come directly from a scan, with ``file_name``, the file's ``size`` (null if
    compressed), the ``offset`` of the input split, and the ``line`` with a trailing line feed.
    """
    chunks_df = materialize(_summarize_chunks(_combine_lines_into_chunks(lines_df)))
    resolved_df = materialize(_resolve_quote_states(chunks_df.drop("text")))
    files_df = materialize(_validate_chunked_files(resolved_df))
    metadata_df = join_dimensions(
        resolved_df, {"file_name": files_df.drop("header")}, spread_by=["chunk"]
    )
    valid_metadata_df = metadata_df.filter(col("status") == OK).selectExpr(
        "chunk",
        "starts_quoted",
        "own.ends_quoted",
        "continued",
        "holds_header",
        "places",
        "is_last AND lacks_line_end AS overlong",
    )
    text_df = chunks_df.select("file_name", "chunk", "place", "text")
    valid_df = join_dimensions(
        text_df, {"chunk": valid_metadata_df}, spread_by=["chunk"]
    ).filter("places IS NOT NULL")
    return files_df.select(*VALIDATION_COLUMNS), csv_grammar.parse_records(
        _extract_records(valid_df)
    )


def _combine_lines_into_chunks(lines_df: DataFrame) -> DataFrame:
    """Concatenate the lines of each Arrow batch into one chunk per split, without a shuffle."""

    def concat_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_index, batch in enumerate(batches):
            by_block = pa.table(batch).group_by(
                ["file_name", "size", "offset"], use_threads=False
            )
            blocks = by_block.aggregate([("line", "list")])
            yield from (
                blocks.select(by_block.keys)
                .append_column("batch", pa.repeat(batch_index, len(blocks)))
                .append_column("text", pc.binary_join(blocks["line_list"], ""))
                .to_batches()
            )

    schema = "file_name string, size long, offset long, batch long, text string"
    return lines_df.mapInArrow(concat_lines, schema)


def _summarize_chunks(chunks_df: DataFrame) -> DataFrame:
    """Summarize each chunk for both initial quote states, ``outside`` and ``inside``."""
    masked_by_state = {
        "outside": csv_grammar.mask_quoted_values("text"),
        "inside": csv_grammar.mask_quoted_values(concat(lit('"'), "text")),
    }
    counts_df = chunks_df.withColumns(masked_by_state).withColumns(
        {
            f"{state}_commas": csv_grammar.count_delimiters(state)
            for state in masked_by_state
        }
    )
    return counts_df.select(
        "file_name",
        "size",
        monotonically_increasing_id().alias("chunk"),
        struct("offset", "batch").alias("place"),
        octet_length("text").alias("n_bytes"),
        F.slice(
            csv_grammar.parse_header("text"), 1, EXPECTED_DELIMITER_COUNT + 2
        ).alias("header"),
        _build_chunk_summary("outside", continuing=0),
        _build_chunk_summary("inside", continuing=1),
        "text",
    )


def _build_chunk_summary(state: str, continuing: int) -> Column:
    """Count the records that start in a chunk and the delimiters in its boundary fragments."""
    comma_counts = f"{state}_commas"
    ends_quoted = f"NOT endswith({state}, chr(10))"
    n_started = f"size({comma_counts}) - {continuing}"
    complete_counts = f"slice({comma_counts}, {continuing + 1}, greatest({n_started} - int({ends_quoted}), 0))"
    malformed_flags = (
        f"transform({complete_counts}, n -> n != {EXPECTED_DELIMITER_COUNT})"
    )
    return expr(f"""struct(
            {ends_quoted} AS ends_quoted,
            {n_started} AS started,
            size(array_remove({malformed_flags}, false)) AS bad,
            nullif(array_position({malformed_flags}, true), 0) - 1 AS first_bad,
            try_element_at({comma_counts}, 1) AS first_commas,
            try_element_at({comma_counts}, -1) AS last_commas
        ) AS {state}""")


def _resolve_quote_states(chunks_df: DataFrame) -> DataFrame:
    """Resolve each chunk's initial quote state and add the matching summary as ``own``.

    A chunk either preserves its initial state, toggles it, or ends in a fixed state regardless.
    The initial state therefore follows from the last fixed state and the number of toggles since.
    ``continued`` identifies the earlier chunk whose last record this chunk may continue.
    """
    file_window = Window.partitionBy("file_name").orderBy("place")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    toggle_count = count_if(expr("outside.ends_quoted AND NOT inside.ends_quoted"))
    parity_offset = expr(
        "if(outside.ends_quoted = inside.ends_quoted, int(outside.ends_quoted) + flips, NULL)"
    )
    record_start_chunk = expr("if(own.started > 0, chunk, NULL)")
    return (
        chunks_df.withColumn("flips", toggle_count.over(preceding_window))
        .withColumn(
            "settled", last(parity_offset, ignorenulls=True).over(preceding_window)
        )
        .withColumn("starts_quoted", expr("(flips + coalesce(settled, 0)) % 2 = 1"))
        .withColumn("own", expr("if(starts_quoted, inside, outside)"))
        .withColumn("before", zeroifnull(F.sum("own.started").over(preceding_window)))
        .withColumn(
            "continued",
            last(record_start_chunk, ignorenulls=True).over(preceding_window),
        )
        .withColumn("is_last", isnull(lead("chunk").over(file_window)))
        .withColumn("holds_header", expr("before = 0 AND own.started > 0"))
    )


def _validate_chunked_files(resolved_df: DataFrame) -> DataFrame:
    """Validate each file, attributing a multi-chunk record's delimiters to its first chunk."""
    continuations = resolved_df.filter("starts_quoted").groupBy(
        col("continued").alias("chunk")
    )
    last_is_bad = (
        "own.ends_quoted AND own.started > 0"
        f" AND own.last_commas + coalesce(later_commas, 0) != {EXPECTED_DELIMITER_COUNT}"
    )
    first_bad_index = (
        "before + coalesce(own.first_bad, if(last_is_bad, own.started - 1, NULL))"
    )
    files_df = (
        resolved_df.join(
            continuations.agg(F.sum("own.first_commas").alias("later_commas")),
            "chunk",
            "left",
        )
        .withColumn("last_is_bad", expr(last_is_bad))
        .groupBy("file_name")
        .agg(
            expr("first(header) FILTER (WHERE holds_header) AS header"),
            expr("sum(own.started) - 1 AS records"),
            expr("sum(own.bad + int(last_is_bad)) AS bad_records"),
            expr(f"min({first_bad_index}) AS first_bad_record"),
            # A line feed was appended to every line, and the scan skipped any three-byte BOM.
            expr(
                "coalesce(first(size) - sum(n_bytes) IN (-1, 2), false) AS lacks_line_end"
            ),
        )
    )
    return csv_grammar.with_validation_status(files_df)


def _extract_records(chunks_df: DataFrame) -> DataFrame:
    """Extract the non-header records of valid files, reassembling those that span chunks."""
    original_text = "if(overlong, left(text, length(text) - 1), text)"
    requoted_text = expr(f"""if(starts_quoted, '"', '') || {original_text}""")
    split_df = chunks_df.withColumn("records", csv_grammar.records(requoted_text))
    n_skipped = "int(starts_quoted OR holds_header)"
    n_complete = f"greatest(size(records) - {n_skipped} - int(ends_quoted), 0)"
    complete_df = split_df.selectExpr(
        "file_name",
        "places",
        f"explode(slice(records, {n_skipped} + 1, {n_complete})) AS record",
    )
    fragments_df = split_df.filter("starts_quoted OR ends_quoted").selectExpr(
        "file_name",
        "places",
        "place",
        f"""stack(2,
            continued, if(starts_quoted, substr(records[0], 2), NULL),
            chunk, if(ends_quoted AND size(records) > {n_skipped}, element_at(records, -1), NULL)
        ) AS (opener, piece)""",
    )
    sorted_fragments = sort_array(collect_list(struct("place", "piece")))
    reassembled_df = (
        fragments_df.filter("piece IS NOT NULL")
        .groupBy("opener", "file_name", "places")
        .agg(array_join(sorted_fragments["piece"], "").alias("record"))
    )
    return complete_df.unionByName(reassembled_df.drop("opener"))
