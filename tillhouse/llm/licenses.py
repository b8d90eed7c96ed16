"""Detect licenses by matching digests of canonicalized text.

Canonicalization removes differences between copies of a license: case, punctuation, whitespace,
list markers, copyright lines and spelling variants. Documents and reference texts are hashed the
same way and joined on the digest. Licenses are often embedded in longer documents, so every span of
whole lines with the prefix and length of a reference text is also hashed. Partial matches of a
reference text are not detected.
"""

import hashlib
import re
import sys
import unicodedata
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    expr,
    isnotnull,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.llm.corpus import read_documents
from tillhouse.llm.license_texts import LicenseText, common_license_texts
from tillhouse.llm.texts import (
    as_strings,
    to_code_points,
    from_code_points,
    make_text_udf,
)
from tillhouse.sources.frames import create_small_dataframe

# Maps spelling variants that are equivalent in license text to their canonical spelling.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "owner": "holder",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "&": "and",
}

# Limits the broadcast size: every task receives the reference digests, at about 100 bytes each.
MAX_LICENSE_TEXTS = 100_000

# After any comment prefix, matches a copyright line (plus "all rights reserved") or a list marker.
_IGNORED_TEXT_PATTERN = re.compile(
    r"\n[^\w\n©(]*+"
    r"(?:(?:copyright[ :]*+(?:\(c\)|©|\d{4}|[\[<{])|©|\(c\) *+\d{4})"
    r".*+(?:(\n)[^\w\n]*+all rights reserved[^\w\n]*+$)?"
    r"|\(?(?:\d{1,2}|[a-h])[.)](?= +[^\d\s]))",
    re.MULTILINE,
)

# A reference text with fewer alphanumeric characters than this can only match a whole document.
_PREFIX_LENGTH = 4

# Composite key that identifies the input row a passage came from.
_ROW_KEY_COLUMNS = ("doc_id", "hash", "whole_digest")

_PASSAGES_SCHEMA = (
    "array<struct<first_line: int, last_line: int, is_whole: boolean, digest: string>>"
)


class Canonicalizer:
    """Normalizes text to a canonical alphanumeric form for license matching."""

    def __init__(self):
        self._kept = np.strings.isalnum(
            np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
        )
        self._kept[ord("\n")] = True

    def lines(self, text: str) -> list[str]:
        """Return the canonical form of each line. Concatenating them gives the canonical text."""
        normalized = unicodedata.normalize("NFKC", f"\n{text}").lower()
        cleaned = _IGNORED_TEXT_PATTERN.sub(r"\n\1", normalized)
        for variant, spelling in EQUIVALENT_SPELLINGS.items():
            cleaned = cleaned.replace(variant, spelling)
        code_points = to_code_points(cleaned)
        return from_code_points(code_points[self._kept.take(code_points)]).split("\n")[
            1:
        ]


def scan_licenses(
    docs_df: DataFrame, reference_texts: Sequence[LicenseText] | None = None
) -> DataFrame:
    """Scan each document for ``reference_texts``, which defaults to the common license texts.

    Returns ``doc_id``, the ``digest`` of the full canonical text, ``is_license_text`` (whether that
    digest matches a reference text) and ``matches``, a sorted array of ``first_line`` and
    ``last_line`` (1-based), ``license`` and ``terms``. A text listed under two licenses matches
    both. Matches contained in a longer match are omitted.

    Null text is treated as empty and matches nothing. Long texts are not truncated. Every input row
    produces an output row, including duplicates and rows with a null ID. Other columns are ignored,
    and empty input produces empty output.
    """
    reference_texts = (
        common_license_texts() if reference_texts is None else reference_texts
    )
    if len(reference_texts) > MAX_LICENSE_TEXTS:
        raise ValueError(
            f"more than {MAX_LICENSE_TEXTS} known texts; scan for them in portions"
        )
    canonicalizer = Canonicalizer()
    catalog = set()
    lengths = defaultdict(set)
    for entry in reference_texts:
        if canonical_text := "".join(canonicalizer.lines(entry.text)):
            catalog.add((_digest(canonical_text), entry.license, entry.terms))
            lengths[canonical_text[:_PREFIX_LENGTH]].add(len(canonical_text))
    catalog_df = create_small_dataframe(
        docs_df.sparkSession, catalog, "digest string, license string, terms string"
    )

    digest_udf = make_text_udf(
        lambda: partial(_digest_texts, Canonicalizer(), lengths), _PASSAGES_SCHEMA
    )
    # Use inline_outer: with inline, Spark runs the UDF an extra time to filter out empty arrays.
    passages_df = (
        docs_df.select(
            "doc_id", xxhash64("text").alias("hash"), digest_udf("text").alias("found")
        )
        .selectExpr(
            "doc_id", "hash", "found[0].digest AS whole_digest", "inline_outer(found)"
        )
        .join(broadcast(catalog_df), "digest", "left")
    )
    # Order passages by first line, breaking ties by longest first.
    passage_window = Window.partitionBy(*_ROW_KEY_COLUMNS).orderBy(
        expr("first_line * 4294967296 - last_line")
    )
    max_match_end = F.max(when(isnotnull("license"), col("last_line")))
    last_covered_line = zeroifnull(
        max_match_end.over(passage_window.rangeBetween(Window.unboundedPreceding, -1))
    )
    match = when(
        isnotnull("license") & (col("last_line") > last_covered_line),
        struct("first_line", "last_line", "license", "terms"),
    )
    # The join repeats the full-text passage per license; divide by that fan-out to count input rows.
    row_count_expr = "count_if(is_whole) DIV size(collect_set(if(is_whole, struct(license, terms), NULL)))"
    return (
        passages_df.withColumn("match", match)
        .groupBy(*_ROW_KEY_COLUMNS)
        .agg(
            expr("bool_or(is_whole AND license IS NOT NULL) AS is_license_text"),
            sort_array(collect_set("match")).alias("matches"),
            expr(row_count_expr).alias("copies"),
        )
        .withColumn("copy", expr("explode(sequence(1, copies))"))
        .selectExpr("doc_id", "whole_digest AS digest", "is_license_text", "matches")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's licenses, their categories and the line of the first match."""
    return scan_licenses(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "nullif(array_join(array_sort(array_distinct(matches.license)), ','), '') AS licenses",
        "nullif(array_join(array_sort(array_distinct(matches.terms)), ','), '') AS terms",
        "size(matches) AS n_matches",
        "get(matches, 0).first_line AS first_line",
        "is_license_text",
        "digest",
    )


def _digest(canonical_text: str) -> str:
    return hashlib.sha256(canonical_text.encode()).hexdigest()


def _digest_texts(
    canonicalizer: Canonicalizer, lengths: Mapping[str, set[int]], texts: pa.Array
) -> pa.Array:
    line_fields = {"first_line": pa.int32(), "last_line": pa.int32()}
    passage_type = pa.struct(
        line_fields | {"is_whole": pa.bool_(), "digest": pa.string()}
    )
    passages = [
        _find_candidate_passages(canonicalizer.lines(text), lengths)
        for text in as_strings(texts)
    ]
    return pa.array(passages, pa.list_(passage_type))


def _find_candidate_passages(
    lines: list[str], lengths: Mapping[str, set[int]]
) -> list[tuple]:
    """Return the full-text passage, then shorter line spans that could match a reference text."""
    canonical_text = "".join(lines)
    offsets = list(accumulate(map(len, lines), initial=0))
    nonempty_lines = [
        line_number for line_number, line in enumerate(lines, 1) if line
    ] or [1]
    line_by_end_offset = {
        offsets[line_number]: line_number for line_number in nonempty_lines
    }
    passages = [(nonempty_lines[0], nonempty_lines[-1], True, _digest(canonical_text))]
    for first_line in nonempty_lines:
        start = offsets[first_line - 1]
        for length in lengths.get(canonical_text[start : start + _PREFIX_LENGTH], ()):
            if length < len(canonical_text) and (
                last_line := line_by_end_offset.get(start + length)
            ):
                passages.append(
                    (
                        first_line,
                        last_line,
                        False,
                        _digest(canonical_text[start : start + length]),
                    )
                )
    return passages
