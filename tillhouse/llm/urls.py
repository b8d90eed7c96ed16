"""Filter URLs by rules, falling back to boosted trees on lexical features when no rule matches.

Parsing, rules, features and trees are all SQL expressions, so classifying a table takes one scan
and runs no Python on executors. It shuffles only if the host suffix table is too large to broadcast.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    desc,
    lit,
    map_from_arrays,
    regexp_extract,
    split,
    substring_index,
    try_element_at,
    when,
    xxhash64,
)

from tillhouse.llm.boosted_trees import BoostedTrees, fit_trees
from tillhouse.llm.corpus import read_pages
from tillhouse.llm.texts import lower_ascii
from tillhouse.operators.lookups import join_dimensions
from tillhouse.sources.scratch import new_scratch_path

ALLOW, BLOCK = "allow", "block"


class Rule(NamedTuple):
    """An allow or block rule for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


PAGE_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)

# Hostname keywords that indicate advertising, adult, gambling, drug and spam sites.
BLOCKED_HOST_WORDS = (
    "ads adult bets betting casino pills poker porn spam viagra xxx".split()
)

# Number of most frequent host suffixes to inline in the query. The rest come from a lookup join.
_MAX_INLINE_SUFFIXES = 256


def _char_ratio_sql(column: str, char_class: str) -> str:
    return f"regexp_count({column}, '[{char_class}]') / greatest(length({column}), 1)"


def _entropy_sql(column: str) -> str:
    prob_sql = (
        f"(length({column}) - length(replace({column}, c, ''))) / length({column})"
    )
    distribution_sql = f"transform(array_distinct(regexp_extract_all({column}, '(?s).', 0)), c -> {prob_sql})"
    return f"aggregate({distribution_sql}, 0D, (bits, p) -> bits - p * log2(p))"


_FEATURES = {
    "url_length": "length(url)",
    "host_length": "length(host)",
    "path_length": "length(path)",
    "query_length": "length(query)",
    "host_depth": "regexp_count(host, '[^.]+')",
    "path_depth": "regexp_count(path, '[^/]+')",
    "longest_label": "array_max(transform(split(host, '[.]'), label -> length(label)))",
    "url_digits": _char_ratio_sql("url", "0-9"),
    "host_digits": _char_ratio_sql("host", "0-9"),
    "host_hyphens": _char_ratio_sql("host", "-"),
    "host_vowels": _char_ratio_sql("host", "aeiou"),
    "url_escapes": _char_ratio_sql("url", "%@"),
    "url_entropy": _entropy_sql("url"),
    "host_entropy": _entropy_sql("host"),
    "parameters": "regexp_count(query, '[^&;]+')",
    "tracking_parameters": "regexp_count(query, '(^|[&;])(utm_[a-z]+|ref|aff|gclid|fbclid)=')",
    "extension_length": "length(regexp_extract(path, '[.]([A-Za-z0-9]+)$'))",
    "suffix_length": "length(suffix)",
    "suffix_share": "suffix_statistics[0]",
    "suffix_block_rate": "suffix_statistics[1]",
}


@dataclass(frozen=True)
class UrlModel:
    """Boosted trees with per-suffix statistics: share of labelled URLs and block rate.

    ``suffixes`` holds the most frequent suffixes, with the default for unseen ones under None. Any
    remaining suffixes are in ``other_suffixes``, a table in the shared scratch directory.
    """

    trees: BoostedTrees
    suffixes: Mapping[str | None, tuple[float, float]]
    other_suffixes: DataFrame | None = None


def fit_url_model(labelled_df: DataFrame, max_examples: int = 20_000) -> UrlModel:
    """Train a URL classifier on rows with a ``url`` and a ``blocked`` label.

    Suffix statistics cover all rows. The trees are fitted on at most ``max_examples`` distinct
    rows, sampled by a hash of the URL. Rows with a null in either column are skipped, other columns
    are ignored, and empty input gives a model that blocks nothing.
    """
    valid_df = labelled_df.selectExpr(
        "url", "int(boolean(blocked)) AS blocked"
    ).dropna()
    suffix_stats, other_suffixes_df = _suffix_statistics(_with_url_parts(valid_df))
    sort_keys = xxhash64("url"), "url", "blocked"
    sample_df = valid_df.distinct().orderBy(*sort_keys).limit(max_examples)
    features_df = _with_features(
        _with_url_parts(sample_df), suffix_stats, other_suffixes_df
    )
    # The lookup join may reorder rows, so sort them to keep training deterministic.
    sorted_rows = sorted(
        map(tuple, features_df.select(*sort_keys, *_FEATURES).collect())
    )
    examples = np.array([row[2:] for row in sorted_rows]).reshape(
        -1, 1 + len(_FEATURES)
    )
    return UrlModel(
        fit_trees(list(_FEATURES), examples[:, 1:], examples[:, 0]),
        suffix_stats,
        other_suffixes_df,
    )


def classify_urls(
    pages: DataFrame, model: UrlModel, rules: Sequence[Rule] = ()
) -> DataFrame:
    """Allow or block each ``url`` by the longest matching rule, falling back to the model.

    Returns ``page_id``, ``host`` (after the first ``://`` up to ``/``, ``?`` or ``#``, with ASCII
    letters lowercased), ``path`` (from there up to ``?`` or ``#``), ``rule`` (its host and path, or
    null), ``verdict`` and the model's ``block_score``, which blocks above 0.5. Block rules take
    precedence over allow rules of the same length.

    A URL that is null or has no ``://`` gets an empty host and path and is classified by the model.
    Long URLs are not truncated. Every row gets a result, including duplicates and rows with a null
    id. Other columns are ignored, and empty input gives an empty result.
    """
    parsed_df = _with_url_parts(pages.select("page_id", "url"))
    features_df = _with_features(parsed_df, model.suffixes, model.other_suffixes)
    scored_df = features_df.withColumns(
        {"fitting": _match_rule(rules), "block_score": model.trees.probability()}
    )
    return scored_df.selectExpr(
        "page_id",
        "host",
        "path",
        "fitting[0] AS rule",
        f"coalesce(fitting[1], if(block_score > 0.5, '{BLOCK}', '{ALLOW}')) AS verdict",
        "block_score",
    )


def label_by_host_words(
    pages: DataFrame, keywords: Sequence[str] = BLOCKED_HOST_WORDS
) -> DataFrame:
    """Generate weak labels for an unlabelled crawl: a ``url`` is ``blocked`` if its host has a keyword.

    The keywords are not model features. The model learns URL structure, so it generalizes beyond them.
    """
    blocklist = lit(list(keywords)).cast("array<string>")
    is_blocked = arrays_overlap(split("host", "[^a-z]+"), blocklist)
    return _with_url_parts(pages.select("url").dropna()).select(
        "url", is_blocked.alias("blocked")
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL by the crawl's rules, falling back to a weakly supervised model."""
    pages = read_pages(spark, data_dir)
    return classify_urls(pages, fit_url_model(label_by_host_words(pages)), PAGE_RULES)


def _with_url_parts(df: DataFrame) -> DataFrame:
    def extract_part(group_index: int) -> Column:
        return regexp_extract("url", r"://([^/?#]*)([^?#]*)\??([^#]*)", group_index)

    return (
        df.withColumn("url", coalesce("url", lit("")))
        .withColumns(
            {
                "host": lower_ascii(extract_part(1)),
                "path": extract_part(2),
                "query": extract_part(3),
            }
        )
        .withColumn("suffix", substring_index("host", ".", -1))
    )


def _with_features(
    parsed_df: DataFrame,
    suffix_stats: Mapping[str | None, tuple],
    other_suffixes_df: DataFrame | None = None,
) -> DataFrame:
    inline_suffixes = [suffix for suffix in suffix_stats if suffix is not None]
    stats_map = map_from_arrays(
        lit(inline_suffixes).cast("array<string>"),
        lit([list(suffix_stats[suffix]) for suffix in inline_suffixes]).cast(
            "array<array<double>>"
        ),
    )
    matched_stats = try_element_at(stats_map, "suffix")
    if other_suffixes_df is not None:
        parsed_df = join_dimensions(
            parsed_df, {"suffix": other_suffixes_df}, spread_by=parsed_df.columns
        )
        matched_stats = coalesce(matched_stats, "suffix_statistics")
    stats_col = coalesce(matched_stats, lit(list(suffix_stats[None])))
    features = (
        f"double({expression}) AS {name}" for name, expression in _FEATURES.items()
    )
    return parsed_df.withColumn("suffix_statistics", stats_col).selectExpr(
        "*", *features
    )


def _suffix_statistics(
    parsed_df: DataFrame,
) -> tuple[dict[str | None, tuple], DataFrame | None]:
    """Return statistics for the most frequent suffixes, and a lookup table of the rest, if any.

    Each suffix's block rate is smoothed towards the overall rate with a prior weight of ten URLs.
    """
    counts_df = parsed_df.rollup("suffix").agg(
        count("*").alias("n"), F.sum("blocked").alias("blocked")
    )
    # The first row is the grand total. Fetch one more to detect suffixes beyond the inline limit.
    rows = (
        counts_df.orderBy(desc("n"), "suffix").limit(_MAX_INLINE_SUFFIXES + 2).collect()
    )
    _, total, total_blocked = rows[0] if rows else (None, 1, 0)
    overall_rate = total_blocked / total

    def compute_stats(n: int | Column, n_blocked: int | Column) -> tuple:
        return n / total, (n_blocked + 10 * overall_rate) / (n + 10)

    inline_stats = {
        suffix: compute_stats(n, n_blocked)
        for suffix, n, n_blocked in rows[1 : _MAX_INLINE_SUFFIXES + 1]
    }
    other_suffixes_df = None
    if len(rows) > _MAX_INLINE_SUFFIXES + 1:
        path = new_scratch_path(parsed_df.sparkSession, "suffixes")
        stats_col = array(*compute_stats(col("n"), col("blocked"))).alias(
            "suffix_statistics"
        )
        counts_df.filter(~col("suffix").isin(list(inline_stats))).select(
            "suffix", stats_col
        ).write.parquet(path)
        other_suffixes_df = parsed_df.sparkSession.read.parquet(path)
    return inline_stats | {None: (0.0, overall_rate)}, other_suffixes_df


def _match_rule(rules: Sequence[Rule]) -> Column:
    """Return ``[name, verdict]`` for the highest-precedence matching rule, or null if none matches."""
    if any(rule.verdict not in (ALLOW, BLOCK) or not rule.host for rule in rules):
        raise ValueError(f"a rule needs a host, and must {ALLOW} or {BLOCK}")
    cases = []
    for verdict, host, path in sorted(rules, key=_precedence):
        host = host.encode().lower().decode()
        host_matches = concat(lit("."), "host").endswith(f".{host}")
        rule_matches = host_matches & col("path").startswith(path)
        cases.append(when(rule_matches, lit([host + path, verdict])))
    return coalesce(*cases, lit(None).cast("array<string>"))


def _precedence(rule: Rule) -> tuple:
    return -len(rule.host + rule.path), rule.verdict != BLOCK, rule.host
