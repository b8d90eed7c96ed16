"""Test URL rules against a Python reference and boosted trees on held-out data. All URLs are synthetic."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.compare import run_duckdb_query
from tests.llm.made_up import create_test_df, generate_text
from tests.llm.plain import ascii_lower
from tillhouse.llm import urls
from tillhouse.llm.boosted_trees import fit_trees
from tillhouse.llm.urls import (
    PAGE_RULES,
    Rule,
    fit_url_model,
    classify_urls,
    page_verdicts,
)
from tillhouse.sources.frames import create_small_dataframe

PAGES = "page_id long, url string"
LABELLED = "url string, blocked boolean"


def reference_classify_url(url, rules):
    """Return a URL's host, path, longest matching rule and that rule's verdict."""
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = ascii_lower(host), slash + path
    matches = [
        (rule.host + rule.path, rule.verdict)
        for rule in rules
        if (host == rule.host or host.endswith(f".{rule.host}"))
        and path.startswith(rule.path)
    ]
    return (
        host,
        path,
        *max(
            matches, key=lambda match: (len(match[0]), match[1]), default=(None, None)
        ),
    )


def test_sample_pages(spark, sample_dir, capsys):
    pages = dict(run_duckdb_query(sample_dir, "SELECT page_id, url FROM pages")[1])
    verdict_counts = Counter()
    classified_df = page_verdicts(spark, sample_dir)
    for row in classified_df.collect():
        *parts, verdict = reference_classify_url(pages.pop(row.page_id), PAGE_RULES)
        assert [row.host, row.path, row.rule] == parts
        blocked_words = set(re.split("[^a-z]+", row.host)) & set(
            urls.BLOCKED_HOST_WORDS
        )
        assert row.verdict == (verdict or ("block" if blocked_words else "allow"))
        verdict_counts[row.rule is None, row.verdict] += 1
    assert not pages and len(verdict_counts) == 4
    classified_df.explain()
    assert not re.search("Python|Arrow|Pandas|Exchange|html", capsys.readouterr().out)


def test_edge_case_urls_and_rule_tie_breaking(spark):
    rules = [*PAGE_RULES, Rule("allow", "a.net", "/"), Rule("block", "net", "/xy")]
    raw_urls = [
        None,
        "",
        "org/",
        "://",
        "http://org",
        "http://org/",
        "http://xorg/",
        "ftp://É.ORG/É",
    ]
    raw_urls += [
        "HTTP://Example.ORG/es/",
        "http://example.org/ES/",
        "http://example.org?/es/",
    ]
    raw_urls += ["http://a.com:80/de/", "x://a.com/de/\n://b.org/#?", "http://a.net/xy"]
    raw_urls += ["http://b.example.org/en/1" + "0" * 100_000]
    pages = [*enumerate(raw_urls), *[(None, "http://com/fr/")] * 2]
    untrained_model = fit_url_model(create_test_df(spark, [], LABELLED))
    expected = Counter()
    for page_id, url in pages:
        *parts, verdict = reference_classify_url(url, rules)
        expected[page_id, *parts, verdict or "allow"] += 1
    actual = classify_urls(
        create_test_df(spark, pages, PAGES), untrained_model, rules
    ).collect()
    assert Counter(row[:5] for row in actual) == expected
    assert (
        classify_urls(create_test_df(spark, [], PAGES), untrained_model).collect() == []
    )


def test_extracts_url_features(spark):
    url = "http://a1.b-c.example/x/y.html?utm_source=1&k=2#z"
    parts_df = urls._with_url_parts(
        create_small_dataframe(spark, [(url,)], "url string")
    )
    row = urls._with_features(
        parts_df, {"example": (0.25, 0.5), None: (0.0, 0.1)}
    ).first()
    char_probs = [count / len(url) for count in Counter(url).values()]
    assert row.url_entropy == pytest.approx(
        -sum(prob * math.log2(prob) for prob in char_probs)
    )
    assert (row.host_depth, row.path_depth, row.url_digits) == (3, 2, 3 / len(url))
    assert (row.parameters, row.tracking_parameters, row.extension_length) == (2, 1, 4)
    assert (row.suffix_share, row.suffix_block_rate) == (0.25, 0.5)


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_computes_statistics_per_suffix(spark, configure, broadcast_bytes):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    rng = random.Random(0)
    labelled = [(f"http://a.s{n}/", rng.random() < 0.5) for n in range(100, 700)]
    model = fit_url_model(create_test_df(spark, labelled, LABELLED))
    pages_df = create_test_df(
        spark, [*enumerate(url for url, _ in labelled), (600, "http://a.new/")], PAGES
    )

    base_rate = np.mean([blocked for _, blocked in labelled])
    expected = [
        *((1 / 600, (blocked + 10 * base_rate) / 11) for _, blocked in labelled),
        (0, base_rate),
    ]
    features_df = urls._with_features(
        urls._with_url_parts(pages_df), model.suffixes, model.other_suffixes
    )
    actual = sorted(
        features_df.select("page_id", "suffix_share", "suffix_block_rate").collect()
    )
    assert [row[1:] for row in actual] == expected
    predictions = [
        row.verdict == "block"
        for row in sorted(classify_urls(pages_df, model).collect())
    ]
    assert predictions[:600] == [blocked for _, blocked in labelled]


def test_trees_learn_feature_interaction(spark):
    points = np.random.default_rng(0).uniform(-1, 1, (3000, 2))
    labels = (points[:, 0] * points[:, 1] > 0).astype(float)
    trees = fit_trees(["x", "y"], points[:2000], labels[:2000])
    held_out_df = create_small_dataframe(
        spark, points[2000:].tolist(), "x double, y double"
    )
    probabilities = np.array(held_out_df.select(trees.probability()).collect()).ravel()
    assert ((probabilities > 0.5) == labels[2000:]).mean() > 0.95


def test_classifies_unseen_hosts_by_url_features(spark):
    def make_example(page_id):
        rng, (host, path) = random.Random(page_id), generate_text(page_id, 2).split()
        blocked_urls = [
            f"http://{rng.getrandbits(60):x}.example/{path}",
            f"http://{host}.invalid/{path}",
            f"http://{host}.example/{path}?"
            + "&".join(f"{k}={page_id}" for k in "abcde"),
        ]
        allowed_url = (
            f"http://{host}.{rng.choice(['example', 'test'])}/{path}/{page_id}?page=2"
        )
        return (
            (rng.choice(blocked_urls), True)
            if page_id % 4 == 0
            else (allowed_url, False)
        )

    labelled = [
        *map(make_example, range(600)),
        make_example(0),
        (None, True),
        ("http://a.test/", None),
    ]
    model = fit_url_model(create_test_df(spark, labelled, LABELLED), max_examples=400)
    held_out_df = create_test_df(
        spark,
        [(page_id, make_example(page_id)[0]) for page_id in range(600, 900)],
        PAGES,
    )
    rows = classify_urls(held_out_df, model).collect()
    assert (
        np.mean([(row.verdict == "block") == (row.page_id % 4 == 0) for row in rows])
        > 0.98
    )
