"""Tests for URL rules and host reputation. All hosts are fictitious."""

import re

import numpy as np
import pytest
from pyspark.sql.functions import concat, lit

from orderlapse.llm import queries
from orderlapse.llm.reputation import beta_quantiles, compute_host_reputation
from orderlapse.llm.urls import UrlRule, classify_urls
from tests.compare import values
from tests.llm.corpus import read_table_rows


def make_labelled_pages(spark, label_counts):
    """Build pages from per-host (good, bad) label counts, plus one unlabelled page per host."""
    rows = [
        (host, label)
        for host, (n_good, n_bad) in label_counts.items()
        for label in [True] * n_good + [False] * n_bad + [None]
    ]
    return spark.createDataFrame(rows, "host string, good boolean")


@pytest.mark.parametrize(
    "shape", [(1, 1), (1, 9), (0.02, 0.9), (2.5, 0.3), (12, 30), (400, 50), (3e9, 1e9)]
)
def test_beta_quantiles_match_empirical_quantiles(shape):
    expected = np.quantile(
        np.random.default_rng(0).beta(*shape, 2_000_000), [0.05, 0.5, 0.95]
    )
    actual = beta_quantiles(*np.array([shape], float).T, [0.05, 0.5, 0.95])
    assert actual[:, 0] == pytest.approx(expected, abs=0.002)


def test_shrinkage_reduces_error_and_intervals_are_calibrated(spark):
    rng = np.random.default_rng(0)
    true_rates = {}
    label_counts = {}
    for domain in range(60):
        mean = rng.beta(4, 2)
        for host in (
            f"h{n}.site{domain}.{'test' if domain % 2 else 'invalid'}" for n in range(8)
        ):
            true_rates[host], n = rng.beta(30 * mean, 30 * (1 - mean)), int(
                rng.integers(1, 16)
            )
            n_good = int(rng.binomial(n, true_rates[host]))
            label_counts[host] = n_good, n - n_good
    rows = compute_host_reputation(make_labelled_pages(spark, label_counts)).collect()
    raw_mse = np.mean(
        [(row.n_good / row.n_labelled - true_rates[row.host]) ** 2 for row in rows]
    )
    shrinkage_mse = np.mean(
        [(row.good_share - true_rates[row.host]) ** 2 for row in rows]
    )
    assert shrinkage_mse < raw_mse / 3
    covered = [row.lower_bound < true_rates[row.host] < row.upper_bound for row in rows]
    assert 0.84 < np.mean(covered) < 0.96


def test_host_verdict_uses_labels_and_falls_back_to_hierarchical_prior(spark):
    label_counts = {f"h{n}.fine{d}.test": (19, 1) for n in range(20) for d in range(6)}
    label_counts |= {f"h{n}.spam.test": (1, 19) for n in range(30)}
    cases = {
        "new.spam.test": ((0, 0), "block"),
        "reformed.spam.test": ((14, 0), "allow"),
        "unlucky.fine0.test": ((0, 1), "allow"),
        "hacked.fine1.test": ((0, 25), "block"),
        "unknown.invalid": ((0, 0), "allow"),
    }
    pages = make_labelled_pages(
        spark, label_counts | {host: counts for host, (counts, _) in cases.items()}
    )
    result = classify_urls(
        pages.withColumn("url", concat(lit("http://"), "host")), [], 0.6
    )
    verdicts = dict(values(result, "host", "verdict"))
    assert {host: verdicts[host] for host in cases} == {
        h: v for h, (_, v) in cases.items()
    }


def test_extracts_registered_domains_and_suffixes(spark):
    expected = [
        ("", "", ""),
        ("192.0.2.1:80", "192.0.2.1", ""),
        ("a.b.example.co.uk", "example.co.uk", "co.uk"),
        ("localhost", "localhost", "localhost"),
        ("me@www.example.com.:8080", "example.com", "com"),
    ]
    label_counts = {host or None: (0, 0) for host, _, _ in expected}
    reputation_df = compute_host_reputation(make_labelled_pages(spark, label_counts))
    assert values(reputation_df, "host", "domain", "suffix") == expected
    assert set(values(reputation_df, "good_share")) == {0.5}


def test_applies_longest_matching_rule_and_handles_malformed_urls(spark):
    expected = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("a.net/x", "", "", None, "allow"),
        (
            "a://A.Example.NET/en/1?x#y",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("b://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("b://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("c://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("d://example.net?u=e://x.org/fr/", "example.net", "", None, "allow"),
        ("e://É.inet/\n" + "x" * 99_999, "É.inet", "/\n" + "x" * 99_999, None, "allow"),
        ("f://tie.test/", "tie.test", "/", "tie.test/", "block"),
    ]
    rules = [
        *queries.URL_RULES,
        UrlRule("allow", "tie.test"),
        UrlRule("block", "tie.test"),
    ]
    pages = spark.createDataFrame(
        [(row[0], None) for row in expected], "url string, good boolean"
    )
    pages = pages.withColumns(
        {name: lit(1) for name in ("host", "verdict", "n", "_host")}
    )
    assert (
        values(classify_urls(pages, rules), "url", "host", "path", "rule", "verdict")
        == expected
    )
    assert classify_urls(pages.limit(0), rules).count() == 0


def test_url_verdicts_query_classifies_every_page(spark, sample_folder):
    rows_by_id = {
        row.page_id: row for row in queries.url_verdicts(spark, sample_folder).collect()
    }
    pages = read_table_rows(sample_folder, "pages")
    assert len(rows_by_id) == len(pages)
    for page in pages:
        row = rows_by_id[page["page_id"]]
        host, path = re.search("://([^/?#]*)([^?#]*)", page["url"]).groups()
        matching_rules = [
            (len(rule.name), rule.name, rule.verdict)
            for rule in queries.URL_RULES
            if f".{host.lower()}".endswith(f".{rule.host}")
            and path.startswith(rule.path)
        ]
        reputation_fallback = (0, None, "block" if row.upper_bound < 0.7 else "allow")
        assert (row.host, row.path) == (host.lower(), path)
        assert (row.rule, row.verdict) == max(
            matching_rules, default=reputation_fallback
        )[1:]
