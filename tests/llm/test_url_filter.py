"""Tests for URL parsing, rule matching and hierarchical reputation shrinkage (host, domain, suffix)."""

import numpy as np
import pytest

from gridtally.llm import jobs, urls
from gridtally.llm.shrinkage import compute_hierarchical_posteriors, posterior_bound
from gridtally.llm.tables import load
from gridtally.llm.url_filter import classify_urls
from tests.llm.corpus import make_df_from_rows, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, outcome double"

# All URLs and hosts in this file are synthetic test data.
EXPECTED_RULE_MATCHES = {
    "http://a.net/": ("a.net", "/", "net/", "block"),
    "http://net/x": ("net", "/x", "net/", "block"),
    "http://a.net": ("a.net", "", None, "allow"),
    "http://a.net?x=/en/": ("a.net", "", None, "allow"),
    "http://magnet/x": ("magnet", "/x", None, "allow"),
    "https://WWW.Example.NET/en/1?q#f": (
        "www.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    "https://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
    "https://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
    "x://example.com/de/#/fr/": ("example.com", "/de/", "example.com/de/", "block"),
    "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
    "http://É.org/fr/a\nb://c": ("É.org", "/fr/a\nb://c", "org/fr/", "allow"),
    "http://long.info/"
    + "x" * 200_000: ("long.info", "/" + "x" * 200_000, None, "allow"),
    "example.net/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_longest_matching_rule_applies_and_unlabelled_hosts_are_allowed(spark):
    rows = [*enumerate(EXPECTED_RULE_MATCHES), (None, None), (None, None)]
    results = classify_urls(
        with_conflicting_columns(make_df_from_rows(spark, PAGES_SCHEMA, rows)),
        jobs.URL_RULES,
    ).collect()
    actual = {
        row.page_id: (row.host, row.path, row.rule, row.verdict) for row in results
    }
    assert actual == {
        page_id: EXPECTED_RULE_MATCHES[url] for page_id, url in rows
    } and len(results) == len(rows)
    assert {row.reputation for row in results} == {0.5}


def test_empty_input_returns_no_verdicts(spark):
    assert (
        classify_urls(
            make_df_from_rows(spark, PAGES_SCHEMA, []), jobs.URL_RULES
        ).collect()
        == []
    )


def test_extracts_suffix_and_registered_domain(spark):
    expected = {
        "a.b.shop.co.uk": ("co.uk", "shop.co.uk"),
        "me@www.shop.com.:8080": ("com", "shop.com"),
        "localhost": ("localhost", "localhost"),
        "10.0.0.1:80": ("", "10.0.0.1"),
        "[::1]": ("", "[::1]"),
        "": ("", ""),
    }
    hosts_df = make_df_from_rows(spark, "host string", zip(expected))
    results = hosts_df.select(
        "host", urls.extract_suffix_and_domain(hosts_df.host)
    ).collect()
    assert {host: tuple(parts) for host, parts in results} == expected


def test_sparse_hosts_shrink_to_domain_and_sparse_domains_to_suffix(spark):
    outcomes = {f"h{h}.good{d}.com": [1] * 10 for d in range(8) for h in range(4)}
    outcomes |= {f"h{h}.spam.com": [0] * 10 for h in range(4)}
    outcomes |= {f"h{h}.junk{d}.zip": [0] * 10 for d in range(8) for h in range(2)}
    outcomes |= {
        "new.spam.com": [None],
        "new.good0.com": [None],
        "unlucky.good1.com": [0],
    }
    outcomes |= {
        "lucky.spam.com": [1],
        "hacked.good2.com": [0] * 400,
        "new.zip": [None],
    }
    rows = [
        (0, f"http://{host}/", outcome)
        for host, host_outcomes in outcomes.items()
        for outcome in host_outcomes
    ]
    results_by_host = {
        row.host: row
        for row in classify_urls(make_df_from_rows(spark, PAGES_SCHEMA, rows)).collect()
    }
    for host in ("new.spam.com", "lucky.spam.com", "hacked.good2.com", "new.zip"):
        assert results_by_host[host].reputation < 0.5
    assert {
        results_by_host[host].verdict for host in ("h0.spam.com", "hacked.good2.com")
    } == {"block"}
    for host in ("new.good0.com", "unlucky.good1.com", "h0.good2.com"):
        assert (
            results_by_host[host].reputation > 0.5
            and results_by_host[host].verdict == "allow"
        )


def test_prior_strength_is_recovered_and_posterior_bounds_cover_true_rates(spark):
    rng = np.random.default_rng(0)
    true_rates = rng.beta(7, 3, 1500)
    outcomes = rng.random((len(true_rates), 8)) < true_rates[:, None]
    rows = [
        (site, float(outcome))
        for site, site_outcomes in enumerate(outcomes)
        for outcome in site_outcomes
    ]
    posteriors_df = compute_hierarchical_posteriors(
        make_df_from_rows(spark, "site long, outcome double", rows), ["site"]
    )
    bounds = dict(zip(["low", "mid", "high"], map(posterior_bound, [-1.645, 0, 1.645])))
    result_pdf = posteriors_df.withColumns(bounds).orderBy("site").toPandas()
    assert (result_pdf.alpha + result_pdf.beta - 8).mean() == pytest.approx(10, rel=0.2)
    assert np.mean((result_pdf.mid - true_rates) ** 2) < 0.55 * np.mean(
        (outcomes.mean(axis=1) - true_rates) ** 2
    )
    assert np.mean(
        (result_pdf.low <= true_rates) & (true_rates <= result_pdf.high)
    ) == pytest.approx(0.9, abs=0.04)


def test_job_classifies_every_page_using_host_labels(spark, corpus_dir):
    result_pdf = jobs.host_reputation_filter(spark, corpus_dir).toPandas()
    assert (
        len(result_pdf)
        == result_pdf.page_id.nunique()
        == load(spark, corpus_dir, "pages").count()
    )
    matched_pdf = result_pdf.dropna(subset="rule")
    assert matched_pdf.verdict.tolist() == matched_pdf.rule.map(jobs.URL_RULES).tolist()
    assert result_pdf.drop_duplicates("host").n_labelled.sum() > len(result_pdf) / 4
