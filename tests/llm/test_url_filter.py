"""Tests for URL rules and host reputations. All hosts are synthetic."""

import random
import re
from urllib.parse import urlsplit

import pytest

from daybook.llm.queries import URL_RULES, url_verdicts
from daybook.llm.url_filter import filter_urls, host_reputations, label_spam_pages
from tests.comparing import get_physical_plan
from tests.llm.corpora import read_parquet_rows, table, with_clashing_columns

PAGES = "page_id bigint, url string"
OUTCOMES = "url string, is_bad boolean"


def test_query_applies_rules_without_python_udfs(spark, medium):
    result = url_verdicts(spark, medium)
    assert not re.findall(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(result)
    )
    rows_by_id = {row.page_id: row for row in result.collect()}
    pages = read_parquet_rows(medium, "pages")
    assert len(rows_by_id) == len(pages)
    for page in pages:
        row, url = rows_by_id[page["page_id"]], urlsplit(page["url"])
        matching_rules = [
            (len(host + path), host + path, verdict)
            for verdict, host, path in URL_RULES
            if f".{url.netloc}".endswith(f".{host}") and url.path.startswith(path)
        ]
        reputation_fallback = (
            0,
            None,
            "block" if row.bad_share_bound > 0.3 else "allow",
        )
        assert row[1:5] == (
            url.netloc,
            url.path,
            *max(matching_rules, default=reputation_fallback)[1:],
        )


def test_handles_edge_case_urls(spark):
    cases = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        (
            "FTP://É.Example.ORG/es/A?://x#y",
            "É.example.org",
            "/es/A",
            "example.org/es/",
            "block",
        ),
        ("http://example.org", "example.org", "", None, "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
        ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
        ("://com/de/\nx", "com", "/de/\nx", "com/de/", "block"),
        (
            "http://" + "a." * 50_000 + "com/de/",
            "a." * 50_000 + "com",
            "/de/",
            "com/de/",
            "block",
        ),
    ] * 2
    pages = with_clashing_columns(
        table(spark, [(None, case[0]) for case in cases], PAGES)
    )
    result = filter_urls(
        pages, table(spark, [(None, None)], OUTCOMES), URL_RULES
    ).collect()
    expected = [(None, *case[1:]) for case in cases]
    assert sorted((row[:5] for row in result), key=str) == sorted(expected, key=str)


def test_hosts_with_few_observations_shrink_to_domain_prior(spark):
    host_counts = {
        f"{host}.site{n}.co.uk": (1, 20) for host in "abc" for n in range(10)
    }
    host_counts |= {f"host{n}.farm.co.uk": (19, 20) for n in range(20)}
    host_counts |= {"honest.farm.co.uk": (2, 60), "hacked.site1.co.uk": (55, 60)}
    host_counts["new.site2.co.uk"] = (1, 1)
    outcomes = [
        (f"http://{h}/", i < n_bad)
        for h, (n_bad, n) in host_counts.items()
        for i in range(n)
    ]
    expected = {
        "unseen.farm.co.uk": "block",
        "user@unseen.farm.co.uk.:8080": "block",
        "honest.farm.co.uk": "allow",
        "hacked.site1.co.uk": "block",
        "new.site2.co.uk": "allow",
        "unseen.co.uk": "allow",
        "192.0.2.1": "allow",
    }
    pages = table(spark, [(0, f"https://{host}/") for host in expected], PAGES)
    result = filter_urls(pages, table(spark, outcomes, OUTCOMES)).collect()
    assert {row.host: row.verdict for row in result} == expected
    assert all(0 < row.bad_share_bound < row.bad_share < 1 for row in result)


def test_shrinkage_reduces_error_and_lower_bound_has_expected_coverage(spark):
    rng, true_rates = random.Random(0), {}
    for domain in range(60):
        mean = rng.betavariate(2, 4)
        for host in range(15):
            true_rates[f"h{host}.d{domain}.com"] = rng.betavariate(
                20 * mean, 20 * (1 - mean)
            )
    samples = {
        host: [rng.random() < rate for _ in range(8)]
        for host, rate in true_rates.items()
    }
    observations = [
        (host, is_bad) for host, outcomes in samples.items() for is_bad in outcomes
    ]
    rows = host_reputations(
        table(spark, observations, "host string, is_bad boolean")
    ).collect()
    squared_error = sum((row.bad_share - true_rates[row.host]) ** 2 for row in rows)
    assert squared_error < 0.4 * sum(
        (sum(samples[host]) / 8 - true_rates[host]) ** 2 for host in true_rates
    )
    covered = [row.bad_share_bound <= true_rates[row.host] for row in rows]
    assert sum(covered) / len(covered) == pytest.approx(0.95, abs=0.05)


def test_labels_spam_pages(spark):
    cases = [
        (
            "http://a.test/",
            "<script>!!!###</script><p>Plain words, and enough of them!</p>",
            False,
        ),
        ("http://a.test/", "<p>buy$$$ now###</p>", True),
        ("http://big-casino.test/", None, True),
        ("http://roads.test/", "", None),
        (None, None, None),
    ]
    labeled = label_spam_pages(
        table(spark, [case[:2] for case in cases], "url string, html string")
    )
    assert [row.is_bad for row in labeled.collect()] == [case[2] for case in cases]


def test_empty_input_returns_no_rows(spark):
    assert filter_urls(table(spark, [], PAGES), table(spark, [], OUTCOMES)).count() == 0
