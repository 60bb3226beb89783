"""Tests for URL rules and host reputation, using synthetic hosts."""

import numpy as np
import pytest

from tests.llm.corpus import collect_by_id, table
from tests.support import LARGE_DATA_CONF
from tillhouse.llm.queries import URL_RULES
from tillhouse.llm.url_filter import compute_host_reputation, classify_urls
from tillhouse.session import settings, create_small_df

PAGES = "page_id long, url string"
OUTCOMES = "url string, bad boolean"

# URL -> expected (host, path, rule, verdict) when there are no labelled pages.
URL_RULE_CASES = {
    "https://A.Example.NET/en/x?q=/#f": (
        "a.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ),
    "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "https://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
    "ftp://net/": ("net", "/", "net/", "block"),
    "http://a.net": ("a.net", "", None, "allow"),
    "http://a.net?to=/x": ("a.net", "", None, "allow"),
    "http://a.net:80/": ("a.net:80", "/", None, "allow"),
    "http://internet/": ("internet", "/", None, "allow"),
    "http://É.org/fr/\nb://c": ("É.org", "/fr/\nb://c", "org/fr/", "allow"),
    "://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
    "http://a.net/" + "x" * 100_000: ("a.net", "/" + "x" * 100_000, "net/", "block"),
    "example.net/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def create_outcomes_df(spark, counts):
    rows = [
        (f"http://{host}/", n < bad)
        for host, (bad, total) in counts.items()
        for n in range(total)
    ]
    return table(
        spark, [*rows, ("http://unlabelled.test/", None), (None, None)], OUTCOMES
    )


def test_applies_longest_matching_rule_to_each_row(spark):
    rows = [*enumerate(URL_RULE_CASES), (0, next(iter(URL_RULE_CASES))), (None, None)]
    actual = classify_urls(
        table(spark, rows, PAGES), table(spark, [], OUTCOMES), URL_RULES
    ).collect()
    expected = [(page_id, *URL_RULE_CASES[url]) for page_id, url in rows]
    assert sorted((row[:5] for row in actual), key=repr) == sorted(expected, key=repr)


def test_hosts_with_few_labels_inherit_domain_reputation(spark):
    counts = {
        f"{name}.site{n}.co.uk": (n % 3, 30) for n in range(12) for name in ("www", "m")
    }
    counts |= {f"{name}.spam.co.uk": (38, 40) for name in "abcdefgh"}
    counts |= {"honest.spam.co.uk": (2, 40), "unlucky.site0.co.uk": (1, 1)}
    expected = {
        "a.spam.co.uk": "block",
        "unseen.spam.co.uk": "block",
        "user@other.spam.co.uk:8080": "block",
        "honest.spam.co.uk": "allow",
        "unlucky.site0.co.uk": "allow",
        "unseen.co.uk": "allow",
        "192.0.2.1": "allow",
    }
    pages_df = table(spark, [(1, f"https://{host}/") for host in expected], PAGES)
    with settings(spark, LARGE_DATA_CONF):
        verdicts_df = classify_urls(
            pages_df, create_outcomes_df(spark, counts), confidence=0.8
        )
        assert dict(verdicts_df.select("host", "verdict").collect()) == expected


def test_prior_is_fitted_and_lower_bound_has_nominal_coverage(spark):
    rng = np.random.default_rng(4)
    true_shares = {
        f"h{n}.one.test": share for n, share in enumerate(rng.beta(3, 7, 600))
    }
    counts = {
        host: (int(rng.binomial(20, share)), 20) for host, share in true_shares.items()
    }
    empty_hosts_df = create_small_df(spark, [], "host string")
    reputations = collect_by_id(
        compute_host_reputation(empty_hosts_df, create_outcomes_df(spark, counts)),
        "host",
    )
    for host, (bad, labelled) in counts.items():
        assert reputations[host][1:5] == ("one.test", "test", labelled, bad)
        assert reputations[host].bad_share == pytest.approx(
            (bad + 3) / (labelled + 10), abs=0.03
        )
    covered = [
        reputations[host].bad_share_low < share for host, share in true_shares.items()
    ]
    assert 0.92 < np.mean(covered) < 0.98


def test_empty_table_returns_no_verdicts(spark):
    assert classify_urls(table(spark, [], PAGES), table(spark, [], OUTCOMES)).isEmpty()
