"""Tests for URL parsing, rule matching and host reputation shrinkage. All hosts are fictitious."""

import random
import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    add_conflicting_columns,
    generate_text,
    records,
)
from tests.support import assert_rows, get_executed_plan, frame
from tiermap.llm.queries import URL_RULES
from tiermap.llm.urls import (
    beta_lower_bound,
    compute_host_reputation,
    classify_urls,
    label_pages,
)
from tiermap.schemas import string_columns

OUTCOME_SCHEMA = {"url": "string", "bad": "boolean"}


def make_host_outcomes(host, good=0, bad=0, unknown=0):
    return [
        (f"https://{host}/", outcome)
        for outcome in [False] * good + [True] * bad + [None] * unknown
    ]


def test_parses_edge_case_urls_and_matches_rules(spark):
    cases = [
        (
            "https://A.Example.COM/en/x?q=/#f",
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        (
            "https://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        (
            "https://awww.example.com/en/",
            "awww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("https://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("https://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("https://example.com?u=http://net/es/", "example.com", "", None, "allow"),
        ("x://net/fr/\nmore#", "net", "/fr/\nmore", "net/fr/", "block"),
        ("https://a.net:80/es/", "a.net:80", "/es/", None, "allow"),
        ("https://É.planet/es/", "É.planet", "/es/", None, "allow"),
        ("file:///" + "a" * 100_000, "", "/" + "a" * 100_000, None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        *[(None, "", "", None, "allow")] * 2,
    ]
    pages_df = add_conflicting_columns(
        frame(spark, string_columns("url"), cases), "HOST", "verdict", "bad", "n"
    )
    classified_df = classify_urls(pages_df, frame(spark, OUTCOME_SCHEMA, []), URL_RULES)
    rows = records(classified_df)
    assert_rows(
        [
            tuple(row[name] for name in ("url", "host", "path", "rule", "verdict"))
            for row in rows
        ],
        cases,
    )
    assert_conflicting_columns_preserved(rows[0])
    assert not re.search(
        "Python|Pandas|NestedLoop|Cartesian", get_executed_plan(classified_df)
    )


REPUTABLE_SITES = [
    row
    for site in range(30)
    for subdomain in "abc"
    for row in make_host_outcomes(f"{subdomain}.fine{site}.org", 19, 1)
]
# A link farm among the reputable .org sites shows that reputation can vary between domains with the same suffix.
LINK_FARMS = [
    row
    for suffix in ("org", "co.uk")
    for subdomain in range(8)
    for row in make_host_outcomes(f"s{subdomain}.farm.{suffix}", 1, 19)
]


def assert_verdicts(spark, outcomes, expected):
    pages_df = frame(
        spark,
        OUTCOME_SCHEMA,
        [row for host in expected for row in make_host_outcomes(host, unknown=1)],
    )
    classified_df = classify_urls(
        pages_df,
        frame(spark, OUTCOME_SCHEMA, REPUTABLE_SITES + LINK_FARMS + outcomes),
        URL_RULES,
    )
    assert_rows(classified_df.select("host", "verdict"), expected.items())


def test_hosts_with_few_labels_inherit_parent_domain_reputation(spark):
    allowed_hosts = [
        "unlucky.fine1.org",
        "other.co.uk",
        "unheard.example",
        "192.0.2.7",
        "ruled.com",
    ]
    outcomes = (
        make_host_outcomes("unlucky.fine1.org", bad=1)
        + make_host_outcomes("ruled.com", bad=50)
        + [(None, None)]
    )
    assert_verdicts(
        spark,
        outcomes,
        {"user@new.farm.co.uk.:8080": "block"} | dict.fromkeys(allowed_hosts, "allow"),
    )


def test_hosts_with_many_labels_override_prior_without_changing_sibling_verdicts(spark):
    outcomes = make_host_outcomes("hacked.fine2.org", 30, 3000) + make_host_outcomes(
        "decent.farm.co.uk", 300, 5
    )
    expected = {
        "hacked.fine2.org": "block",
        "new.fine2.org": "allow",
        "decent.farm.co.uk": "allow",
    }
    assert_verdicts(spark, outcomes, expected | {"s1.farm.co.uk": "block"})


def test_shrinkage_reduces_error_and_lower_bound_is_calibrated(spark):
    rng = random.Random(3)
    true_rates = {}
    outcomes = []
    for site in range(100):
        domain_rate = rng.betavariate(2, 4)
        for subdomain in range(8):
            host = f"h{subdomain}.site{site}.{['org', 'net'][site % 2]}"
            true_rates[host] = rng.betavariate(30 * domain_rate, 30 * (1 - domain_rate))
            outcomes += [
                (f"http://{host}", rng.random() < true_rates[host])
                for _ in range(rng.randint(1, 20))
            ]
    hosts = compute_host_reputation(frame(spark, OUTCOME_SCHEMA, outcomes)).collect()
    raw_error = sum(
        (row.n_bad / row.n_labelled - true_rates[row.host]) ** 2 for row in hosts
    )
    assert (
        sum((row.bad_rate - true_rates[row.host]) ** 2 for row in hosts) < raw_error / 3
    )
    assert sum(row.bad_rate_bound <= true_rates[row.host] for row in hosts) / len(
        true_rates
    ) == pytest.approx(0.95, abs=0.04)


@pytest.mark.parametrize("confidence", [0.9, 0.95, 0.99])
def test_lower_bound_maintains_coverage_for_skewed_posteriors(spark, confidence):
    shapes = [0.001, 0.1, 0.5, 1.0, 3.0, 20.0, 5000.0]
    posteriors_df = frame(
        spark, {"alpha": "double", "beta": "double"}, product(shapes, shapes)
    )
    bounds_df = posteriors_df.withColumn(
        "bound", beta_lower_bound(F.col("alpha"), F.col("beta"), confidence)
    )
    for alpha, beta, bound in bounds_df.collect():
        samples = np.random.default_rng(0).beta(alpha, beta, 100_000)
        assert np.mean(samples >= bound) >= confidence - 0.015
        if beta >= 0.5:
            assert bound == pytest.approx(
                np.quantile(samples, 1 - confidence), abs=0.02
            )


def test_pages_are_labelled_by_visible_text(spark):
    cases = {
        f"<script>if (a || b || !c) {{'</p>|||||||||||||'}}</script><p class='ads'>{generate_text(1, 20)} alphabets</p>": False,
        "<p>BUY!! NOW!! $$$</p>": True,
        f"<p>{generate_text(1, 20)}</p><footer>best-casino.example</footer>": True,
        "<" * 100_000: False,
        "": False,
        None: None,
    }
    pages_df = frame(spark, string_columns("url", "html"), zip(cases, cases))
    assert_rows(label_pages(pages_df), cases.items())
