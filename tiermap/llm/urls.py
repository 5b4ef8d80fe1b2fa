"""URL filtering by explicit rules and empirical Bayes host reputation, in pure Spark SQL.

Bad-page rates follow a hierarchical beta-binomial model with four levels: host, registered domain, public suffix and
the whole crawl. The prior strength at each level is estimated from the data. Hosts with few labelled pages are shrunk
towards the rate of related hosts, while hosts with many are dominated by their own observations. A host is blocked
only if the lower posterior bound of its rate is high.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiermap.llm.frames import (
    lower_ascii,
    text_or_empty,
    unique_column_name,
    left_join_lookup,
)
from tiermap.operators.joins import join_skewed
from tiermap.sources.scratch import materialize_scratch_table

# Common multi-label public suffixes. For any other host, the suffix is its last label.
COMPOUND_SUFFIXES = (
    *(
        "ac.uk",
        "co.uk",
        "gov.uk",
        "org.uk",
        "com.au",
        "edu.au",
        "org.au",
        "co.nz",
        "co.za",
        "co.in",
        "co.jp",
        "co.kr",
    ),
    *(
        "com.ar",
        "com.br",
        "com.cn",
        "com.mx",
        "com.tr",
        "com.tw",
        "blogspot.com",
        "github.io",
    ),
)

# Keywords that indicate gambling, pharma spam, adult and link-farm sites.
SPAM_TERMS = (
    "casino",
    "poker",
    "bets",
    "betting",
    "pills",
    "viagra",
    "adult",
    "porn",
    "xxx",
    "spam",
    "ads",
)

# Bounds on the prior strength, in pages, and the default for a level with no siblings to compare.
_PRIOR_STRENGTH_RANGE = (1.0, 1000.0)
_DEFAULT_PRIOR_STRENGTH = 10.0

# Below this shape the cube root of a gamma variable is far from normal. Clamping `beta` to it can only lower a bound.
_MIN_BETA_SHAPE = 0.125


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"


def extract_host(url_col: str) -> Column:
    """Extract the ASCII-lowercased host, from the first :// to a /, ? or #. Empty if the URL is null or has no ://."""
    return lower_ascii(F.regexp_extract(text_or_empty(url_col), "://([^/?#]*)", 1))


def extract_path(url_col: str) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return F.regexp_extract(text_or_empty(url_col), "://[^/?#]*([^?#]*)", 1)


def label_pages(pages: DataFrame, spam_terms: Sequence[str] = SPAM_TERMS) -> DataFrame:
    """Heuristically label an unlabelled crawl, returning each `url` and a `bad` flag derived from its `html`.

    A page is bad if its visible text contains a spam term or is more than 5% symbols and exclamation marks.
    Pages with null HTML get a null label.
    """
    markup = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<[^<>]*+>"
    visible = pages.select(
        "url", F.regexp_replace("html", markup, " ").alias("visible")
    )
    is_spam = F.col("visible").rlike(
        rf"(?i)(?<![\p{{L}}\p{{N}}])(?:{'|'.join(spam_terms) or '(?!)'})(?!\p{{L}})"
    )
    is_symbol_heavy = F.expr("20 * regexp_count(visible, '[#*$%|!]') > length(visible)")
    return visible.select("url", (is_symbol_heavy | is_spam).alias("bad"))


def _with_domain_and_suffix(
    hosts: DataFrame, compound_suffixes: Sequence[str]
) -> DataFrame:
    """Add each host's registered `domain` and public `suffix`. An IP address is its own domain with an empty suffix."""
    hostname = F.regexp_replace("host", r"^.*@|\.?(:[0-9]*)?\z", "")
    is_ip = hostname.rlike(r"^([0-9.]+|\[.*\])\z")

    def last_labels(n_labels: int) -> Column:
        return F.substring_index(hostname, ".", -n_labels)

    suffix, domain = last_labels(1), last_labels(2)
    for n_labels in sorted({compound.count(".") + 1 for compound in compound_suffixes}):
        is_compound = last_labels(n_labels).isin(*compound_suffixes)
        suffix = F.when(is_compound, last_labels(n_labels)).otherwise(suffix)
        domain = F.when(is_compound, last_labels(n_labels + 1)).otherwise(domain)
    return hosts.withColumns(
        {
            "domain": F.when(is_ip, hostname).otherwise(domain),
            "suffix": F.when(is_ip, "").otherwise(suffix),
        }
    )


def _estimate_prior_strength(nodes: DataFrame, parent_keys: Sequence[str]) -> float:
    """Estimate the strength (alpha + beta) of the beta prior over the bad-page rates of sibling nodes.

    This is the within-node variance of the labels divided by the between-sibling variance of the true rates. Both are
    estimated by the method of moments (Kleinman, "Proportions with Extraneous Variance", 1973) and pooled over all
    parents. Nodes are weighted equally so that a very large host cannot dominate the estimate.
    """
    siblings = (
        nodes.filter("n > 0")
        .withColumn("share", F.expr("bad / n"))
        .groupBy(*parent_keys)
    )
    agg_exprs = [
        "sum(share * (1 - share)) AS spread",
        "sum(1 - 1 / n) AS repeats",
        "count(*) * var_pop(share) AS squares",
        "(count(*) - 1) * avg(1 / n) AS noise",
        "count(*) - 1 AS freedom",
    ]
    totals = (
        F.zeroifnull(F.sum(name))
        for name in ("spread", "repeats", "squares", "noise", "freedom")
    )
    within_ss, within_dof, between_ss, noise, between_dof = (
        siblings.agg(*map(F.expr, agg_exprs)).agg(*totals).first()
    )
    if between_dof <= 0 or within_dof <= 0:
        return _DEFAULT_PRIOR_STRENGTH
    within_var = within_ss / within_dof
    between_var = (between_ss - within_var * noise) / between_dof
    min_strength, max_strength = _PRIOR_STRENGTH_RANGE
    return (
        min(max(within_var / between_var, min_strength), max_strength)
        if between_var > 0
        else max_strength
    )


def _compute_posteriors(nodes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the posterior `alpha` and `beta` from each node's `n` and `bad` counts. `keys` are ordered coarse to fine.

    In the upward pass, a node contributes its effective sample size, which is limited by the prior strength so that
    one very large host cannot dominate its domain. In the downward pass, a node's prior is its parent's posterior
    excluding that contribution (leave-one-out).
    """
    if not keys:
        return nodes.selectExpr("*", "bad + 1 AS alpha", "n - bad + 1 AS beta")
    parent_keys = keys[:-1]
    strength = _estimate_prior_strength(nodes, keys[:-1])
    weighted = nodes.withColumn(
        "weight", (strength + 1) / (strength + F.greatest("n", F.lit(1.0)))
    )
    parents = weighted.groupBy(*parent_keys).agg(
        F.expr("sum(weight * n) AS n"), F.expr("sum(weight * bad) AS bad")
    )
    if parent_keys:
        parent_posteriors = _compute_posteriors(
            materialize_scratch_table(parents, "reputation"), parent_keys
        ).select(*parent_keys, "alpha", "beta")
        with_parent = join_skewed(weighted, parent_posteriors, parent_keys)
    else:
        root_posterior = _compute_posteriors(parents.fillna(0.0), parent_keys).first()
        with_parent = weighted.withColumns(
            {"alpha": F.lit(root_posterior.alpha), "beta": F.lit(root_posterior.beta)}
        )
    # The prior variance combines the between-sibling variance and the uncertainty in the parent's rate.
    damping = f"{strength}D / ({strength}D + alpha + beta - weight * n + 1)"
    evidence = {"alpha": "bad", "beta": "(n - bad)"}
    return with_parent.withColumns(
        {
            name: F.expr(f"({name} - weight * {count}) * {damping} + {count}")
            for name, count in evidence.items()
        }
    )


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Approximate the one-sided lower bound of a beta distribution at `confidence`, which must be in [0.5, 1).

    The odds of a beta variable are a ratio of two gamma variables, whose cube roots are nearly normal (Paulson, "An
    Approximate Normalization of the Analysis of Variance Distribution", 1942). This also handles the skewed posteriors
    of hosts with few labels, where the mean minus z standard deviations would not achieve the stated coverage.
    """
    if not 0.5 <= confidence < 1:
        raise ValueError("The confidence must be at least 0.5 and below 1")
    z = NormalDist().inv_cdf(confidence)
    bad_variance = 1 / (9 * alpha)
    good_variance = 1 / (9 * F.greatest(beta, F.lit(_MIN_BETA_SHAPE)))
    bad_mean = 1 - bad_variance
    good_mean = 1 - good_variance
    margin = bad_mean**2 - z**2 * bad_variance
    root = margin / (
        bad_mean * good_mean
        + z * F.sqrt(margin * good_variance + good_mean**2 * bad_variance)
    )
    odds = root**3 * good_variance / bad_variance
    return F.when(bad_mean > z * F.sqrt(bad_variance), 1 - 1 / (1 + odds)).otherwise(
        0.0
    )


def compute_host_reputation(
    page_labels: DataFrame,
    confidence: float = 0.95,
    compound_suffixes: Sequence[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Compute one reputation row per `host` from page labels with a `url` and a boolean `bad` (null if unknown).

    `n_labelled` and `n_bad` are row counts, including duplicates. `bad_rate` is the posterior mean of the host's
    bad-page rate, and `bad_rate_bound` is its lower bound at the given confidence.
    """
    counts = page_labels.groupBy(extract_host("url").alias("host")).agg(
        F.expr("double(count(bad)) AS n"), F.expr("double(count_if(bad)) AS bad")
    )
    hosts = materialize_scratch_table(
        _with_domain_and_suffix(counts, compound_suffixes), "hosts"
    )
    posteriors = _compute_posteriors(hosts, ["suffix", "domain", "host"])
    return posteriors.withColumn(
        "bound", beta_lower_bound(F.col("alpha"), F.col("beta"), confidence)
    ).selectExpr(
        "host",
        "domain",
        "suffix",
        "bigint(n) AS n_labelled",
        "bigint(bad) AS n_bad",
        "round(alpha / (alpha + beta), 9) AS bad_rate",
        "round(bound, 9) AS bad_rate_bound",
    )


def _match_longest_rule(rules: Sequence[UrlRule], host: Column, path: Column) -> Column:
    """Return the `name` and `verdict` of the longest matching rule. Block rules take precedence on ties."""
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("A rule's verdict is allow or block")
    ranked = sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            rule.verdict != "block",
            rule.host,
        ),
    )
    matches = (
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in ranked
    )
    return F.coalesce(
        *matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def classify_urls(
    pages: DataFrame,
    page_labels: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    compound_suffixes: Sequence[str] = COMPOUND_SUFFIXES,
    url_col: str = "url",
) -> DataFrame:
    """Add each URL's `host`, `path`, matching `rule` (if any), `verdict`, `bad_rate` and `bad_rate_bound`.

    A matching rule determines the verdict. Otherwise the URL is blocked only if its host's lower bound from
    `compute_host_reputation` exceeds `max_bad_rate`. A host without labels falls back to the reputation of its domain
    or suffix, and with no labels at all nothing is blocked by reputation. A URL that is null or has no :// gets an
    empty host and path.
    """
    unlabelled = pages.select(
        F.col(url_col).alias("url"), F.lit(None).cast("boolean").alias("bad")
    )
    reputation = compute_host_reputation(
        page_labels.select("url", "bad").union(unlabelled),
        confidence,
        compound_suffixes,
    )
    lookup = materialize_scratch_table(
        reputation.selectExpr("host AS key", "bad_rate", "bad_rate_bound"), "reputation"
    )

    lookup_col = unique_column_name(pages, "_reputation")
    joined = left_join_lookup(
        pages.withColumns(
            {"host": extract_host(url_col), "path": extract_path(url_col)}
        ),
        F.col("host"),
        lookup,
        lookup_col,
    )
    rule = _match_longest_rule(rules, F.col("host"), F.col("path"))
    rates = {name: F.col(lookup_col)[name] for name in ("bad_rate", "bad_rate_bound")}
    reputation_verdict = F.when(
        rates["bad_rate_bound"] > max_bad_rate, "block"
    ).otherwise("allow")
    verdict = F.coalesce(rule["verdict"], reputation_verdict)
    return joined.withColumns({"rule": rule["name"], "verdict": verdict, **rates}).drop(
        lookup_col
    )
