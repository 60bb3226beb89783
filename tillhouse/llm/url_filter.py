"""Filter pages using manual allow/block rules and host reputation scores.

Reputation is a hierarchical empirical Bayes estimate. A host's bad-page rate has a beta prior
centred on the rate of its registered domain, which is shrunk toward its public suffix, which is
shrunk toward the global rate. The prior strength at each level is estimated from the variance
between its groups. A host with few labels therefore scores close to its domain, while one with many
scores close to its observed rate. A host is blocked only if the lower credible bound of its rate
exceeds the threshold. The implementation uses only built-in DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.expressions import url_host, url_path
from tillhouse.llm.rows import with_join_hint, join_lookup
from tillhouse.session import materialize
from tillhouse.sources.staging import ParquetStager, staging

# Common multi-label public suffixes. Every top-level domain is also treated as a suffix.
COMMON_SUFFIXES = (
    "ac.jp",
    "ac.uk",
    "blogspot.com",
    "co.id",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.hk",
    "com.mx",
    "com.sg",
    "com.tr",
    "com.tw",
    "edu.au",
    "github.io",
    "gov.au",
    "gov.uk",
    "ne.jp",
    "net.au",
    "or.jp",
    "org.au",
    "org.uk",
)

# Ordered from least to most specific.
_HIERARCHY_LEVELS = ("world", "suffix", "domain", "host")
# Prior strength as a pseudo-count of pages: minimum, fallback when it cannot be estimated, maximum.
_WEAKEST_PRIOR = 1.0
_USUAL_PRIOR = 10.0
_FIRMEST_PRIOR = 1_000.0


class Rule(NamedTuple):
    """An allow/block rule for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def classify_urls(
    pages_df: DataFrame,
    outcomes_df: DataFrame,
    rules: Sequence[Rule] = (),
    max_bad_share: float = 0.5,
    confidence: float = 0.95,
    suffixes: Sequence[str] = COMMON_SUFFIXES,
) -> DataFrame:
    """Classify each row of `pages_df` (page_id, url) using the labels in `outcomes_df` (url, bad).

    Returns `page_id`, `host`, `path`, `rule`, `verdict` (allow or block), and `bad_share` and
    `bad_share_low` from `compute_host_reputation`. The longest matching rule takes precedence, with
    ties going to the first listed. If no rule matches, a page is blocked when its host's
    `bad_share_low` exceeds `max_bad_share`. `rules` are inlined into the query plan, so they should
    be a short list of manual overrides.

    A null URL, or one without `://`, gets an empty host and path, and the empty host is scored like
    any other. Null and duplicate ids are passed through. With no outcomes, only rules can block a
    page. Empty input gives an empty result. URLs may be any length, and extra columns are ignored.
    """
    url = F.col("url")
    host = F.col("host")
    path = F.col("path")
    parsed_df = pages_df.select(
        "page_id", url_host(url).alias("host"), url_path(url).alias("path")
    )
    reputation_df = compute_host_reputation(
        parsed_df.select("host"), outcomes_df, confidence, suffixes
    )
    reputation_df = reputation_df.select("host", "bad_share", "bad_share_low")

    def build_decision(rule: str | None, verdict: Column | str) -> Column:
        return F.struct(
            F.lit(rule).cast("string").alias("rule"), F.lit(verdict).alias("verdict")
        )

    rule_decisions = [
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            build_decision(rule.host + rule.path, rule.verdict),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    reputation_verdict = F.when(
        F.col("bad_share_low") > max_bad_share, "block"
    ).otherwise("allow")
    scored_df = join_lookup(parsed_df, reputation_df, "host")
    scored_df = scored_df.withColumn(
        "decision",
        F.coalesce(*rule_decisions, build_decision(None, reputation_verdict)),
    )
    return scored_df.select(
        "page_id", "host", "path", "decision.*", "bad_share", "bad_share_low"
    )


def compute_host_reputation(
    hosts_df: DataFrame,
    outcomes_df: DataFrame,
    confidence: float = 0.95,
    suffixes: Sequence[str] = COMMON_SUFFIXES,
) -> DataFrame:
    """Score each distinct host in `hosts_df` or `outcomes_df` (url, bad).

    Returns `host`, `domain`, `suffix`, the `labelled` and `bad` page counts, the posterior mean
    `bad_share`, and `bad_share_low`, its approximate lower credible bound at `confidence`.
    Rows where `bad` is null are treated as unlabelled.
    """
    is_bad = F.col("bad").cast("boolean")
    labels_df = outcomes_df.select(
        url_host(F.col("url")).alias("host"), is_bad.alias("bad")
    )
    labels_df = labels_df.unionByName(
        hosts_df.select("host").dropna(), allowMissingColumns=True
    )
    counts_df = labels_df.groupBy("host").agg(
        F.count(is_bad).alias("labelled"), F.count_if(is_bad).alias("bad")
    )
    with staging(hosts_df.sparkSession) as stage:
        counts_df = stage(_with_host_hierarchy(counts_df, suffixes))
        # Use the Jeffreys prior for the global rate.
        global_rate = ((F.sum("bad") + 0.5) / (F.sum("labelled") + 1)).alias(
            "bad_share"
        )
        posterior_df = stage(counts_df.groupBy("world").agg(global_rate))
        for depth in range(2, len(_HIERARCHY_LEVELS) + 1):
            posterior_df = _compute_beta_posteriors(
                counts_df, _HIERARCHY_LEVELS[:depth], posterior_df, stage
            )
        lower_bound = _wilson_lower_bound(
            F.col("bad_share"), F.col("evidence"), confidence
        ).alias("bad_share_low")
        return materialize(
            posterior_df.select(
                "host", "domain", "suffix", "labelled", "bad", "bad_share", lower_bound
            )
        )


def _with_host_hierarchy(hosts_df: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Add the parent levels of `host`, ignoring userinfo and port. An IP is its own domain."""
    hostname = F.regexp_replace(
        F.substring_index("host", "@", -1), r"\.?(:[0-9]*)?\z", ""
    )
    suffix_depth = F.lit(1)
    for num_labels in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        is_known_suffix = F.substring_index(hostname, ".", -num_labels).isin(*suffixes)
        suffix_depth = F.when(is_known_suffix, num_labels).otherwise(suffix_depth)
    is_ip_address = hostname.rlike(r"^(\[.*\]|[0-9.]+)\z")

    def get_last_labels(num_labels: Column) -> Column:
        return F.call_function("substring_index", hostname, F.lit("."), -num_labels)

    return hosts_df.withColumns(
        {
            "world": F.lit(""),
            "suffix": F.when(is_ip_address, "").otherwise(
                get_last_labels(suffix_depth)
            ),
            "domain": F.when(is_ip_address, hostname).otherwise(
                get_last_labels(suffix_depth + 1)
            ),
        }
    )


def _compute_beta_posteriors(
    counts_df: DataFrame,
    levels: Sequence[str],
    parent_df: DataFrame,
    stage: ParquetStager,
) -> DataFrame:
    """Compute the posterior mean and effective sample size (`evidence`) per last-level group."""
    parent_cols = list(levels[:-1])
    priors_df = parent_df.select(*parent_cols, F.col("bad_share").alias("prior"))
    groups_df = counts_df.groupBy(*levels).agg(
        *(F.sum(c).alias(c) for c in ("labelled", "bad"))
    )
    groups_df = stage(groups_df.join(with_join_hint(priors_df), parent_cols))
    strength = _estimate_prior_strength(groups_df, parent_cols)
    sample_size = F.col("labelled") + strength
    mean = (F.col("bad") + strength * F.col("prior")) / sample_size
    return groups_df.withColumns({"bad_share": mean, "evidence": sample_size})


def _estimate_prior_strength(groups_df: DataFrame, parent_cols: Sequence[str]) -> float:
    """Estimate the beta-binomial alpha + beta from the ANOVA intraclass correlation estimate."""
    parent_stats = groups_df.filter("labelled > 0").groupBy(*parent_cols)
    parent_stats = parent_stats.agg(
        F.expr("count(*) AS members"),
        F.expr("double(sum(labelled)) AS pages"),
        F.expr("double(sum(bad)) AS bad"),
        F.expr("sum(pow(bad, 2) / labelled) AS fitted"),
        F.expr("sum(pow(labelled, 2)) AS squares"),
    )
    mean_sq_between, mean_sq_within, effective_group_size = parent_stats.selectExpr(
        "try_divide(sum(fitted - bad * bad / pages), sum(members - 1))",
        "try_divide(sum(bad - fitted), sum(pages - members))",
        "try_divide(sum(pages - squares / pages), sum(members - 1))",
    ).first()
    if mean_sq_between is None or mean_sq_within is None:
        return _USUAL_PRIOR
    if mean_sq_between <= mean_sq_within:
        return _FIRMEST_PRIOR
    strength = round(
        effective_group_size * mean_sq_within / (mean_sq_between - mean_sq_within), 6
    )
    return min(max(strength, _WEAKEST_PRIOR), _FIRMEST_PRIOR)


def _wilson_lower_bound(mean: Column, sample_size: Column, confidence: float) -> Column:
    """Approximate a lower beta quantile with the Wilson score bound, which stays above 0."""
    scaled_z_sq = NormalDist().inv_cdf(confidence) ** 2 / (sample_size + 1)
    margin = F.sqrt(scaled_z_sq * mean * (1 - mean) + scaled_z_sq * scaled_z_sq / 4)
    return (mean + scaled_z_sq / 2 - margin) / (1 + scaled_z_sq)
