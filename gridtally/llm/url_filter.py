"""Filter pages by URL using explicit allow/block rules, falling back to host reputation.

Reputation is the fraction of a host's labelled pages that are good, shrunk towards its registered
domain, which is in turn shrunk towards its suffix. As a result, a new subdomain of a spam domain is
blocked even without labels of its own, and a single bad page is not enough to block a host.
"""

from collections.abc import Collection, Mapping
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.llm import urls
from gridtally.llm.shrinkage import compute_hierarchical_posteriors, posterior_bound
from gridtally.operators.joins import salted_join

ALLOW, BLOCK = "allow", "block"


def _longest_matching_rule(rules: Mapping[str, str]) -> Column:
    """Return the longest matching ``rule`` and its ``verdict``, preferring block rules on ties."""
    no_match = F.lit(None).cast("struct<rule string, verdict string>")
    rule_exprs = []
    for rule in sorted(
        rules, key=lambda rule: (-len(rule), rules[rule] != BLOCK, rule)
    ):
        if rules[rule] not in (ALLOW, BLOCK):
            raise ValueError(
                f"The rule {rule} must say {ALLOW} or {BLOCK}, not {rules[rule]}."
            )
        rule_host, slash, path_prefix = rule.partition("/")
        is_match = F.concat(F.lit("."), "host").endswith(f".{rule_host.lower()}")
        is_match &= F.col("path").startswith(slash + path_prefix)
        rule_struct = F.struct(
            F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict")
        )
        rule_exprs.append(F.when(is_match, rule_struct))
    return F.coalesce(*rule_exprs, no_match)


def compute_host_reputations(
    pages: DataFrame,
    confidence: float = 0.95,
    suffixes: Collection[str] = urls.COMPOUND_SUFFIXES,
) -> DataFrame:
    """Compute host reputations from ``url`` and ``outcome`` (1 good, 0 bad, null unlabelled).

    Returns ``host``, ``domain``, ``n_pages``, ``n_labelled``, the posterior mean as ``reputation``,
    and the one-sided ``lower_bound`` and ``upper_bound`` at the given ``confidence`` level.
    """
    parts = urls.extract_suffix_and_domain(F.col("host"), suffixes)
    hosts = pages.select(urls.host("url").alias("host"), "outcome").withColumn(
        "parts", parts
    )
    levels = ["suffix", "domain", "host"]
    z = NormalDist().inv_cdf(confidence)
    return compute_hierarchical_posteriors(
        hosts.select("parts.*", "host", "outcome"), levels
    ).select(
        "host",
        "domain",
        F.col("n_rows").alias("n_pages"),
        F.col("n_outcomes").alias("n_labelled"),
        posterior_bound(0).alias("reputation"),
        posterior_bound(-z).alias("lower_bound"),
        posterior_bound(z).alias("upper_bound"),
    )


def classify_urls(
    pages: DataFrame,
    rules: Mapping[str, str] | None = None,
    min_rate: float = 0.5,
    strict: bool = False,
    confidence: float = 0.95,
    suffixes: Collection[str] = urls.COMPOUND_SUFFIXES,
) -> DataFrame:
    """Classify each row of ``page_id``, ``url`` and ``outcome`` as allowed or blocked.

    ``rules`` maps a host and path prefix, such as ``example.net/en/``, to a verdict for that host
    and its subdomains. If no rule matches, a page is blocked when its host's upper bound (lower
    bound if ``strict``) is below ``min_rate``; a bound equal to ``min_rate`` is allowed.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the columns from
    ``compute_host_reputations``. URLs that are null or lack ``://`` have an empty host and path
    and share one reputation. Every row is classified and counted regardless of its id, including
    duplicates. With no labels, all reputations are 0.5. Empty input produces an empty result.
    """
    reputations = compute_host_reputations(pages, confidence, suffixes)
    parsed = pages.select(
        "page_id", urls.host("url").alias("host"), urls.path("url").alias("path")
    )
    parsed = parsed.withColumn("fitting", _longest_matching_rule(rules or {}))
    bound = F.col("lower_bound" if strict else "upper_bound")
    reputation_verdict = F.when(bound < min_rate, BLOCK).otherwise(ALLOW)
    return salted_join(
        parsed, reputations, ["host"], ["page_id", "path"], weight="n_pages"
    ).select(
        "page_id",
        "host",
        "path",
        "fitting.rule",
        F.coalesce("fitting.verdict", reputation_verdict).alias("verdict"),
        *reputations.drop("host").columns,
    )
