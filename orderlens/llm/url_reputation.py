"""URL filtering by explicit rules, falling back to an empirical Bayes host reputation.

Labelled outcomes are counted per host and smoothed with hierarchical beta-binomial priors. A host's
prior comes from the other hosts in its registered domain, a domain's from the other domains under its
suffix, and a suffix's from the whole crawl. As a result, a few bad pages are not enough to block a host,
while an unseen host in a bad domain starts with a high estimated bad rate.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    when,
)

from orderlens.llm import priors, urls
from orderlens.llm.corpus import written
from orderlens.llm.host_quality import QualityRules, measure
from orderlens.llm.site_lines import extract_visible_text
from orderlens.operators.joins import join_lookup

# Legitimate pages repeat their headline in the title, so allow more repetition than for documents.
PAGE_RULES = QualityRules(max_repeat_percent=50)


class Rule(NamedTuple):
    """An ``allow`` or ``block`` rule for a host and all its subdomains, matching paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def label_page_quality(pages: DataFrame, rules: QualityRules = PAGE_RULES) -> DataFrame:
    """Return outcomes (page_id, bad) for unlabelled ``pages`` (page_id, html), flagging text that fails a quality rule.

    Null or empty pages are bad, and long pages are not truncated. Duplicate rows are each labelled,
    and ids may be null. Other columns are ignored, and empty input returns no rows.
    """
    metrics = measure(
        pages.select("page_id", extract_visible_text("html").alias("text"))
    )
    return metrics.select("page_id", rules.failure().isNotNull().alias("bad"))


def evaluate_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[Rule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    long_suffixes: Collection[str] = urls.MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Assign a verdict to each row of ``pages`` (page_id, url) using ``rules`` and ``outcomes`` (page_id, bad).

    Returns page_id, host, path, rule, verdict, bad_rate and bad_rate_low. The longest matching rule
    applies, with ties going to ``block``. If no rule matches, a page is blocked when its host's bad
    page rate exceeds ``max_bad_rate`` with the given ``confidence``.

    A URL that is null or lacks ``://`` gets an empty host, which is evaluated like any other. Duplicate
    pages each get a verdict but are counted once; a page is bad if any of its outcomes is. Null outcomes
    and those with null or unknown ids are ignored; with no outcomes, reputation blocks nothing. Other
    columns are ignored, long URLs are not truncated, and empty ``pages`` returns no rows.
    """
    parsed_urls = pages.select(
        "page_id",
        urls.extract_host("url").alias("host"),
        urls.extract_path("url").alias("path"),
    )
    reputation = written(
        compute_host_reputation(parsed_urls, outcomes, confidence, long_suffixes)
    )
    host, path = col("host"), col("path")
    rules_by_priority = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block")
    )
    rule_matches = [
        when(rule.fits(host, path), array(lit(rule.name), lit(rule.verdict)))
        for rule in rules_by_priority
    ]
    matched_rule = coalesce(*rule_matches, lit(None).cast("array<string>"))
    reputation_verdict = when(col("bad_rate_low") > max_bad_rate, "block").otherwise(
        "allow"
    )
    return join_lookup(parsed_urls, reputation, ["host"]).select(
        "page_id",
        "host",
        "path",
        matched_rule[0].alias("rule"),
        coalesce(matched_rule[1], reputation_verdict).alias("verdict"),
        "bad_rate",
        "bad_rate_low",
    )


def compute_host_reputation(
    page_hosts: DataFrame,
    outcomes: DataFrame,
    confidence: float = 0.95,
    long_suffixes: Collection[str] = urls.MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Return the posterior mean and lower bound of the bad rate for each host in ``page_hosts`` (page_id, host)."""
    page_labels = outcomes.groupBy("page_id").agg(bool_or("bad").alias("bad"))
    hosts = written(
        page_hosts.select("page_id", "host")
        .distinct()
        .join(page_labels, "page_id", "left")
        .groupBy("host")
        .agg(count("bad").alias("trials"), count_if("bad").alias("failures"))
        .withColumn(
            "domain", urls.extract_registered_domain(col("host"), long_suffixes)
        )
        .withColumn("suffix", urls.extract_public_suffix(col("host"), long_suffixes))
    )
    host_strength = priors.estimate_prior_strength(hosts, ["domain"])
    domains = written(_aggregate_to_parent(hosts, host_strength, ["domain", "suffix"]))
    domain_strength = priors.estimate_prior_strength(domains, ["suffix"])
    suffixes = written(_aggregate_to_parent(domains, domain_strength, ["suffix"]))
    suffix_strength = priors.estimate_prior_strength(suffixes)

    suffixes = suffixes.withColumn("prior", lit(priors.estimate_pooled_rate(hosts)))
    domains = _with_prior(domains, domain_strength, suffixes, suffix_strength, "suffix")
    hosts = _with_prior(hosts, host_strength, domains, domain_strength, "domain")
    mean = priors.posterior_mean(
        col("prior"), host_strength, col("failures"), col("trials")
    )
    lower_bound = priors.posterior_lower_bound(
        mean, col("trials") + host_strength, confidence
    )
    return hosts.select(
        "host", mean.alias("bad_rate"), lower_bound.alias("bad_rate_low")
    )


def _effective_counts(strength: float) -> tuple[Column, Column]:
    """Return the effective failure and trial counts that a group contributes to its parent.

    Outcomes within a group are correlated, so even a very large host contributes at most
    ``strength + 1`` trials and cannot dominate its domain's estimate.
    """
    discount = (strength + 1) / (col("trials") + strength)
    return col("failures") * discount, col("trials") * discount


def _aggregate_to_parent(
    groups: DataFrame, strength: float, parent_keys: Sequence[str]
) -> DataFrame:
    failures, trials = _effective_counts(strength)
    return groups.groupBy(*parent_keys).agg(
        F.sum(failures).alias("failures"), F.sum(trials).alias("trials")
    )


def _with_prior(
    groups: DataFrame,
    strength: float,
    parents: DataFrame,
    parent_strength: float,
    join_key: str,
) -> DataFrame:
    """Add each group's leave-one-out ``prior``: its parent's posterior mean excluding the group's own counts."""
    parent_stats = parents.select(
        join_key,
        *(
            col(name).alias(f"parent_{name}")
            for name in ("prior", "failures", "trials")
        ),
    )
    failures, trials = _effective_counts(strength)
    prior = priors.posterior_mean(
        col("parent_prior"),
        parent_strength,
        col("parent_failures") - failures,
        col("parent_trials") - trials,
    )
    return join_lookup(groups, parent_stats, [join_key], "inner").select(
        *groups.columns, prior.alias("prior")
    )
