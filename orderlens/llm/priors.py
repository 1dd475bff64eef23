"""Beta-binomial shrinkage of failure rates with empirical Bayes priors, implemented with the DataFrame API."""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, sqrt

# Minimum and maximum prior strength, in pseudo-observations. The upper bound keeps a rare group with
# a high failure rate detectable, even among many groups with near-identical rates.
WEAKEST, STRONGEST = 2.0, 100.0


def estimate_pooled_rate(groups: DataFrame) -> float:
    """Return the pooled rate of ``failures`` per ``trials``, with a 0.5 pseudocount per outcome to avoid 0 and 1."""
    failures, trials = groups.agg(F.sum("failures"), F.sum("trials")).first()
    return ((failures or 0) + 0.5) / ((trials or 0) + 1)


def estimate_prior_strength(
    groups: DataFrame, parent_keys: Sequence[str] = ()
) -> float:
    """Estimate the prior strength (alpha + beta) from the variance in rates among groups with the same ``parent_keys``.

    Uses the method of moments: overdispersion relative to the binomial gives the intraclass correlation,
    which is ``1 / (strength + 1)``. Returns the minimum strength if there are no sibling groups to compare.
    """
    trials = col("trials").cast("double")
    failures = col("failures").cast("double")
    parent_stats = (
        groups.filter(trials > 0)
        .groupBy(*parent_keys)
        .agg(
            (count("*") - 1).alias("siblings"),
            F.sum(trials).alias("trials"),
            F.sum(failures).alias("failures"),
            F.sum(trials * trials).alias("squared_trials"),
            F.sum(failures * failures / trials).alias("squared_failures"),
        )
        .filter((col("siblings") > 0) & (trials > 1))
    )
    variance = failures * (trials - failures) / (trials * (trials - 1))
    excess = (
        col("squared_failures")
        - failures * failures / trials
        - variance * col("siblings")
    )
    max_excess = variance * (trials - col("squared_trials") / trials - col("siblings"))
    excess, max_excess = parent_stats.agg(F.sum(excess), F.sum(max_excess)).first()
    if not max_excess or max_excess <= 0:
        return WEAKEST
    return (
        STRONGEST
        if excess <= 0
        else round(min(max(max_excess / excess - 1, WEAKEST), STRONGEST), 6)
    )


def posterior_mean(
    prior_mean: Column | float, strength: float, failures: Column, trials: Column
) -> Column:
    return (failures + prior_mean * strength) / (trials + strength)


def posterior_lower_bound(mean: Column, strength: Column, confidence: float) -> Column:
    """Return the one-sided ``confidence`` lower bound of a beta posterior with this ``mean`` and ``strength`` (alpha + beta).

    The Wilson score bound approximates the beta quantile: it has a closed form and stays between 0 and 1.
    """
    z = NormalDist().inv_cdf(confidence)
    margin = z * sqrt(greatest(mean * (1 - mean), lit(0.0)) * strength + z * z / 4)
    return (mean * strength + z * z / 2 - margin) / (strength + z * z)
