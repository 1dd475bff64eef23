"""Test host shrinkage estimates and verdicts against a pure Python reference model. All hosts are synthetic."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest

from orderlens.llm.host_quality import evaluate_quality
from orderlens.llm.priors import STRONGEST, WEAKEST
from orderlens.llm.url_reputation import evaluate_urls
from tests.llm.samples import documents, pages, generate_text

Z = 1.6448536269514722


def strength(groups: dict[tuple, tuple[float, float]]) -> float:
    """Estimate the prior strength by the method of moments.

    ``groups`` maps each key, which is prefixed by its parent's key, to (failures, trials).
    """
    excess_variance = max_excess_variance = 0.0
    for parent in {key[:-1] for key in groups}:
        children = [
            counts for key, counts in groups.items() if key[:-1] == parent and counts[1]
        ]
        failures, trials = map(sum, zip(*children))
        rate = failures / trials
        variance = rate * (1 - rate) * trials / (trials - 1)
        excess_variance += sum(
            n * (k / n - rate) ** 2 for k, n in children
        ) - variance * (len(children) - 1)
        max_excess_variance += variance * (
            trials - sum(n * n for _, n in children) / trials - len(children) + 1
        )
    return (
        min(max(max_excess_variance / excess_variance - 1, WEAKEST), STRONGEST)
        if excess_variance > 0
        else STRONGEST
    )


def expected_posteriors(
    hosts: dict[tuple, tuple[int, int]],
) -> tuple[dict[tuple, tuple[float, float]], float]:
    """Return each host's posterior mean and lower bound, and the host-level prior strength.

    Each key is the host's path from the top of the hierarchy.
    """
    failures, trials = map(sum, zip(*hosts.values()))
    groups = hosts
    effective_counts = {}
    strengths = {}
    for depth in range(len(next(iter(hosts))), 0, -1):
        strengths[depth], parents = strength(groups), defaultdict(lambda: (0, 0))
        for key, (k, n) in groups.items():
            effective_counts[key] = [
                count * (strengths[depth] + 1) / (n + strengths[depth])
                for count in (k, n)
            ]
            parents[key[:-1]] = tuple(
                map(sum, zip(parents[key[:-1]], effective_counts[key]))
            )
        groups = parents
    posteriors = {}
    for host, (k, n) in hosts.items():
        mean = (failures + 0.5) / (trials + 1)
        for depth in range(1, len(host)):
            siblings = [
                counts
                for key, counts in effective_counts.items()
                if key[:-1] == host[:depth] and key != host[: depth + 1]
            ]
            weight = sum(counts[1] for counts in siblings) + strengths[depth]
            mean = (
                sum(counts[0] for counts in siblings) + mean * strengths[depth]
            ) / weight
        weight = n + strengths[len(host)]
        mean = (k + mean * strengths[len(host)]) / weight
        margin = Z * math.sqrt(mean * (1 - mean) / weight + (Z / (2 * weight)) ** 2)
        posteriors[host] = mean, (mean + Z * Z / (2 * weight) - margin) / (
            1 + Z * Z / weight
        )
    return posteriors, strengths[max(strengths)]


def sample_trial_counts(rng: random.Random, rate: float) -> tuple[int, int]:
    host_rate = rng.betavariate(8 * rate, 8 * (1 - rate))
    trials = rng.choice([0, 1, 5, 20, 60])
    return sum(rng.random() < host_rate for _ in range(trials)), trials


def test_url_reputation_matches_hierarchical_reference_model(spark):
    rng = random.Random(1)
    max_rates = {"test": 0.9, "example": 0.4}
    rates = {
        (suffix, f"d{i}"): rng.uniform(0.05, max_rates[suffix])
        for suffix in max_rates
        for i in range(8)
    }
    hosts = {
        (*domain, f"h{i}"): sample_trial_counts(rng, rate)
        for domain, rate in rates.items()
        for i in range(6)
    }
    crawl = list(
        enumerate(
            (host, None if i == n else i < k)
            for host, (k, n) in hosts.items()
            for i in range(n + 1)
        )
    )
    urls_df = pages(
        spark,
        [(page_id, f"http://{'.'.join(host[::-1])}/") for page_id, (host, _) in crawl],
    )
    outcomes_df = spark.createDataFrame(
        [(page_id, is_bad) for page_id, (_, is_bad) in crawl],
        "page_id long, bad boolean",
    )
    expected, host_strength = expected_posteriors(hosts)
    verdicts = evaluate_urls(urls_df, outcomes_df).collect()
    assert WEAKEST < host_strength < STRONGEST and {
        row.verdict for row in verdicts
    } == {"allow", "block"}
    for row in verdicts:
        mean, lower_bound = expected[tuple(row.host.split(".")[::-1])]
        assert (row.bad_rate, row.bad_rate_low) == pytest.approx(
            (mean, lower_bound), rel=1e-5
        )
        assert (row.verdict == "block") == (lower_bound > 0.5)


def test_host_failure_rates_and_filtering_match_reference_model(spark):
    rng = random.Random(2)
    hosts = {(f"h{i}",): sample_trial_counts(rng, 0.45) for i in range(70)}
    rows = list(
        enumerate((host, i < k) for host, (k, n) in hosts.items() for i in range(n))
    )
    corpus_df = documents(
        spark,
        [
            (i, "too short" if fails else generate_text(i, 20), host[0])
            for i, (host, fails) in rows
        ],
    )
    expected, host_strength = expected_posteriors(hosts)
    verdicts = sorted(evaluate_quality(corpus_df).collect())
    assert WEAKEST < host_strength < STRONGEST and {row.reason for row in verdicts} == {
        None,
        "short",
        "host",
    }
    for row, (_, (host, fails)) in zip(verdicts, rows, strict=True):
        assert row.host_failure_rate == pytest.approx(expected[host][0], rel=1e-5)
        assert row.kept == (not fails and expected[host][1] <= 0.5)
