"""Tests for source mixing targets and balanced sampling with the cube method."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from orderlens.llm import queries
from orderlens.llm.mixing import (
    run_flight_phase,
    run_landing_phase,
    mix_sources,
    plan_mix,
)
from tests.llm.samples import EDGE_CASE_TEXTS, documents, load_sample_texts


def expected_mixing_targets(
    sizes: dict, weights: dict, budget: float, max_repeats: float
) -> dict:
    capped: dict = {}
    while uncapped := [source for source in sizes if source not in capped]:
        budget_per_weight = (budget * sum(sizes.values()) - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        newly_capped = {
            source: max_repeats * sizes[source]
            for source in uncapped
            if budget_per_weight * weights[source] > max_repeats * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: budget_per_weight * weights[source] for source in uncapped
            }
        capped |= newly_capped
    return capped


def assert_balanced(plan: list, texts: dict[int, str]) -> None:
    assert sorted((row.doc_id, row.size) for row in plan) == sorted(
        (i, len(text.encode().split())) for i, text in texts.items()
    )
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = expected_mixing_targets(
        sizes,
        {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)},
        1.5,
        2,
    )
    for source, rows in rows_by_source.items():
        assert all(
            row.source_size == sizes[source]
            and row.target == pytest.approx(targets[source])
            for row in rows
        )
        assert all(
            row.copies in (0, 1, 2) and row.taken == row.copies * row.size
            for row in rows
        )
        assert abs(sum(row.taken for row in rows) - targets[source]) <= max(
            row.size for row in rows
        )
        assert (
            abs(
                sum(row.copies for row in rows)
                - len(rows) * targets[source] / (sizes[source] or 1)
            )
            < 2
        )


def test_flight_phase_preserves_totals_and_expected_values():
    sizes = [50, 31, 31, 31, 8, 5, 0, 2]
    initial_copies = [0.3, 0.5, 0.9, 1.2, 0.5, 1.0, 0.25, 1.75]
    outcomes = []
    for seed in range(4_000):
        copies = list(initial_copies)
        fractional_indices = run_flight_phase(sizes, copies, random.Random(seed))
        assert (
            len(fractional_indices) <= 2
            and [i for i, value in enumerate(copies) if value % 1] == fractional_indices
        )
        assert (sum(copies), np.dot(sizes, copies)) == pytest.approx(
            (sum(initial_copies), np.dot(sizes, initial_copies))
        )
        outcomes.append(copies)
    assert np.mean(outcomes, axis=0) == pytest.approx(initial_copies, abs=0.03)


def simulate_sampling_outcomes(
    sizes: list[int], rate: float, n_trials: int
) -> np.ndarray:
    outcomes = [[rate] * len(sizes) for _ in range(n_trials)]
    for seed, copies in enumerate(outcomes):
        rng = random.Random(seed)
        run_landing_phase(sizes, copies, run_flight_phase(sizes, copies, rng), rng)
    return np.array(outcomes)


@pytest.mark.parametrize(
    ("sizes", "rate"),
    [
        ([9_000, 700, 300, 120, 120, 45, 8, 0], 0.3),
        ([900, 850, 400, 90, 60, 7], 1.77),
        ([5, 5, 5], 0.5),
        ([8], 0.1),
    ],
)
def test_landing_phase_preserves_inclusion_probabilities_with_skewed_sizes(sizes, rate):
    outcomes = simulate_sampling_outcomes(sizes, rate, 3_000)
    assert set(outcomes.flat) == {rate // 1, rate // 1 + 1}
    assert outcomes.mean(axis=0) == pytest.approx([rate] * len(sizes), abs=0.03)


def test_landing_error_is_below_median_document_size():
    sizes = np.random.default_rng(0).lognormal(5.5, 1, 500).astype(int).tolist()
    assert np.abs(
        (simulate_sampling_outcomes(sizes, 0.3, 20) - 0.3) @ sizes
    ).max() < np.median(sizes)


def test_source_mix_is_balanced_on_sample(spark, sample_dir):
    plan = queries.source_mix(spark, sample_dir).collect()
    sampled_words = Counter()
    assert_balanced(plan, load_sample_texts(sample_dir))
    for row in plan:
        sampled_words[row.source, row.target] += row.taken
    assert (
        np.median(
            [
                abs(n_words / target - 1)
                for (_, target), n_words in sampled_words.items()
            ]
        )
        < 0.005
    )


def test_plan_mix_handles_edge_cases_and_empty_input(odd_documents, no_documents):
    assert_balanced(plan_mix(odd_documents, (3, 1, 2), 1.5).collect(), EDGE_CASE_TEXTS)
    assert plan_mix(no_documents, (3, 1, 2)).collect() == []


def test_multilevel_plan_is_balanced_and_independent_of_partitioning(spark):
    rng = random.Random(0)
    rows = [
        (
            i,
            "word " * rng.randrange(60),
            rng.choice(["hot", "hot", "hot", "b", "c", None]),
        )
        for i in range(600)
    ]
    rows += [(600, None, "wordless")]
    plans = [
        sorted(
            plan_mix(
                documents(spark, rows).repartition(n_partitions),
                (3, 1, 2),
                1.5,
                block_documents=16,
            ).collect()
        )
        for n_partitions in (1, 5)
    ]
    assert plans[0] == plans[1]
    assert_balanced(plans[0], {i: text or "" for i, text, _ in rows})


def test_named_weights_upsample_documents_and_drop_unlisted_sources(spark):
    corpus_df = documents(
        spark,
        [(i, "ten words " * 5, ["a", None, "unlisted"][i % 3]) for i in range(60)],
    )
    mixed_df = mix_sources(corpus_df, {"a": 3, None: 1}, budget=5 / 6)
    assert mixed_df.columns == corpus_df.columns
    source_counts = Counter(row.source for row in mixed_df.collect())
    assert (
        source_counts["a"] in (37, 38)
        and source_counts[None] in (12, 13)
        and "unlisted" not in source_counts
    )
