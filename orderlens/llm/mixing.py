"""Mix sources to target weights using balanced sampling with the cube method (Deville and Tillé, 2004).

A source's target determines the expected number of copies of each of its documents. The integer part is
always sampled. The flight phase rounds the fractional parts to 0 or 1 in random steps that preserve the
source's word count and document count. It runs in blocks, each of which leaves at most two fractional values;
these are regrouped and processed again until at most two per source remain. The landing phase then relaxes
the document count constraint, followed by the word count constraint. Every step is unbiased, so each
document's expected number of copies matches its source's target.
"""

from __future__ import annotations

import math
import random
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    explode,
    get,
    least,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from orderlens.functions import quoted
from orderlens.llm.corpus import deduplicate_by_id, split_words, written
from orderlens.operators.joins import join_lookup, union_all
from orderlens.operators.running import with_running_totals

BLOCK_DOCUMENTS = 1024
_ROUNDING_TOLERANCE = 1e-9

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: float = 2.0,
    seed: int = 0,
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Compute how many copies of each of the ``documents`` (doc_id, text, source) to include in the mix.

    ``budget`` times the total word count is allocated to the sources by ``weights``: either a mapping, in which
    missing sources have weight 0, or a sequence cycled over the sorted sources, nulls last. Each target is capped
    at ``max_repeats`` times the source's word count, and the excess is redistributed to the other sources. Returns
    doc_id, source, size (words), source_size, target, copies and taken (copies times size). A source's sampled
    word count differs from its target by less than one document, usually one of its shortest. Ties in size
    are broken by doc_id, so results are deterministic for a given ``seed``.

    Null text counts as zero words, a null source is treated as its own source, and a source with no words has
    a target of 0. Long texts are not truncated. Rows with a null id are dropped and the rest are deduplicated
    by id. Other columns are ignored, and empty input returns no rows.
    """
    if block_documents < 4:
        raise ValueError("Blocks must hold at least four documents")
    size = F.size(split_words("text")).cast("long").alias("size")
    doc_sizes = written(
        deduplicate_by_id(documents).select(
            col("doc_id").cast("long"), col("source").cast("string"), size
        )
    )
    sources = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    sources = _with_targets(
        written(_with_weights(written(sources), weights)), budget, max_repeats
    )
    max_blocks = math.ceil(
        (sources.agg(F.max("documents")).first()[0] or 1) / block_documents
    )

    pending = join_lookup(doc_sizes, sources, ["source"]).select(
        *doc_sizes.columns,
        "source_size",
        "target",
        coalesce(try_divide("target", "source_size"), lit(0.0)).alias("copies"),
        ceil(col("documents") / block_documents).alias("blocks"),
    )
    rounded_by_level = []
    while True:
        flight_result = written(
            _run_flight_phase_by_block(pending, seed, level=len(rounded_by_level))
        )
        rounded_by_level.append(flight_result.filter("copies = floor(copies)"))
        if max_blocks == 1:
            break
        next_block_count = ceil(2 * col("blocks") / block_documents)
        pending = flight_result.filter("copies != floor(copies)").withColumn(
            "blocks", next_block_count
        )
        max_blocks = math.ceil(2 * max_blocks / block_documents)
    plan = (
        union_all(rounded_by_level)
        .drop("blocks")
        .withColumn("copies", col("copies").cast("long"))
    )
    return plan.withColumn("taken", col("copies") * col("size"))


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Return the documents with all their columns, each repeated as many times as :func:`plan_mix` specifies."""
    documents = deduplicate_by_id(documents)
    plan = plan_mix(documents, weights, budget, max_repeats, seed)
    copy_counts = written(plan.filter("copies > 0").select("doc_id", "copies"))
    document_structs = documents.select(
        "doc_id", struct(*map(quoted, documents.columns)).alias("document")
    )
    copy_number = explode(sequence(lit(1), "copies")).alias("copy")
    return (
        document_structs.join(copy_counts, "doc_id")
        .select("document", copy_number)
        .select("document.*")
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_cases = [
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*weight_cases, lit(0.0)))
    numbered = with_running_totals(
        sources, [asc_nulls_last("source")], {"number": lit(1)}
    )
    weight_index = ((col("number") - 1) % len(weights)).cast("int")
    return numbered.withColumn(
        "weight", get(lit(list(map(float, weights))), weight_index)
    ).drop("number")


def _with_targets(sources: DataFrame, budget: float, max_repeats: float) -> DataFrame:
    """Add target word counts by water-filling: redistribute the excess of capped sources to the uncapped ones."""
    limit = max_repeats * col("source_size")
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight > limit
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, limit)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (
                next_rate := (budget * total_words - (capped_words or 0))
                / uncapped_weight
            )
            <= words_per_weight
        ):
            return sources.withColumn(
                "target", least(weight * words_per_weight, limit).cast("double")
            )
        words_per_weight = next_rate


def _run_flight_phase_by_block(df: DataFrame, seed: int, level: int) -> DataFrame:
    def sample_block(block: pa.Table) -> pa.Table:
        block = block.drop_columns("block").sort_by("doc_id")
        sizes = block["size"].to_pylist()
        copies = block["copies"].to_pylist()
        rng = random.Random(f"{seed} {level} {block['doc_id'][0]}")
        fractional_indices = run_flight_phase(sizes, copies, rng)
        if block["blocks"][0].as_py() == 1:
            run_landing_phase(sizes, copies, fractional_indices, rng)
        return block.set_column(
            block.column_names.index("copies"), "copies", pa.array(copies, pa.float64())
        )

    blocked = df.withColumn(
        "block", pmod(xxhash64("doc_id", lit(seed), lit(level)), "blocks")
    )
    return blocked.groupBy("source", "block").applyInArrow(
        sample_block, df.schema.toNullable()
    )


def run_flight_phase(
    sizes: Sequence[int], copies: list[float], rng: random.Random
) -> list[int]:
    """Randomly round ``copies`` in place, preserving their expected values, their sum and their ``sizes``-weighted sum.

    Returns the indices of the values that remain fractional, at most two. The longest unrounded document is
    always the pivot, so these are short documents, unless one is too long for all the others to offset.
    """
    word_counts = np.array(sizes, float)
    values = np.array(copies)
    indices = np.argsort(-word_counts, kind="stable")
    while len(indices := _remaining_fractional_indices(values, indices)) > 2:
        _take_random_step(
            values,
            indices,
            _balanced_direction(word_counts[indices], values[indices] % 1),
            rng,
        )
    copies[:] = values.tolist()
    return sorted(indices.tolist())


def run_landing_phase(
    sizes: Sequence[int],
    copies: list[float],
    fractional_indices: Sequence[int],
    rng: random.Random,
) -> None:
    """Randomly round the remaining ``copies`` in place without bias, preserving the word count until only one is left."""
    values = np.array(copies)
    indices = np.array(fractional_indices, int)
    while len(indices := _remaining_fractional_indices(values, indices)):
        first_size = sizes[indices[0]]
        last_size = sizes[indices[-1]]
        direction = (
            [1]
            if len(indices) == 1
            else [last_size, -first_size] if first_size or last_size else [1, -1]
        )
        _take_random_step(values, indices, np.array(direction, float), rng)
    copies[:] = values.tolist()


def _balanced_direction(word_counts: np.ndarray, fractions: np.ndarray) -> np.ndarray:
    """Return a direction in the null space of both constraints. The first document is the pivot, offset by the others."""
    pivot_size = word_counts[0]
    other_sizes = word_counts[1:]
    slack = np.minimum(fractions, 1 - fractions)[1:]
    if other_sizes[0] == other_sizes[-1]:
        return np.concatenate([[0, 1, -1], np.zeros(len(word_counts) - 3)])
    mean = slack @ other_sizes / slack.sum()
    slope = (pivot_size - mean) / (slack @ (other_sizes - mean) ** 2)
    return np.concatenate(
        [[1], -slack * (1 / slack.sum() + slope * (other_sizes - mean))]
    )


def _take_random_step(
    values: np.ndarray, indices: np.ndarray, direction: np.ndarray, rng: random.Random
) -> None:
    """Step forward or backward until a value reaches an integer, with probabilities that preserve expected values."""
    indices = indices[direction != 0]
    direction = direction[direction != 0]
    distance = -np.sign(direction) * values[indices] % 1
    magnitude = np.abs(direction)
    forward = (distance / magnitude).min()
    backward = ((1 - distance) / magnitude).min()
    values[indices] += direction * (
        forward if rng.random() * (forward + backward) < backward else -backward
    )


def _remaining_fractional_indices(
    values: np.ndarray, indices: np.ndarray
) -> np.ndarray:
    rounded = np.rint(values[indices])
    is_integer = np.abs(values[indices] - rounded) < _ROUNDING_TOLERANCE
    values[indices[is_integer]] = rounded[is_integer]
    return indices[~is_integer]
