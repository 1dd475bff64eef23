"""Rule-based quality filtering of documents and their hosts, using only the DataFrame API.

Each document's metrics are checked against a few rules. Per-host failure rates are shrunk towards
a beta prior fitted to all hosts. If the lower bound of a host's rate exceeds the threshold, all of
its documents are rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    zip_with,
)

from orderlens.llm import priors
from orderlens.llm.corpus import (
    WORD_PATTERN,
    deduplicate_by_id,
    null_to_empty,
    exclude_ids,
    split_words,
    written,
)
from orderlens.operators.joins import join_lookup

SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 5
QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. The first two are the base rules; the rest are lenient and catch only obvious junk."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbols_per_word: float = 0.1
    max_mean_word_length: float = 40.0
    max_dup_line_share: float = 0.5
    max_host_failure_rate: float = 0.5
    confidence: float = 0.95

    def base_failure(self) -> Column:
        word_count = col("n_words")
        is_repetitive = (
            100 * col("n_repeat_words") > self.max_repeat_percent * word_count
        )
        return when(word_count < self.min_words, "short").when(
            is_repetitive, "repeated_words"
        )

    def failure(self) -> Column:
        """Return the name of the first rule that a document's metrics violate, or null if all pass."""
        word_count = col("n_words")
        return (
            self.base_failure()
            .when(col("n_symbols") > self.max_symbols_per_word * word_count, "symbols")
            .when(
                col("word_chars") > self.max_mean_word_length * word_count, "long_words"
            )
            .when(
                col("n_dup_lines") > self.max_dup_line_share * col("n_lines"),
                "repeated_lines",
            )
        )


def evaluate_quality(
    documents: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute metrics and apply the rules to each row of ``documents`` (doc_id, text and the ``host`` column).

    Returns doc_id, the ``QUALITY_METRICS``, base_failed, kept, reason (the failed rule, ``host`` or null) and
    the host's posterior host_failure_rate. A document is kept if it passes every rule and the lower
    bound of its host's failure rate does not exceed ``rules.max_host_failure_rate``.

    Null or empty text has no words and fails as too short. Long texts are not truncated. Documents with
    a null host are grouped as one host. Duplicate rows are each evaluated and counted, and ids may be null.
    Other columns are ignored, and empty input returns no rows.
    """
    metrics = written(
        measure(documents.select("doc_id", "text", col(host).alias("host")))
    )
    metrics = metrics.withColumn("reason", rules.failure())
    host_stats = written(
        metrics.groupBy("host").agg(
            F.count("*").alias("trials"), F.count("reason").alias("failures")
        )
    )
    prior_strength = priors.estimate_prior_strength(host_stats)
    failure_rate = priors.posterior_mean(
        priors.estimate_pooled_rate(host_stats),
        prior_strength,
        col("failures"),
        col("trials"),
    )
    is_rejected = (
        priors.posterior_lower_bound(
            failure_rate, col("trials") + prior_strength, rules.confidence
        )
        > rules.max_host_failure_rate
    )
    host_results = host_stats.select(
        "host",
        failure_rate.alias("host_failure_rate"),
        is_rejected.alias("host_rejected"),
    )
    reason = coalesce("reason", when(col("host_rejected"), "host"))
    return join_lookup(metrics, host_results, ["host"]).select(
        "doc_id",
        *QUALITY_METRICS,
        rules.base_failure().isNotNull().alias("base_failed"),
        reason.isNull().alias("kept"),
        reason.alias("reason"),
        "host_failure_rate",
    )


def drop_low_quality(
    documents: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents kept by :func:`evaluate_quality`, with all columns and one row per non-null id."""
    documents = deduplicate_by_id(documents)
    return exclude_ids(
        documents, evaluate_quality(documents, host, rules).filter("NOT kept")
    )


def measure(texts: DataFrame) -> DataFrame:
    """Replace the ``text`` column with the ``QUALITY_METRICS`` and n_lines, the number of lines containing a word."""
    text = null_to_empty("text")
    words = col("words")
    lines = col("lines")
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
    }
    # Store each array in its own column so the lambdas below don't recompute it.
    return (
        texts.withColumns(
            {
                "words": split_words(text),
                "lines": F.filter(split(text, "\n"), lambda x: x.rlike(WORD_PATTERN)),
            }
        )
        .withColumns(
            {name: count.cast("long") for name, count in counts.items()}
            | {"windows": _word_windows(words)}
        )
        .withColumn("ranked", _sort_windows_if_repeated(col("windows")))
        .withColumn("starts", _find_repeated_starts(col("ranked")))
        .withColumn("n_repeat_words", _count_covered_words(col("starts")))
        .drop("text", "words", "lines", "windows", "ranked", "starts")
    )


def _word_windows(words: Column) -> Column:
    num_windows = greatest(size(words) - (WINDOW_WORDS - 1), lit(0))
    shifted = arrays_zip(
        *(
            F.slice(words, offset + 1, num_windows).alias(f"w{offset}")
            for offset in range(WINDOW_WORDS)
        )
    )
    return transform(
        shifted,
        lambda window: concat_ws(" ", *(window[f"w{i}"] for i in range(WINDOW_WORDS))),
    )


def _sort_windows_if_repeated(windows: Column) -> Column:
    """Sort (window, start) pairs so duplicates are adjacent. Return null in the common case of no duplicates."""
    indexed_windows = arrays_zip(
        windows.alias("window"), sequence(lit(1), size(windows)).alias("start")
    )
    return when(
        size(array_distinct(windows)) < size(windows), sort_array(indexed_windows)
    )


def _find_repeated_starts(sorted_windows: Column) -> Column:
    def is_duplicate(entry: Column, index: Column) -> Column:
        matches_prev, matches_next = (
            get(sorted_windows, index + offset)["window"].eqNullSafe(entry["window"])
            for offset in (-1, 1)
        )
        return matches_prev | matches_next

    return sort_array(F.filter(sorted_windows, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows, clipping each at the next start to avoid double counting."""
    next_starts = F.slice(starts, 2, size(starts))
    word_counts = zip_with(
        starts,
        next_starts,
        lambda start, next_start: least(next_start - start, lit(WINDOW_WORDS)),
    )
    return coalesce(
        aggregate(word_counts, lit(0).cast("long"), lambda acc, x: acc + x), lit(0)
    )
