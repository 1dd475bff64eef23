"""Term-at-a-time ranked search over an inverted index, with accumulator pruning.

The index is partitioned by document into segments, with one row per segment and term, so even a term
found in every document has a distributed posting list. A search joins the query terms to the index. Each
segment processes a query's posting lists rarest first, and stops creating accumulators once the remaining
terms cannot raise an unseen document to the k-th partial score (Turtle and Flood, 1995). The remaining
candidates are still scored on every term, so the ranking matches exhaustive scoring.

BM25 scores use integer arithmetic, which makes them independent of summation order.
"""

from __future__ import annotations

import math
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_union,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    lit,
    ln,
    make_valid_utf8,
    pmod,
    regexp_extract_all,
    row_number,
    translate,
    xxhash64,
)

from orderlens.llm.batches import split_batches_by_size, unflatten_bytes, flatten_bytes
from orderlens.llm.corpus import (
    deduplicate_by_id,
    null_to_empty,
    get_shuffle_partitions,
    written,
)

# A term is a sequence of ASCII letters, digits and non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Sentinel that no text can contain. Its posting list has every document in the segment, with lengths as counts.
ALL_DOCUMENTS_TERM = ""

SEGMENT_BYTES = 16 << 20
BLOCK_TERMS = 200_000
MERGED_LISTS = 1_000

_POSTINGS_SCHEMA = (
    "segment long, term string, documents int, doc_ids array<long>, counts array<int>"
)


class BM25Params(NamedTuple):
    """BM25 parameters: k1 in tenths and b in percent."""

    saturation: int = 8
    length_weight: int = 90


class TermScores(NamedTuple):
    """One term's strictly positive score contributions to the ``documents`` containing it, in ascending document order."""

    documents: np.ndarray
    amounts: np.ndarray
    bound: int


class LexicalIndex:
    """An inverted index of a corpus. Each segment is identified by its lowest doc_id."""

    def __init__(self, postings: DataFrame) -> None:
        self.postings = postings

    @classmethod
    def build(
        cls, documents: DataFrame, segment_bytes: int = SEGMENT_BYTES
    ) -> LexicalIndex:
        """Index every term of ``documents`` (doc_id, text), with A-Z lowercased. No text is shuffled.

        Null text or text without terms is excluded from results and statistics. Long texts are not
        truncated. Null ids are dropped and rows are deduplicated by id. Other columns are ignored.
        """

        def index_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches_by_size(batches, "text", segment_bytes):
                yield from _build_segment_postings(batch.sort_by("doc_id"))

        texts = deduplicate_by_id(documents).select(
            col("doc_id").cast("long"), _sanitize_text("text").alias("text")
        )
        return cls(written(texts.mapInArrow(index_batches, _POSTINGS_SCHEMA)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LexicalIndex:
        return cls(spark.read.schema(_POSTINGS_SCHEMA).parquet(path))

    def save(self, path: str) -> LexicalIndex:
        """Write the index to a new directory at ``path``."""
        self.postings.write.parquet(path)
        return self.load(self.postings.sparkSession, path)

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        scoring: BM25Params = BM25Params(),
        block_terms: int = BLOCK_TERMS,
        merged_lists: int = MERGED_LISTS,
    ) -> DataFrame:
        """Return the top ``k`` documents for each of the ``queries`` (item_id, text) as item_id, rank, doc_id and score.

        A term counts once per query, only positive scores are ranked, and ties are broken by ascending doc_id.
        Queries are joined to the segments in blocks of about ``block_terms`` terms, and each task merges about
        ``merged_lists`` partial rankings per query. Neither setting affects the result.

        A query with null text or no indexed terms returns no rows, and long queries are not truncated.
        Null ids are dropped and queries are deduplicated by id. Other columns are ignored, and
        empty input or an empty index returns no rows.
        """
        if k < 1 or merged_lists < 2:
            raise ValueError(
                "k must be positive, and a merge must take at least two lists"
            )
        segment_length = aggregate(
            "counts", lit(0).cast("long"), lambda acc, x: acc + x
        )
        sentinel_postings = self.postings.filter(col("term") == ALL_DOCUMENTS_TERM)
        num_segments, num_documents, total_terms = sentinel_postings.agg(
            count("*"), F.sum("documents"), F.sum(segment_length)
        ).first()

        def search_segment(postings: pa.Table) -> pa.Table:
            return _search_segment(postings, k, scoring, num_documents, total_terms)

        query_terms = written(
            self._weighted_terms(queries, num_documents or 0, block_terms)
        )
        matched_postings = self.postings.join(query_terms, "term").repartition(
            get_shuffle_partitions(queries), "segment", "block"
        )
        top_hits = matched_postings.groupBy("segment", "block").applyInArrow(
            search_segment, "item_id long, doc_id long, score long"
        )
        while (num_segments := math.ceil(num_segments / merged_lists)) > 1:
            top_hits = _rank_top_k(
                top_hits, k, pmod(xxhash64("doc_id"), lit(num_segments))
            )
        return _rank_top_k(top_hits, k)

    def _weighted_terms(
        self, queries: DataFrame, num_documents: int, block_terms: int
    ) -> DataFrame:
        """Return the document frequency, IDF weight and query ids for each query block and indexed term."""
        lowercased = translate(
            _sanitize_text("text"), string.ascii_uppercase, string.ascii_lowercase
        )
        terms = array_union(
            regexp_extract_all(lowercased, lit(TERM_PATTERN), 0),
            array(lit(ALL_DOCUMENTS_TERM)),
        )
        unique_queries = deduplicate_by_id(queries, "item_id")
        query_terms = written(
            unique_queries.select(
                col("item_id").cast("long"), explode(terms).alias("term")
            )
        )
        block = pmod(
            xxhash64("item_id"), lit(query_terms.count() // block_terms + 1)
        ).alias("block")
        queries_by_term = query_terms.groupBy("term", block).agg(
            collect_list("item_id").alias("item_ids")
        )
        matched_postings = self.postings.join(
            written(query_terms.select("term").distinct()), "term", "left_semi"
        )
        idf = floor(
            1000 * ln(lit(2.0 * num_documents + 2) / (2 * col("frequency") + 1))
        )
        doc_frequencies = matched_postings.groupBy("term").agg(
            F.sum("documents").alias("frequency")
        )
        return queries_by_term.join(doc_frequencies, "term").withColumn("weight", idf)


def _sanitize_text(text: str) -> Column:
    return make_valid_utf8(null_to_empty(text))


def _rank_top_k(scores: DataFrame, k: int, *partition_cols: Column) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("item_id", *partition_cols).orderBy(desc("score"), "doc_id")
    )
    return scores.select("item_id", rank.alias("rank"), "doc_id", "score").filter(
        col("rank") <= k
    )


def _extract_terms(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Tokenize the texts, returning a flat array of terms and the term count of each text."""
    data, offsets = flatten_bytes(texts)
    translation_table = bytes(
        byte if byte > 0x7F or chr(byte).isalnum() else 0 for byte in range(256)
    ).lower()
    delimited = np.insert(np.frombuffer(translation_table, np.uint8)[data], offsets, 0)
    in_term = delimited != 0
    starts, ends = np.flatnonzero(in_term[1:] != in_term[:-1]).reshape(-1, 2).T
    terms = unflatten_bytes(
        delimited[in_term], np.concatenate([[0], np.cumsum(ends - starts)])
    )
    return terms.dictionary_encode(), np.diff(
        np.searchsorted(starts, offsets + np.arange(len(offsets)))
    )


def _build_segment_postings(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    terms, doc_lengths = _extract_terms(batch["text"])
    doc_ids = batch["doc_id"].to_numpy()
    nonempty_indices = np.flatnonzero(doc_lengths)

    def build_postings(
        vocabulary: pa.Array,
        doc_frequencies: np.ndarray,
        doc_indices: np.ndarray,
        counts: np.ndarray,
    ) -> pa.RecordBatch:
        offsets = np.concatenate([[0], np.cumsum(doc_frequencies)]).astype(np.int32)
        return pa.record_batch(
            {
                "segment": np.full(len(vocabulary), doc_ids[0]),
                "term": vocabulary.cast(pa.string()),
                "documents": np.diff(offsets),
                "doc_ids": pa.ListArray.from_arrays(offsets, doc_ids[doc_indices]),
                "counts": pa.ListArray.from_arrays(offsets, counts.astype(np.int32)),
            }
        )

    if len(nonempty_indices):
        pairs = terms.indices.to_numpy().astype(np.int64) * len(batch) + np.repeat(
            np.arange(len(batch)), doc_lengths
        )
        pairs, counts = np.unique(pairs, return_counts=True)
        yield build_postings(
            pa.array([ALL_DOCUMENTS_TERM]),
            np.array([len(nonempty_indices)]),
            nonempty_indices,
            doc_lengths[nonempty_indices],
        )
        yield build_postings(
            terms.dictionary,
            np.bincount(pairs // len(batch)),
            pairs % len(batch),
            counts,
        )


def _search_segment(
    postings: pa.Table,
    k: int,
    scoring: BM25Params,
    num_documents: int,
    total_terms: int,
) -> pa.Table:
    postings = postings.sort_by([("frequency", "ascending"), ("term", "ascending")])
    sentinel_row = postings["term"].index(ALL_DOCUMENTS_TERM).as_py()
    doc_ids, doc_lengths = (
        postings[name][sentinel_row].values.to_numpy() for name in ("doc_ids", "counts")
    )
    # Use Python integers because document length times document count may overflow int64.
    norms = [
        100
        - scoring.length_weight
        + scoring.length_weight * n * num_documents // total_terms
        for n in doc_lengths.tolist()
    ]
    damping = scoring.saturation * np.array(norms, np.int64)

    scores_by_query = defaultdict(list)
    for row, (idf, item_ids) in enumerate(
        zip(postings["weight"].to_pylist(), postings["item_ids"].to_pylist())
    ):
        doc_indices = np.searchsorted(
            doc_ids, postings["doc_ids"][row].values.to_numpy()
        )
        counts = postings["counts"][row].values.to_numpy().astype(np.int64)
        contributions = idf * (10**9 * counts // (1000 * counts + damping[doc_indices]))
        if row != sentinel_row and contributions.any():
            term_scores = TermScores(
                doc_indices[contributions > 0],
                contributions[contributions > 0],
                int(contributions.max()),
            )
            for item_id in item_ids:
                scores_by_query[item_id].append(term_scores)

    results = [np.empty((3, 0), np.int64)]
    for item_id, sorted_term_scores in scores_by_query.items():
        top_indices, scores, _ = find_top_k_documents(
            sorted_term_scores, len(doc_ids), k
        )
        results.append(
            np.stack([np.full(len(top_indices), item_id), doc_ids[top_indices], scores])
        )
    return pa.table(list(np.hstack(results)), ["item_id", "doc_id", "score"])


def find_top_k_documents(
    term_scores: Sequence[TermScores], num_documents: int, k: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the indices of the top ``k`` documents, their scores, and the number of accumulators created."""
    scores = np.zeros(num_documents, np.int64)
    candidates = np.empty(0, np.int64)
    remaining_bound = sum(term.bound for term in term_scores)
    kth_score = 0
    num_accumulators = 0
    for doc_indices, contributions, bound in term_scores:
        # Include documents that can only tie the k-th score, since a lower id wins the tie-break.
        if remaining_bound >= kth_score:
            candidates = np.concatenate(
                [candidates, doc_indices[scores[doc_indices] == 0]]
            )
            scores[doc_indices] += contributions
            num_accumulators = len(candidates)
        else:
            candidates = candidates[scores[candidates] + remaining_bound >= kth_score]
            positions = np.searchsorted(doc_indices[:-1], candidates)
            scores[candidates] += contributions[positions] * (
                doc_indices[positions] == candidates
            )
        remaining_bound -= bound
        if len(candidates) >= k:
            kth_score = np.partition(scores[candidates], -k)[-k]
    top_indices = candidates[np.lexsort((candidates, -scores[candidates]))[:k]]
    return top_indices, scores[top_indices], num_accumulators
