"""Exact deduplication using a sharded cuckoo-filter index of text digests.

A digest that misses the filter is guaranteed to be new, so no text comparison is needed. A hit may be
a false positive and is verified against the texts with the same digest. Unlike a Bloom filter, the
index supports deletion, so a text can be added again after its document has been removed.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    expr,
    lit,
    pmod,
    regexp_replace,
    sha2,
    substring,
)
from pyspark.sql.types import StructType

from orderlens.llm.corpus import (
    WHITESPACE_PATTERN,
    deduplicate_by_id,
    null_to_empty,
    exclude_ids,
    written,
)
from orderlens.llm.cuckoo import CuckooFilter
from orderlens.operators.joins import join_lookup, filter_by_keys
from orderlens.storage import files
from orderlens.storage.table import create_empty_df

DIGESTS_PER_SHARD = 250_000
# Salted pre-aggregation sends at most this many rows per digest to a shard.
NUM_SALTS = 16

_FILTERS_SCHEMA = "shard long, slots binary"
_CONTENTS_SCHEMA = "digest string, doc_id long, content string, shard long"


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of whitespace to one space. Single spaces are skipped, which avoids most replacements."""
    return regexp_replace(
        null_to_empty(text), rf"(?! [^\x20\x09-\x0D]){WHITESPACE_PATTERN}", " "
    )


def _sha256(content: Column) -> Column:
    return sha2(content, 256)


@dataclass(frozen=True)
class DigestIndex:
    """A text index with one cuckoo filter per shard and ``contents`` partitioned by the same shards.

    The index is immutable. :meth:`add` and :meth:`remove` return a lazy new index, and :meth:`save` materializes it.
    """

    shards: int
    filters: DataFrame
    contents: DataFrame
    digest_of: Callable[[Column], Column] = _sha256

    @classmethod
    def empty(cls, spark: SparkSession, expected_documents: int) -> DigestIndex:
        """Create an empty index whose shards each fit in one task for up to about ``expected_documents``."""
        num_shards = max(
            math.ceil(expected_documents / DIGESTS_PER_SHARD),
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        return cls(
            num_shards,
            *(
                create_empty_df(spark, StructType.fromDDL(schema))
                for schema in (_FILTERS_SCHEMA, _CONTENTS_SCHEMA)
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DigestIndex:
        num_shards = int(files.first_line(spark, files.child(path, "shards.json")))
        filters = spark.read.schema(_FILTERS_SCHEMA).parquet(
            files.child(path, "filters")
        )
        return cls(
            num_shards,
            filters,
            spark.read.schema(_CONTENTS_SCHEMA).parquet(files.child(path, "contents")),
        )

    def save(self, path: str) -> DigestIndex:
        """Write the index to a new directory. The shard count is written last, so a partial save can't be loaded."""
        spark = self.filters.sparkSession
        self.filters.write.parquet(files.child(path, "filters"))
        partitioned = self.contents.repartition("shard").sortWithinPartitions(
            "shard", "digest"
        )
        partitioned.write.parquet(files.child(path, "contents"), partitionBy="shard")
        files.write_line(spark, files.child(path, "shards.json"), str(self.shards))
        return replace(self.load(spark, path), digest_of=self.digest_of)

    def add(self, documents: DataFrame) -> tuple[DataFrame, DigestIndex]:
        """Return deduplication decisions (see :func:`find_exact_copies`) and an index that includes the kept documents.

        If a text is already indexed, the existing document is retained and counts towards group_size.
        """
        texts = deduplicate_by_id(documents).select(col("doc_id").cast("long"), "text")
        doc_digests = written(
            texts.select(
                "doc_id", self.digest_of(normalize_whitespace("text")).alias("digest")
            )
        )
        hits = written(self._hits(doc_digests))
        candidates = texts.join(
            written(filter_by_keys(doc_digests, hits, "digest")), "doc_id"
        )
        candidates = written(
            candidates.select(
                "doc_id", "digest", normalize_whitespace("text").alias("content")
            )
        )
        decisions = doc_digests.join(
            self._verified(candidates, hits), "doc_id", "left"
        ).select(
            "doc_id",
            coalesce("keep_id", "doc_id").alias("keep_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
            coalesce(col("keep_id") == col("doc_id"), lit(True)).alias("kept"),
            col("digest").alias("text_sha256"),
        )
        retained_docs = decisions.filter("kept").select(
            "doc_id", col("text_sha256").alias("digest")
        )
        new_docs = retained_docs.join(self.contents, ["doc_id", "digest"], "left_anti")
        new_entries = texts.join(new_docs, "doc_id").select(
            "digest", "doc_id", normalize_whitespace("text").alias("content")
        )
        new_digests = new_docs.select("digest").join(
            filter_by_keys(self.contents, hits, "digest"), "digest", "left_anti"
        )
        return decisions, self._changed(
            self.contents.unionByName(self._sharded(new_entries)),
            new_digests,
            insert=True,
        )

    def remove(self, doc_ids: DataFrame) -> DigestIndex:
        """Return an index without these documents. Tolerates null, duplicate and unknown ids, and empty input."""
        removed, remaining = (
            self.contents.join(doc_ids, "doc_id", how)
            for how in ("left_semi", "left_anti")
        )
        return self._changed(
            remaining,
            removed.select("digest").join(remaining, "digest", "left_anti"),
            insert=False,
        )

    def _sharded(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "shard", conv(substring("digest", 1, 8), 16, 10).cast("long") % self.shards
        )

    def _per_shard(self, df: DataFrame, func: Callable, schema: str) -> DataFrame:
        filters = self.filters.toDF("filter_shard", "slots").groupBy("filter_shard")
        return (
            self._sharded(df)
            .groupBy("shard")
            .cogroup(filters)
            .applyInArrow(func, schema)
        )

    def _hits(self, doc_digests: DataFrame) -> DataFrame:
        salted_counts = doc_digests.groupBy(
            "digest", pmod(F.hash("doc_id"), lit(NUM_SALTS)).alias("salt")
        ).count()
        return self._per_shard(
            salted_counts.drop("salt"), _probe_filter, "digest string"
        )

    def _verified(self, candidates: DataFrame, hits: DataFrame) -> DataFrame:
        """Compute keep_id and group_size for each candidate by comparing texts with the same digest."""
        stored = filter_by_keys(self.contents, self._sharded(hits), "shard", "digest")
        combined = candidates.unionByName(
            stored.select("digest", "content", col("doc_id").alias("stored_id")), True
        )
        groups = combined.groupBy("digest", "content").agg(
            coalesce(F.min("stored_id"), F.min("doc_id")).alias("keep_id"),
            F.count("*").alias("group_size"),
        )
        return written(
            join_lookup(candidates, groups, ["digest", "content"], "inner").drop(
                "digest", "content"
            )
        )

    def _changed(
        self, contents: DataFrame, digests: DataFrame, insert: bool
    ) -> DigestIndex:
        def update_filter(key: tuple, updates: pa.Table, stored: pa.Table) -> pa.Table:
            cuckoo = _load_filter(stored)
            succeeded = all(
                map(
                    cuckoo.insert if insert else cuckoo.delete,
                    sorted(updates["digest"].to_pylist()),
                )
            )
            return _build_filter_row(key, bytes(cuckoo) if succeeded else None)

        def rebuild_filter(key: tuple, shard_digests: pa.Table) -> pa.Table:
            unique_digests = sorted(set(shard_digests["digest"].to_pylist()))
            return _build_filter_row(
                key,
                bytes(
                    CuckooFilter.holding(
                        unique_digests, at_least=2 * len(unique_digests)
                    )
                ),
            )

        filters = self._per_shard(digests.distinct(), update_filter, _FILTERS_SCHEMA)
        full_shards = filters.filter("slots IS NULL").select(
            col("shard").alias("full_shard")
        )
        full_shard_digests = contents.select("shard", "digest").join(
            full_shards, expr("shard = full_shard"), "left_semi"
        )
        resized_filters = full_shard_digests.groupBy("shard").applyInArrow(
            rebuild_filter, _FILTERS_SCHEMA
        )
        return replace(
            self,
            filters=filters.filter("slots IS NOT NULL").union(resized_filters),
            contents=contents,
        )


def _load_filter(stored: pa.Table) -> CuckooFilter:
    return CuckooFilter(stored["slots"][0].as_py()) if len(stored) else CuckooFilter()


def _build_filter_row(key: tuple, slots: bytes | None) -> pa.Table:
    return pa.table(
        {
            "shard": pa.array([key[0].as_py()], pa.int64()),
            "slots": pa.array([slots], pa.binary()),
        }
    )


def _probe_filter(arrivals: pa.Table, stored: pa.Table) -> pa.Table:
    """Return the digests that hit the shard's stored filter or may be duplicated within the incoming batch."""
    stored_filter = _load_filter(stored)
    batch_filter = CuckooFilter()
    inserted, hits = [], set()
    for digest, count in zip(
        arrivals["digest"].to_pylist(), arrivals["count"].to_pylist()
    ):
        if digest in stored_filter or digest in batch_filter:
            hits.add(digest)
            continue
        inserted.append(digest)
        if not batch_filter.insert(digest):
            batch_filter = CuckooFilter.holding(
                inserted, at_least=2 * batch_filter.capacity
            )
        if count > 1:
            hits.add(digest)
    # A false positive is not inserted, so its duplicates may miss the filter later; they are still verified.
    return pa.table({"digest": pa.array(sorted(hits), pa.string())})


def find_exact_copies(documents: DataFrame) -> DataFrame:
    """Group the ``documents`` (doc_id, text) whose texts are identical after whitespace normalization.

    Returns doc_id, keep_id (the lowest id in the group), group_size, kept and text_sha256 of the
    normalized text. Null text is treated as empty, and long texts are not truncated. Null ids are dropped
    and rows are deduplicated by id. Other columns are ignored, and empty input returns no rows.
    """
    return DigestIndex.empty(documents.sparkSession, documents.count()).add(documents)[
        0
    ]


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the documents kept by :func:`find_exact_copies`, preserving all columns."""
    documents = deduplicate_by_id(documents)
    return exclude_ids(documents, find_exact_copies(documents).filter("NOT kept"))
