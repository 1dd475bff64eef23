"""ORC storage for a tokenized corpus, supporting document lookups and token range reads without a full scan.

The token ids of all documents form one stream, in ascending doc_id order. The stream is split into shards, with
one file per shard and one row per document chunk. ORC run-length encodes the ids, so each takes two bytes or fewer.
Each stripe can be read by a separate task and has a row index with min/max statistics and a Bloom filter on doc_id.

Chunk positions are relative to their shard, so the corpus is tokenized and written in a single pass.
A manifest, written last, records each shard's start offset in the stream. A store without one is incomplete.
"""

from __future__ import annotations

import zlib
from collections.abc import Collection, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    coalesce,
    col,
    count_if,
    exists,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import StructType

from orderlens.llm.batches import split_batches_by_size
from orderlens.llm.corpus import deduplicate_by_id, releasing_shuffles
from orderlens.llm.tokenizing import (
    BATCH_BYTES,
    ID_BYTES,
    broadcast_tokenizer,
    sanitize_tokenizer_input,
)
from orderlens.operators.running import with_running_totals
from orderlens.storage.files import child
from orderlens.storage.table import create_empty_df

CHUNK_TOKENS = 2048
STRIPE_BYTES = 16 << 20
INDEX_STRIDE = 1_000
# The broadcast holds two numbers per shard, so this caps it at 16 MB.
MAX_BROADCAST_SHARDS = 1_000_000

_CHUNKS_SCHEMA = "shard int, position long, doc_id long, offset long, length long, doc_tokens long, ids array<int>"
_MANIFEST_SCHEMA = "shard int, file string, first_doc_id long, last_doc_id long, documents long, start long, tokens long"

_CRC_POLYNOMIAL = 0xEDB88320
_CRC_ONE = 1 << 31
_CRC_BITS = 0xFFFFFFFF


class TokenStore:
    """A token store in the directory ``path``. All read methods return chunks: doc_id, start (in the stream),
    offset (in the document), length, doc_tokens and ids. Missing documents or positions return no rows.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.shard_folder = child(path, "shards")
        self.manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(
            child(path, "manifest")
        )

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        tokenizer_file: str,
        end_id: int,
        path: str,
        shards: int | None = None,
        chunk_tokens: int = CHUNK_TOKENS,
        stripe_bytes: int = STRIPE_BYTES,
    ) -> TokenStore:
        """Tokenize ``documents`` (doc_id, text), append ``end_id`` to each and write to the new directory ``path``.

        If ``shards`` is not set, Spark chooses the shard count. Null or empty text is stored as just ``end_id``, and
        long texts are not truncated. Rows with a null id are dropped and the rest are deduplicated by id. Other
        columns are ignored, and empty input produces an empty store.
        """
        spark = documents.sparkSession
        shard_folder = child(path, "shards")
        get_tokenizer = broadcast_tokenizer(spark, tokenizer_file)

        def tokenize_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            position = 0
            for batch in split_batches_by_size(batches, "text", BATCH_BYTES):
                batch_chunks = get_tokenizer().pieces(
                    batch["text"], end_id, chunk_tokens
                )
                yield pa.record_batch(
                    {
                        "shard": batch["shard"].take(batch_chunks.owners),
                        "position": position + batch_chunks.borders[:-1],
                        "doc_id": batch["doc_id"].take(batch_chunks.owners),
                        "offset": batch_chunks.starts,
                        "length": np.diff(batch_chunks.borders),
                        "doc_tokens": batch_chunks.text_tokens,
                        "ids": pa.ListArray.from_arrays(
                            batch_chunks.borders.astype(np.int32),
                            batch_chunks.ids.view(np.int32),
                        ),
                    }
                )
                position += len(batch_chunks.ids)

        texts_df = deduplicate_by_id(documents).select(
            col("doc_id").cast("long"), sanitize_tokenizer_input("text").alias("text")
        )
        partitioned_df = (
            texts_df.repartitionByRange(shards, "doc_id")
            if shards
            else texts_df.repartitionByRange("doc_id")
        )
        sorted_df = partitioned_df.sortWithinPartitions("doc_id").withColumn(
            "shard", spark_partition_id()
        )
        write_options = {
            "orc.write.format": "0.12",
            "orc.stripe.size": stripe_bytes,
            "orc.rows.between.memory.checks": INDEX_STRIDE,
            "orc.row.index.stride": INDEX_STRIDE,
            "orc.bloom.filter.columns": "doc_id",
            "maxRecordsPerFile": 0,
        }
        with releasing_shuffles(spark):
            sorted_df.mapInArrow(tokenize_partition, _CHUNKS_SCHEMA).write.options(
                **write_options
            ).orc(shard_folder, compression="zstd")
        _build_manifest(
            spark.read.schema(_CHUNKS_SCHEMA).orc(shard_folder)
        ).write.parquet(child(path, "manifest"))
        return cls(spark, path)

    def chunks(self) -> DataFrame:
        """Read all chunks in the store. Spark distributes the ORC stripes across tasks."""
        return _with_stream_offsets(
            self.spark.read.schema(_CHUNKS_SCHEMA).orc(self.shard_folder), self.manifest
        )

    def documents(self, doc_ids: Collection[int]) -> DataFrame:
        """Read documents by id. The manifest prunes files; statistics and Bloom filters skip stripes and row groups."""
        requested_ids = lit(list(doc_ids)).cast("array<long>")
        any_id_in_range = exists(
            requested_ids,
            lambda doc_id: doc_id.between(col("first_doc_id"), col("last_doc_id")),
        )
        return self._pruned(
            self.manifest.filter(any_id_in_range), col("doc_id").isin(list(doc_ids))
        )

    def tokens(self, start: int, end: int) -> DataFrame:
        """Read the stream range ``[start, end)``, trimming the first and last chunks to fit."""
        shards_df = self.manifest.filter(
            (col("start") < end) & (col("start") + col("tokens") > start)
        )
        first_shard, last_shard = shards_df.agg(
            *(agg_fn(struct("start", "shard")) for agg_fn in (F.min, F.max))
        ).first()
        if first_shard is None or start >= end:
            return self._pruned(shards_df.limit(0), lit(False))
        position = col("position")
        shard = col("shard")
        preceding_df = self._pruned(
            shards_df.filter(shard == first_shard.shard),
            position <= start - first_shard.start,
        )
        first_chunk_start = preceding_df.agg(coalesce(F.max("start"), lit(0))).first()[
            0
        ]
        start_filter = (shard != first_shard.shard) | (
            position >= first_chunk_start - first_shard.start
        )
        end_filter = (shard != last_shard.shard) | (position < end - last_shard.start)
        num_skipped = greatest(start - col("start"), lit(0))
        length = least("length", end - col("start")) - num_skipped
        trimmed_columns = {
            "start": col("start") + num_skipped,
            "offset": col("offset") + num_skipped,
            "length": length,
        }
        ids = F.slice("ids", num_skipped.cast("int") + 1, length.cast("int"))
        return self._pruned(shards_df, start_filter & end_filter).withColumns(
            {**trimmed_columns, "ids": ids}
        )

    def _pruned(self, shards: DataFrame, condition: Column) -> DataFrame:
        paths = [
            child(self.shard_folder, name)
            for (name,) in shards.select("file").collect()
        ]
        schema = StructType.fromDDL(_CHUNKS_SCHEMA)
        chunks_df = (
            self.spark.read.schema(schema).orc(paths)
            if paths
            else create_empty_df(self.spark, schema)
        )
        return _with_stream_offsets(chunks_df.filter(condition), shards)


def _build_manifest(chunks_df: DataFrame) -> DataFrame:
    shards_df = chunks_df.groupBy(
        "shard", col("_metadata.file_name").alias("file")
    ).agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        count_if(col("offset") == 0).alias("documents"),
        F.sum("length").alias("tokens"),
    )
    running_totals_df = with_running_totals(
        shards_df, ["first_doc_id"], {"end": col("tokens")}
    )
    return running_totals_df.withColumn("start", col("end") - col("tokens")).drop("end")


def _with_stream_offsets(chunks_df: DataFrame, manifest_df: DataFrame) -> DataFrame:
    offsets_df = manifest_df.select("shard", "start")
    offsets_df = (
        broadcast(offsets_df)
        if offsets_df.count() <= MAX_BROADCAST_SHARDS
        else offsets_df
    )
    return chunks_df.join(offsets_df, "shard").selectExpr(
        "doc_id", "start + position AS start", "offset", "length", "doc_tokens", "ids"
    )


def compute_checksums(chunks_df: DataFrame) -> DataFrame:
    """Return doc_id, start, n_tokens and ids_crc32 (CRC-32 of the token ids as little-endian uint32) per document.

    CRCs are linear, so partial checksums are computed per chunk and combined with XOR, without reassembling documents.
    """

    def compute_partial_crcs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"].values.to_numpy().astype("<u4")
            crcs = (
                zlib.crc32(ids[start:end])
                for start, end in pairwise(batch["ids"].offsets.to_pylist())
            )
            shifted_crcs = map(
                _crc_append_zeros, crcs, batch["bytes_after"].to_pylist()
            )
            yield batch.select(["doc_id", "start", "length"]).append_column(
                "share", pa.array(shifted_crcs, pa.int64())
            )

    bytes_after_expr = f"(doc_tokens - offset - length) * {ID_BYTES} AS bytes_after"
    return (
        chunks_df.selectExpr("doc_id", "start", "length", bytes_after_expr, "ids")
        .mapInArrow(
            compute_partial_crcs, "doc_id long, start long, length long, share long"
        )
        .groupBy("doc_id")
        .agg(
            F.min("start").alias("start"),
            F.sum("length").alias("n_tokens"),
            bit_xor("share").alias("ids_crc32"),
        )
    )


def _crc_append_zeros(remainder: int, zeros: int) -> int:
    """Return the CRC register after appending ``zeros`` zero bytes. Long runs use exponentiation by squaring."""
    if zeros <= 1 << 16:
        return zlib.crc32(bytes(zeros), remainder ^ _CRC_BITS) ^ _CRC_BITS
    half_shift = _crc_append_zeros(_CRC_ONE, zeros // 2)
    return _gf2_multiply(
        _gf2_multiply(half_shift, half_shift), _crc_append_zeros(remainder, zeros % 2)
    )


def _gf2_multiply(a: int, b: int) -> int:
    product = 0
    for bit in reversed(range(32)):
        product ^= b * (a >> bit & 1)
        b = b >> 1 ^ _CRC_POLYNOMIAL * (b & 1)
    return product
