"""Exact token counting with a fast path for pre-tokens that encode to a single token.

Before the job runs, each vocabulary entry is encoded on its own to find those that yield exactly one
token. During the job, pre-tokens in that list count as one token, and only the rest go through BPE merging.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length

from orderlens.llm.batches import split_batches_by_size
from orderlens.llm.corpus import null_to_empty
from orderlens.llm.tokenizing import (
    BATCH_BYTES,
    ID_BYTES,
    Tokenizer,
    broadcast_tokenizer,
    sanitize_tokenizer_input,
)


def count_tokens(
    documents: DataFrame, tokenizer_file: str, limit: int = 4096
) -> DataFrame:
    """Count tokens per row of ``documents`` (doc_id, text), matching the native library for ``tokenizer_file``.

    Returns doc_id, n_bytes, n_tokens, over_limit (more than ``limit`` tokens) and n_shortcut (tokens
    counted by the fast path, without merging). Does not shuffle.

    Null or empty text has zero tokens, and long texts are not truncated. Duplicate rows are counted
    separately, and ids may be null. Other columns are ignored, and empty input returns no rows.
    """
    spark = documents.sparkSession
    tokenizer_path = Path(tokenizer_file)
    get_tokenizer = broadcast_tokenizer(spark, tokenizer_file)
    whole_tokens_bc = spark.sparkContext.broadcast(
        Tokenizer(tokenizer_path.read_bytes(), tokenizer_path.suffix).whole_tokens()
    )

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        whole_tokens = pa.array(whole_tokens_bc.value, pa.large_string())
        for batch in split_batches_by_size(batches, "text", BATCH_BYTES):
            n_tokens, n_shortcut = _count_batch_tokens(
                get_tokenizer(), whole_tokens, batch["text"]
            )
            yield batch.drop_columns("text").append_column(
                "n_tokens", n_tokens
            ).append_column("n_shortcut", n_shortcut)

    texts_df = documents.select(
        col("doc_id").cast("long"),
        octet_length(null_to_empty("text")).cast("long").alias("n_bytes"),
        sanitize_tokenizer_input("text").alias("text"),
    )
    counts_df = texts_df.mapInArrow(
        count_partition_tokens,
        "doc_id long, n_bytes long, n_tokens long, n_shortcut long",
    )
    over_limit = (col("n_tokens") > limit).alias("over_limit")
    return counts_df.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_shortcut")


def _count_batch_tokens(
    tokenizer: Tokenizer, whole_tokens: pa.Array, texts: pa.Array
) -> tuple[pa.Array, pa.Array]:
    unique_pre_tokens, pre_token_indices, text_offsets = tokenizer.pre_tokens(texts)
    is_whole = pc.is_in(unique_pre_tokens, whole_tokens).to_numpy(zero_copy_only=False)
    token_counts = np.ones(len(unique_pre_tokens), np.int64)
    token_counts[~is_whole] = (
        pc.binary_length(
            tokenizer.encode(unique_pre_tokens.filter(~is_whole))
        ).to_numpy()
        // ID_BYTES
    )

    def sum_per_text(values: np.ndarray) -> pa.Array:
        return pa.array(
            np.diff(
                np.concatenate(
                    [[0], np.cumsum(values[pre_token_indices], dtype=np.int64)]
                )[text_offsets]
            )
        )

    return sum_per_text(token_counts), sum_per_text(is_whole)
