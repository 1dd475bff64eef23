"""Build packed training sequences from raw documents: filter, deduplicate, mix and pack.

Each stage takes (spark, documents, data directory) and processes the full output of the previous stage. All
stages except the last preserve the input schema. Null text is treated as empty, so the first stage drops it.
Up to the mixing stage, rows with a null doc_id are dropped and rows are deduplicated by doc_id. Long texts
are not truncated, extra columns are passed through, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.llm import queries
from orderlens.llm.corpus import read_table, written
from orderlens.llm.exact_dedup import drop_exact_duplicates
from orderlens.llm.host_quality import drop_low_quality
from orderlens.llm.jaccard_join import drop_near_duplicates
from orderlens.llm.mixing import mix_sources
from orderlens.llm.packing import split_into_pieces, pack_pieces
from orderlens.llm.tokenizing import resolve_tokenizer_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a source where most documents fail.

    Null or empty text counts as too short. Documents with a null source are grouped as one source.
    """
    return drop_low_quality(docs, host="source")


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by whitespace-normalized text, keeping the lowest doc_id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest doc_id in each connected component of near-duplicates (5-word shingle Jaccard >= 0.8).

    Texts with no words never match and are kept. A text with fewer than five words forms a single shingle.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. A document sampled twice appears twice.

    Documents with a null source are treated as the last source. Null or empty text has zero weight.
    """
    return mix_sources(
        docs, queries.MIX_WEIGHTS, queries.MIX_BUDGET, queries.MIX_MAX_REPEATS
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, split its token ids into chunks and pack the chunks into training sequences.

    The two copies of a document never share a sequence. Null or empty text produces only the end token.
    Every row is packed, including rows with a null doc_id.
    """
    tokenizer_path = resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    pieces = split_into_pieces(
        docs, tokenizer_path, queries.END_ID, queries.SEQUENCE_TOKENS
    )
    return pack_pieces(pieces, queries.SEQUENCE_TOKENS, copies=queries.MIX_MAX_REPEATS)


PIPELINE_STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table, materializing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in PIPELINE_STAGES:
        docs = written(stage_fn(spark, docs, sf_dir))
    return docs
