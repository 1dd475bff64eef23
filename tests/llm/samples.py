"""Small test corpora. All texts and addresses are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Extra columns whose names could collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "count",
    "key",
    "kept",
    "data",
    "words",
    "copies",
    "size",
    "row",
    "host",
    "digest",
    "document",
    "a.b",
]


def generate_text(seed: int, num_words: int, vocabulary: int = 100_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary):x}" for _ in range(num_words))


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \t\n ", "a"),
    (4, generate_text(1, 120), "a"),
    (5, generate_text(1, 120).replace(" ", " \r\n", 3), "b"),
    (6, apply_random_edits(generate_text(1, 120), 1, 1).upper(), None),
    (
        7,
        "Été à Köln, 日本語 😀\u00a0x\u2003y ▁z <s> <|endoftext|> it's 3.5, e.g. J\u030c \x00\x1f\x85 end. "
        * 3,
        "é",
    ),
    (8, generate_text(2, 60_000), "b"),
    (9, "a" * 5_000, "b"),
    (10, "one two", "a"),
    (11, "One  two", "a"),
    (
        12,
        "menu\nsame line here\n\nsame line here\n \nsame line here\n"
        + generate_text(3, 40),
        "b",
    ),
    (-13, generate_text(4, 50), "c"),
    (2**40, generate_text(4, 50), "c"),
    (14, generate_text(5, 30), "c"),
    (14, generate_text(5, 30), "c"),
    (15, generate_text(6, 30), "c"),
    (15, "z " + generate_text(7, 30), "c"),
    (None, generate_text(8, 30), "c"),
]
# Text by doc_id, as seen by the operators that key documents by id.
EDGE_CASE_TEXTS = {
    doc_id: text or "" for doc_id, text, _ in EDGE_CASE_ROWS if doc_id is not None
}


def _create_df(
    spark: SparkSession, rows: Sequence[tuple], columns: Sequence[str]
) -> DataFrame:
    types = [pa.int64(), pa.string(), pa.string()]
    table = pa.table(
        {
            name: pa.array([row[i] for row in rows], types[i])
            for i, name in enumerate(columns)
        }
    )
    return spark.createDataFrame(table).select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    return _create_df(
        spark, [(*row, "a")[:3] for row in rows], ["doc_id", "text", "source"]
    )


def pages(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a pages DataFrame from (page_id, url) or (page_id, url, html) tuples."""
    return _create_df(
        spark, [(*row, None)[:3] for row in rows], ["page_id", "url", "html"]
    )


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def load_sample_texts(data_dir: str) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or ""
        for row in read_table_rows(data_dir, "documents")
    }
