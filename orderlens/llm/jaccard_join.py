"""Near-duplicate clustering using an exact n-gram Jaccard join on parity sketches.

1. Sketch each document for its size bands, and pick one representative per distinct shingle set.
2. Pigeonhole join: similar documents share all but a known number of blocks, so they must share one
   of their rarest. Documents with too many unique blocks are pruned, and boilerplate is skipped.
3. Merge buckets with the same minimum doc_id into a neighbourhood and compare its sketches in one task.
   Fetch and verify texts only for close sketches, computing connectivity without enumerating all pairs.
4. Split a neighbourhood too large for one task into random partitions and link within each first. Then
   compare across partitions only where components still differ, so a huge cluster takes linear work.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache
from itertools import batched, compress, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from orderlens.llm.batches import as_lists, split_batches_by_size, iter_rows
from orderlens.llm.corpus import (
    deduplicate_by_id,
    find_duplicate_keys,
    encode_utf8,
    exclude_ids,
    written,
    written_briefly,
)
from orderlens.llm.parity_sketch import BAND_BITS, Similarity
from orderlens.operators.components import connected_components
from orderlens.operators.joins import join_lookup

BATCH_BYTES = 4 << 20
PART_DOCUMENTS, PART_SHINGLES = 1_000, 400_000

_NEIGHBOURHOOD_KEYS = ["band", "leader"]
_TILE_KEYS = [*_NEIGHBOURHOOD_KEYS, "tile"]
_SKETCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "set_digest": pa.binary(),
        "band": pa.int64(),
        "is_own_band": pa.bool_(),
        "equal_blocks": pa.int64(),
    }
)


def find_near_copies(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    part_documents: int = PART_DOCUMENTS,
) -> DataFrame:
    """Cluster ``documents`` (doc_id, text) into connected components of pairs with Jaccard similarity >= ``threshold``.

    Each document is a set of ``width``-word shingles with A-Z lowercased; a shorter text is a single shingle.
    Returns doc_id, n_shingles and component_id, the lowest id in the component. There are no false negatives,
    and ``part_documents``, the per-task limit on documents from a neighbourhood, doesn't affect the result.

    Null text or text without words has no shingles and forms a singleton. Long texts are not truncated.
    Null ids are dropped and rows are deduplicated by id. Other columns are ignored, and empty input
    returns no rows.
    """
    similarity = Similarity(width, threshold)
    texts = deduplicate_by_id(documents).select(
        col("doc_id").cast("long"), encode_utf8("text").alias("data")
    )
    with written_briefly(_compute_sketch_keys(texts, similarity)) as sketch_keys:
        shingle_sets = written(_with_representative(sketch_keys.filter("is_own_band")))
        members = written(
            _find_candidate_neighbourhoods(sketch_keys, shingle_sets, part_documents)
        )
    with written_briefly(texts.join(members, "doc_id", "left_semi")) as candidates:
        candidate_ids = candidates.select("doc_id")
        sketches = written(_compute_sketch_bits(candidates, similarity))

        def find_edges(tiles: DataFrame) -> DataFrame:
            return written(
                _linked(
                    written(_suspects(tiles, sketches, similarity)),
                    candidates,
                    similarity,
                )
            )

        edges = find_edges(_build_random_tiles(members))
        components = written(connected_components(candidate_ids, "doc_id", edges))
        if not (partitioned_members := members.filter("parts > 1")).isEmpty():
            extra_edges = find_edges(
                _build_unresolved_pair_tiles(
                    partitioned_members, components, part_documents
                )
            )
            if not extra_edges.isEmpty():
                components = written(
                    connected_components(
                        candidate_ids, "doc_id", components.union(extra_edges)
                    )
                )
    joined = join_lookup(
        shingle_sets, components.toDF("representative", "component"), ["representative"]
    )
    return joined.select(
        "doc_id",
        "n_shingles",
        coalesce("component", "representative").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the lowest id in each :func:`find_near_copies` component, preserving all columns."""
    documents = deduplicate_by_id(documents)
    return exclude_ids(
        documents,
        find_near_copies(documents, width, threshold).filter("doc_id != component_id"),
    )


def _compute_sketch_keys(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return one row per document and band with the sketch's block keys."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "data", BATCH_BYTES):
            rows, keys = [], []
            for doc_id, text in iter_rows([batch]):
                hashes = similarity.hashes(text)
                size = len(hashes)
                digest = xxh3_128_digest(hashes.tobytes())
                bands = similarity.bands(len(hashes))
                for band in bands:
                    rows.append(
                        (
                            doc_id,
                            size,
                            digest,
                            band,
                            band == bands[-1],
                            similarity.equal_blocks(size, band),
                        )
                    )
                    keys.append(similarity.block_keys(hashes, band) if size else hashes)
            yield pa.record_batch(
                list(map(list, zip(*rows))), _SKETCH_SCHEMA
            ).append_column("keys", as_lists(keys))

    schema = "doc_id long, n_shingles long, set_digest binary, band long, is_own_band boolean, equal_blocks long"
    return texts.mapInArrow(sketch_batches, f"{schema}, keys array<long>")


def _with_representative(shingle_sets: DataFrame) -> DataFrame:
    """Add ``representative``, the lowest id among documents with the same non-empty shingle set."""
    min_ids = (
        shingle_sets.filter("n_shingles > 0")
        .groupBy("set_digest")
        .agg(F.min("doc_id").alias("lowest"))
    )
    joined = join_lookup(
        shingle_sets.select("doc_id", "n_shingles", "set_digest"),
        min_ids,
        ["set_digest"],
    )
    return joined.select(
        "doc_id", "n_shingles", coalesce("lowest", "doc_id").alias("representative")
    )


def _required_partitions(part_documents: int) -> Column:
    """Return an aggregate for the number of partitions a group needs to stay within per-task limits on average."""
    num_partitions = greatest(
        count("*") / part_documents, F.sum("n_shingles") / PART_SHINGLES
    )
    return least(ceil(num_partitions), ceil(count("*") / 2)).alias("parts")


def _find_candidate_neighbourhoods(
    sketch_keys: DataFrame, shingle_sets: DataFrame, part_documents: int
) -> DataFrame:
    """Return the representatives in each neighbourhood with a candidate pair, and its partition count ``parts``."""
    shared_keys = find_duplicate_keys(
        sketch_keys.select("doc_id", explode("keys").alias("key"))
    )
    shared_keys = shared_keys.withColumn(
        "band", col("key").bitwiseAND((1 << BAND_BITS) - 1)
    )
    representatives = shingle_sets.filter("doc_id = representative").select("doc_id")
    bands = sketch_keys.drop("keys", "set_digest").join(representatives, "doc_id")
    # Prefix filtering: dropping fewer blocks than a match must share leaves at least one shared block.
    frequency_window = Window.partitionBy("doc_id", "band").orderBy(
        desc("occurrences"), "key"
    )
    members = written(
        shared_keys.withColumn("rank", row_number().over(frequency_window))
        .join(bands, ["doc_id", "band"])
        .filter("rank >= equal_blocks")
        .select(*_NEIGHBOURHOOD_KEYS, "doc_id", "n_shingles", "is_own_band")
        .distinct()
    )
    sizes = members.groupBy(*_NEIGHBOURHOOD_KEYS).agg(
        _required_partitions(part_documents),
        ((count("*") > 1) & bool_or("is_own_band")).alias("has_pair"),
    )
    return join_lookup(
        members.drop("is_own_band"),
        sizes.filter("has_pair").drop("has_pair"),
        _NEIGHBOURHOOD_KEYS,
        "inner",
    )


def _build_random_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per partition. Large neighbourhoods are hash-partitioned twice so that their tiles overlap."""
    replicated = members.withColumn(
        "way", explode(sequence(lit(0), (col("parts") > 1).cast("int")))
    )
    tile = array(
        col("way").cast("long"), pmod(xxhash64("doc_id", "leader", "way"), "parts")
    )
    return replicated.select(
        *_NEIGHBOURHOOD_KEYS,
        tile.alias("tile"),
        "doc_id",
        col("doc_id").alias("component"),
    )


def _build_unresolved_pair_tiles(
    members: DataFrame, components: DataFrame, part_documents: int
) -> DataFrame:
    """Build tiles that pair each document outside its neighbourhood's largest component with all other members.

    Partitions outside the largest component are numbered from 0 upwards, and those inside it from -1 downwards.
    """
    members = members.drop("parts").join(components, "doc_id")
    sizes = members.groupBy(*_NEIGHBOURHOOD_KEYS, "component").count()
    largest = sizes.groupBy(*_NEIGHBOURHOOD_KEYS).agg(
        F.max(struct("count", "component"))["component"].alias("largest")
    )
    members = written(
        join_lookup(members, largest, _NEIGHBOURHOOD_KEYS).withColumn(
            "inside", expr("component = largest")
        )
    )
    partition_counts = (
        members.groupBy(*_NEIGHBOURHOOD_KEYS, "inside")
        .agg(_required_partitions(part_documents))
        .groupBy(*_NEIGHBOURHOOD_KEYS)
        .agg(
            *(
                F.max(when(col("inside") == side, col("parts"))).alias(f"parts_{side}")
                for side in (True, False)
            )
        )
        .toDF(*_NEIGHBOURHOOD_KEYS, "inner_parts", "outer_parts")
        .filter("outer_parts IS NOT NULL")
    )
    in_largest = col("inside")
    doc_hash = xxhash64("doc_id")
    partition_id = when(in_largest, -1 - pmod(doc_hash, "inner_parts")).otherwise(
        pmod(doc_hash, "outer_parts")
    )
    paired_partitions = sequence(
        when(in_largest, 0).otherwise(-col("inner_parts")), col("outer_parts") - 1
    )
    return (
        join_lookup(members, partition_counts, _NEIGHBOURHOOD_KEYS, "inner")
        .select(
            *_NEIGHBOURHOOD_KEYS,
            "doc_id",
            "component",
            partition_id.alias("part"),
            explode(paired_partitions).alias("met"),
        )
        .select(
            *_NEIGHBOURHOOD_KEYS,
            sort_array(array("part", "met")).alias("tile"),
            "doc_id",
            "component",
        )
    )


def _compute_sketch_bits(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return one row per document and band with the sketch's bits."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "data", BATCH_BYTES):
            rows = [
                (doc_id, band, len(hashes), similarity.sketch(hashes, band).tobytes())
                for doc_id, hashes in (
                    (doc_id, similarity.hashes(text))
                    for doc_id, text in iter_rows([batch])
                )
                for band in similarity.bands(len(hashes))
            ]
            yield pa.record_batch(
                list(map(list, zip(*rows))), ["doc_id", "band", "size", "sketch"]
            )

    return texts.mapInArrow(
        sketch_batches, "doc_id long, band long, size long, sketch binary"
    )


def _suspects(
    tiles: DataFrame, sketches: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the members of each tile within the Hamming distance bound of a member of another component."""

    def compare_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile_groups = (
            list(rows)
            for _, rows in groupby(iter_rows(batches), key=lambda row: row[:3])
        )
        candidates = (
            row[:5]
            for rows in tile_groups
            for row in compress(
                rows, _has_candidate_match([r[4:] for r in rows], similarity)
            )
        )
        for rows in batched(candidates, 10_000):
            yield pa.record_batch(list(map(list, zip(*rows))), columns)

    columns = [*_TILE_KEYS, "doc_id", "component"]
    tile_sketches = tiles.join(sketches, ["doc_id", "band"]).select(
        *columns, "size", "sketch"
    )
    schema = "band long, leader long, tile array<long>, doc_id long, component long"
    return (
        tile_sketches.repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS)
        .mapInArrow(compare_sketches, schema)
    )


def _has_candidate_match(
    members: Sequence[tuple[int, int, bytes]], similarity: Similarity
) -> np.ndarray:
    components, sizes, sketches = zip(*members)
    components = np.array(components)
    sizes = np.array(sizes)
    has_match = np.zeros(len(members), bool)
    sketches = np.frombuffer(b"".join(sketches), np.uint64).reshape(len(members), -1)
    for i in range(1, len(members)):
        candidates = np.flatnonzero(components[:i] != components[i])
        distances = np.bitwise_count(sketches[candidates] ^ sketches[i]).sum(
            axis=1, dtype=np.int64
        )
        matches = candidates[
            distances <= similarity.max_differences(sizes[candidates] + sizes[i])
        ]
        has_match[matches], has_match[i] = True, len(matches) > 0
    return has_match


def _linked(tiles: DataFrame, texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return edges between each tile's known components that give the same connectivity as its similar pairs."""

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile_groups = groupby(iter_rows(batches), key=lambda row: row[:3])
        edges = (
            pair
            for (band, *_), rows in tile_groups
            for pair in _link_tile([row[3:] for row in rows], band, similarity)
        )
        for pairs in batched(edges, 10_000):
            yield pa.record_batch(
                [pa.array(endpoints, pa.int64()) for endpoints in zip(*pairs)],
                ["one", "other"],
            )

    tile_texts = tiles.join(texts, "doc_id").select(*_TILE_KEYS, "component", "data")
    return (
        tile_texts.repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS)
        .mapInArrow(build_edges, "one long, other long")
    )


def _link_tile(
    members: Sequence[tuple[int, bytes]], band: int, similarity: Similarity
) -> set[tuple[int, int]]:
    initial_components, texts = zip(*members)
    hashes = [similarity.hashes(text) for text in texts]
    sizes = np.array(list(map(len, hashes)))
    sketches = np.array([similarity.sketch(doc_hashes, band) for doc_hashes in hashes])
    get_shingles = cache(lambda i: similarity.shingles(texts[i]))
    components = np.array(initial_components)
    for i in range(1, len(members)):
        candidates = np.flatnonzero(components[:i] != components[i])
        distances = np.bitwise_count(sketches[candidates] ^ sketches[i]).sum(
            axis=1, dtype=np.int64
        )
        within_bound = distances <= similarity.max_differences(
            sizes[candidates] + sizes[i]
        )
        candidates = candidates[within_bound][np.argsort(distances[within_bound])]
        while len(candidates):
            if similarity.holds(get_shingles(i), get_shingles(int(candidates[0]))):
                min_id, max_id = sorted((components[i], components[candidates[0]]))
                components[components == max_id] = min_id
            candidates = candidates[1:][components[candidates[1:]] != components[i]]
    return {
        (old_id, new_id)
        for old_id, new_id in zip(initial_components, components.tolist())
        if old_id != new_id
    }
