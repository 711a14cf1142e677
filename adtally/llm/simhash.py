"""Near-duplicate detection with SimHash fingerprints and covering locality-sensitive hashing.

Fingerprints are bucketed in one hash table per bit mask, keyed by the bits the mask selects. The
masks follow Pagh ("Locality-sensitive hashing without false negatives", 2016): for any two
fingerprints within the Hamming distance threshold, some mask excludes all their differing bits, so
the pair is guaranteed to share a bucket.

Exact duplicates share a fingerprint and are indexed once. A bucket that is still oversized is split
with covering masks over its remaining free bits rather than truncated, so no matches are lost.
"""

from collections.abc import Iterator
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    lit,
    lower,
    lpad,
    size,
    when,
    xxhash64,
)

from adtally.llm.batches import (
    ArrayFunction,
    map_arrow_batches,
    list_offsets,
    list_sums,
    slice_batches,
    limit_arrow_batch_size,
)
from adtally.llm.columns import (
    NON_WHITESPACE_PATTERN,
    ascii_lower,
    document_key,
    let,
    matches,
    null_to_empty,
    map_sliding_windows,
    exclude_documents,
)
from adtally.operators.graph import connected_components, compute_star_edges
from adtally.operators.joins import join_lookup, with_group_aggregates
from adtally.session import materialize, materialize_as_parquet

FINGERPRINT_BITS = 64
SHINGLE_WORDS = 3
DEFAULT_MAX_DISTANCE = 2
# The number of hash tables doubles with each additional bit of Hamming distance.
MAX_SUPPORTED_DISTANCE = 6
BUCKET_LIMIT = 256


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = DEFAULT_MAX_DISTANCE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints at most ``max_distance`` bits apart.

    Returns one row per input row: ``doc_id``, the ``fingerprint`` as 16 hex digits, and
    ``component_id``, the smallest ``doc_id`` in its group. Texts with no words, including nulls,
    have fingerprint zero and so form one group. Rows with a null ``doc_id`` are matched normally but
    are never the group's representative. Other input columns are ignored, and empty input produces
    an empty result.
    """
    grouped = _assign_components(docs, shingle_words, max_distance)
    return grouped.select(
        "document.doc_id", _to_hex("fingerprint").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = DEFAULT_MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each near-duplicate group, with all its columns.

    All rows tied for that id, such as duplicate rows, are kept.
    """
    grouped = _assign_components(docs, shingle_words, max_distance)
    duplicates = grouped.filter(~col("document.doc_id").eqNullSafe(col("component_id")))
    return exclude_documents(docs, duplicates.select("document"))


def simhash(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Compute each ``document``'s 64-bit ``fingerprint`` by bitwise majority vote over its shingle hashes.

    Ties resolve to 0. A text with fewer than ``shingle_words`` words is treated as a single shingle.
    """

    def hash_shingles(words: Column) -> Column:
        shingle_hashes = map_sliding_windows(
            words, shingle_words, lambda _, shingle: xxhash64(concat_ws(" ", *shingle))
        )
        full_text_hash = array(xxhash64(array_join(words, " ")))
        return when(
            size(words).between(1, shingle_words - 1), full_text_hash
        ).otherwise(shingle_hashes)

    limit_arrow_batch_size(docs.sparkSession)
    hashes = let(
        matches(ascii_lower(null_to_empty("text")), NON_WHITESPACE_PATTERN),
        hash_shingles,
    )
    return docs.select(
        document_key().alias("document"), hashes.alias("hashes")
    ).mapInArrow(
        _compute_fingerprints,
        "document struct<doc_id: bigint, text_hash: bigint>, fingerprint bigint",
    )


def covering_masks(fixed: int, distance: int) -> list[int]:
    """Build masks that include the ``fixed`` bits, such that some mask excludes any ``distance`` free bits.

    Each free bit is assigned a non-zero vector of ``distance + 1`` bits. A vector's mask selects the
    bits whose assigned vector is not orthogonal to it. For any ``distance`` vectors, some non-zero
    vector is orthogonal to them all. Unit vectors are assigned first, so every mask fixes a new bit.
    """
    vectors = sorted(range(1, 2 ** (distance + 1)), key=int.bit_count)
    free_bits = [bit for bit in range(FINGERPRINT_BITS) if not fixed >> bit & 1]
    masks = [
        sum(
            1 << bit
            for i, bit in enumerate(free_bits)
            if (vectors[i % len(vectors)] & vector).bit_count() % 2
        )
        for vector in vectors
    ]
    return (np.unique(np.array(masks, np.uint64)).view(np.int64) | fixed).tolist()


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Build edges (``one``, ``other``) between distinct fingerprints at most ``max_distance`` bits apart.

    No task compares a fingerprint with more than ``bucket_limit`` others per hash table. Each task
    emits a spanning forest instead of every matching pair, which preserves the connected components.
    """
    if (
        not 0 <= max_distance <= MAX_SUPPORTED_DISTANCE
        or bucket_limit < 2**max_distance
    ):
        raise ValueError(
            f"the distance must be 0 to {MAX_SUPPORTED_DISTANCE}, and buckets hold 2 ** distance"
        )
    pending = fingerprints.select("fingerprint", lit(0).cast("bigint").alias("mask"))
    bucket_dfs = []
    while True:
        masks = map_arrow_batches(
            col("mask"), partial(_make_mask_refiner, max_distance), "array<bigint>"
        )
        bucketed = (
            pending.select("fingerprint", masks.alias("masks"))
            .select("fingerprint", explode("masks").alias("mask"))
            .withColumn("key", col("fingerprint").bitwiseAND(col("mask")))
        )
        bucket_sizes = bucketed.groupBy("mask", "key").agg(
            count_distinct("fingerprint").alias("size")
        )
        candidates = join_lookup(
            bucketed, bucket_sizes.filter(col("size") > 1), ["mask", "key"], "inner"
        )
        entries = materialize_as_parquet(candidates.distinct(), "simhash-buckets")
        bucket_dfs.append(entries.filter(col("size") <= bucket_limit))
        pending = entries.filter(col("size") > bucket_limit)
        if pending.isEmpty():
            break
    buckets = reduce(DataFrame.union, bucket_dfs).select("mask", "key", "fingerprint")
    compare_fn = partial(
        _compare_within_buckets, max_distance=max_distance, bucket_limit=bucket_limit
    )
    sorted_buckets = buckets.repartition("mask", "key").sortWithinPartitions(
        "mask", "key"
    )
    return sorted_buckets.mapInArrow(compare_fn, "one bigint, other bigint")


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return the ``document`` key, ``fingerprint`` and ``component_id`` for each row."""
    hashed = materialize_as_parquet(simhash(docs, shingle_words), "fingerprints")
    fingerprints = materialize(
        hashed.groupBy("fingerprint").agg(
            F.min("document.doc_id").alias("first"), count("*").alias("size")
        )
    )
    edges = build_fingerprint_edges(fingerprints, max_distance)
    components = connected_components(
        edges.select(_to_hex("one").alias("one"), _to_hex("other").alias("other"))
    )
    nodes = join_lookup(
        fingerprints.withColumn("node", _to_hex("fingerprint")),
        components,
        ["node"],
        balanced=True,
    )
    # Most documents have no near-duplicates. They form singleton groups and need no lookup entry.
    matched = nodes.filter(col("component").isNotNull() | (col("size") > 1))
    matched = materialize(
        matched.withColumn("component", coalesce("component", "node"))
    )
    component_ids = with_group_aggregates(
        matched, ["component"], F.min("first").alias("component_id")
    )
    labelled = join_lookup(
        hashed, component_ids.select("fingerprint", "component_id"), ["fingerprint"]
    )
    return labelled.withColumn(
        "component_id", coalesce("component_id", "document.doc_id")
    )


def _to_hex(column: str) -> Column:
    return lower(lpad(F.hex(column), FINGERPRINT_BITS // 4, "0"))


def _compute_fingerprints(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        yield pa.record_batch(
            {
                "document": batch["document"],
                "fingerprint": _majority_bits(batch["hashes"]),
            }
        )


def _majority_bits(hash_lists: pa.ListArray) -> pa.Array:
    hashes = hash_lists.flatten().to_numpy()
    offsets = list_offsets(hash_lists)
    lengths = np.diff(offsets)
    fingerprints = np.zeros(len(hash_lists), np.int64)
    for bit in range(FINGERPRINT_BITS):
        votes = list_sums((hashes >> bit) & 1, offsets)
        fingerprints |= (2 * votes > lengths).astype(np.int64) << bit
    return pa.array(fingerprints)


def _make_mask_refiner(distance: int) -> ArrayFunction:
    refine_mask = cache(partial(covering_masks, distance=distance))
    return lambda masks: pa.array(
        map(refine_mask, masks.to_pylist()), pa.list_(pa.int64())
    )


def _compare_within_buckets(
    batches: Iterator[pa.RecordBatch], max_distance: int, bucket_limit: int
) -> Iterator[pa.RecordBatch]:
    rows = np.empty((3, 0), np.int64)
    for batch in batches:
        # Carry over trailing rows, since a bucket may span a batch boundary.
        rows = np.hstack(
            [rows[:, -bucket_limit:], [column.to_numpy() for column in batch.columns]]
        )
        mask, key, fingerprints = rows
        nodes, node_indices = np.unique(fingerprints, return_inverse=True)
        has_next_in_bucket = np.append(
            (mask[1:] == mask[:-1]) & (key[1:] == key[:-1]), False
        )
        edges = np.empty((2, 0), np.int64)
        left = np.flatnonzero(has_next_in_bucket)
        offset = 1
        while len(left):
            hamming_distances = np.bitwise_count(
                (fingerprints[left] ^ fingerprints[left + offset]).view(np.uint64)
            )
            matched = left[hamming_distances <= max_distance]
            edges = np.hstack(
                [edges, [node_indices[matched], node_indices[matched + offset]]]
            )
            left = left[has_next_in_bucket[left + offset]]
            offset = offset + 1
        leaves, roots = compute_star_edges(*edges, len(nodes))
        yield pa.record_batch({"one": nodes[leaves], "other": nodes[roots]})
