"""Extract candidate duplicate passages from a corpus and partition them into shards.

A *window* is a substring of the minimum repeat length. Its *anchor* (minimizer) is the smallest
hash among its n-grams, so identical windows have the same anchor, and adjacent windows usually do.
A window whose anchor appears in no other document can't be a duplicate and is filtered out. The
rest are assigned to their anchor's shard: the first document section containing that anchor.
Identical windows are therefore always co-located, and duplicated text lands in the same shard as
its original, in long passages.

Anchors are shuffled as packed arrays, about six bytes per twelve bytes of text. Each size-bounded
chunk of documents emits an anchor at most twice, regardless of how often it occurs.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from adtally.llm.columns import document_key
from adtally.session import default_num_partitions

PASSAGE_SCHEMA = (
    "doc_id bigint, text_hash bigint, start bigint, text binary, shard bigint"
)

CHUNK_BYTES = 4 * 2**20
SECTION_BYTES = 2**14
SECTIONS_PER_CHUNK = 2**15
# Number of positions to hash per batch, sized to fit in the CPU cache.
HASHING_STEP = 2**14
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Runs:
    """Half-open ranges ``[begin, end)`` of window positions in a block, with one value per range."""

    begin: np.ndarray
    end: np.ndarray
    value: np.ndarray


class TextBlock:
    """Texts concatenated with a one-byte separator, with their ``doc_id``, ``text_hash`` and ``start``."""

    def __init__(self, rows: pa.Table, window: int):
        texts = rows["text"].to_pylist()
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.window = window
        self.data = b"\0".join([*texts, b""])
        self.ends = np.cumsum(lengths + 1) - 1
        self.begins = self.ends - lengths
        self._origins = {
            name: rows[name].to_numpy() for name in ("doc_id", "text_hash", "start")
        }

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each block position."""
        return np.searchsorted(self.ends, positions)

    def locate(self, positions: np.ndarray) -> dict[str, np.ndarray]:
        """Map each block position to its document and its ``start`` offset within that document."""
        row_indices = self.row_at(positions)
        origins = {name: values[row_indices] for name, values in self._origins.items()}
        return origins | {
            "start": origins["start"] + positions - self.begins[row_indices]
        }

    def windows_within(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a mask of positions whose window fits in a span. Spans must be at least one window long."""
        depth = np.zeros(len(self.data), np.int32)
        np.add.at(depth, begins, 1)
        np.add.at(depth, ends - self.window + 1, -1)
        return np.cumsum(depth, out=depth) > 0

    def anchor_runs(self, mask: np.ndarray, ngram_size: int) -> Runs:
        """Group the windows selected by ``mask`` into runs that share an anchor of ``ngram_size`` bytes."""
        begins, anchors = [], []
        for offset in range(0, len(self.data), HASHING_STEP):
            batch_mask = mask[offset : offset + HASHING_STEP]
            minima = _compute_anchors(
                self.data[offset : offset + len(batch_mask) + self.window],
                len(batch_mask),
                self.window,
                ngram_size,
            )
            run_starts = np.flatnonzero(_is_run_start(minima, batch_mask))
            begins.append(run_starts + offset)
            anchors.append(minima[run_starts])
        begin = np.concatenate(begins)
        selected = mask[begin]
        return Runs(
            begin[selected],
            np.append(begin[1:], len(self.data))[selected],
            np.concatenate(anchors)[selected],
        )

    def passages(self, runs: Runs) -> pa.Table:
        """Extract the text of runs whose values are shard ids.

        Adjacent runs in the same shard are merged, up to about ``SECTION_BYTES``.
        """
        is_first = _is_run_start(runs.value, runs.begin // SECTION_BYTES)
        is_first[1:] |= runs.begin[1:] != runs.end[:-1]
        begins = runs.begin[is_first]
        ends = runs.end[np.roll(is_first, -1)] + self.window - 1
        texts = [
            self.data[begin:end]
            for begin, end in zip(begins.tolist(), ends.tolist(), strict=True)
        ]
        shards = runs.value[is_first].view(np.int64)
        return pa.table(
            self.locate(begins)
            | {"text": pa.array(texts, pa.binary()), "shard": shards}
        )


def get_anchor_length(window: int) -> int:
    """Return the anchor length in bytes. Longer anchors change more often; shorter ones match by chance."""
    return math.ceil(0.55 * window)


def find_shared_passages(docs: DataFrame, window: int) -> DataFrame:
    """Return passages covering every ``window``-byte substring found in multiple documents.

    Identical windows are assigned to the same shard.
    """
    eligible_docs = docs.filter(
        col("doc_id").isNotNull() & (octet_length("text") >= window)
    )
    (total_bytes,) = eligible_docs.agg(F.sum(octet_length("text"))).first()
    num_chunks = max(
        default_num_partitions(docs.sparkSession),
        math.ceil((total_bytes or 0) / CHUNK_BYTES),
    )
    keyed_docs = eligible_docs.select(
        document_key().alias("document"), col("text").cast("binary")
    ).select("document.*", lit(0).alias("start"), "text")
    chunks = keyed_docs.withColumn(
        "chunk", pmod(xxhash64("doc_id"), lit(num_chunks))
    ).groupBy("chunk")
    anchors = chunks.applyInArrow(
        lambda chunk: _emit_anchors(chunk, window, num_chunks),
        "bucket bigint, chunk bigint, marks array<int>, sections array<smallint>",
    )
    shards = anchors.groupBy("bucket").applyInArrow(
        _assign_shards, "chunk bigint, keys array<bigint>, shards array<bigint>"
    )
    return chunks.cogroup(shards.groupBy("chunk")).applyInArrow(
        lambda chunk, shared_anchors: _extract_passages(
            chunk, shared_anchors, window, num_chunks
        ),
        PASSAGE_SCHEMA,
    )


def _emit_anchors(chunk: pa.Table, window: int, num_buckets: int) -> pa.Table:
    """Emit a chunk's anchors grouped by bucket, each with the first section it occurs in.

    Anchors found in multiple documents are emitted twice.
    """
    block, runs = _compute_keyed_runs(chunk, window, num_buckets)
    row_indices = block.row_at(runs.begin)
    sections = np.cumsum(
        _is_run_start(
            row_indices, (runs.begin - block.begins[row_indices]) // SECTION_BYTES
        )
    )
    order = np.argsort(runs.value)
    group_starts = np.flatnonzero(_is_run_start(runs.value[order]))
    first_run = np.minimum.reduceat(order, group_starts)
    last_run = np.maximum.reduceat(order, group_starts)
    emitted_runs = np.repeat(
        first_run, 1 + (row_indices[first_run] != row_indices[last_run])
    )
    keys = runs.value[emitted_runs]
    list_columns = {
        "marks": keys.astype(np.int32),
        "sections": (sections[emitted_runs] % SECTIONS_PER_CHUNK).astype(np.int16),
    }
    packed = _group_by_key("bucket", keys >> 32, list_columns)
    return packed.add_column(1, "chunk", pa.repeat(chunk["chunk"][0], len(packed)))


def _assign_shards(bucket: pa.Table) -> pa.Table:
    """Assign a shard to each shared anchor in the bucket and group the assignments by chunk."""
    bucket = bucket.sort_by("chunk")
    hashes, sections = (
        pc.list_flatten(bucket[name]).to_numpy() for name in ("marks", "sections")
    )
    chunks = np.repeat(
        bucket["chunk"].to_numpy(), pc.list_value_length(bucket["marks"]).to_numpy()
    )
    order = np.argsort(hashes)
    group_starts = np.flatnonzero(_is_run_start(hashes[order]))
    group_sizes = np.diff(group_starts, append=len(order))
    first_sections = np.minimum.reduceat(
        (chunks * SECTIONS_PER_CHUNK + sections)[order], group_starts
    )
    shards = np.empty(len(order), np.int64)
    shards[order] = np.repeat(
        np.where(group_sizes > 1, first_sections, -1), group_sizes
    )
    is_shared = shards >= 0
    keys = (
        hashes[is_shared].view(np.uint32).astype(np.int64)
        | bucket["bucket"][0].as_py() << 32
    )
    return _group_by_key(
        "chunk", chunks[is_shared], {"keys": keys, "shards": shards[is_shared]}
    )


def _extract_passages(
    chunk: pa.Table, shared_anchors: pa.Table, window: int, num_buckets: int
) -> pa.Table:
    """Extract the passages for a chunk's shared anchors. Rehashing is cheaper than shuffling positions."""
    block, runs = _compute_keyed_runs(chunk, window, num_buckets)
    keys, shards = (
        pc.list_flatten(shared_anchors[name]).combine_chunks()
        for name in ("keys", "shards")
    )
    key_indices = pc.index_in(runs.value, keys)
    is_shared = key_indices.is_valid().to_numpy(zero_copy_only=False)
    run_shards = shards.take(key_indices.drop_null()).to_numpy()
    return block.passages(Runs(runs.begin[is_shared], runs.end[is_shared], run_shards))


def _compute_keyed_runs(
    chunk: pa.Table, window: int, num_buckets: int
) -> tuple[TextBlock, Runs]:
    """Compute a chunk's anchor runs, keyed by bucket (high bits) and anchor hash (low 32 bits).

    A key collision only produces an extra candidate passage and never affects correctness.
    """
    doc_keys = np.column_stack(
        [chunk["doc_id"].to_numpy(), chunk["text_hash"].to_numpy()]
    )
    block = TextBlock(
        chunk.take(np.unique(doc_keys, axis=0, return_index=True)[1]), window
    )
    runs = block.anchor_runs(
        block.windows_within(block.begins, block.ends), get_anchor_length(window)
    )
    keys = (runs.value * HASH_MULTIPLIER >> np.uint64(1)).view(np.int64) % (
        num_buckets << 32
    )
    return block, Runs(runs.begin, runs.end, keys)


def _compute_anchors(
    data: bytes, num_windows: int, window: int, ngram_size: int
) -> np.ndarray:
    """Compute anchors for the first ``num_windows`` windows of ``data``, zero-padding as needed."""
    num_ngrams = num_windows + window - ngram_size
    words = np.ndarray(
        num_windows + window,
        "<u8",
        data.ljust(num_windows + window + 7, b"\0"),
        strides=1,
    ).copy()
    hashes = np.zeros(num_ngrams, np.uint64)
    for offset in range(0, ngram_size, 8):
        excess_bits = 8 * max(0, offset + 8 - ngram_size)
        hashes ^= words[offset : offset + num_ngrams] & np.uint64(
            2**64 - 1 >> excess_bits
        )
        hashes *= HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    covered, width = 1, window - ngram_size + 1
    while covered < width:
        step = min(covered, width - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def _is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def _group_by_key(
    key_name: str, sorted_keys: np.ndarray, values: dict[str, np.ndarray]
) -> pa.Table:
    """Return one row per key, with its values collected into lists."""
    group_starts = np.flatnonzero(_is_run_start(sorted_keys))
    offsets = np.append(group_starts, len(sorted_keys)).astype(np.int32)
    list_columns = {
        column: pa.ListArray.from_arrays(offsets, items)
        for column, items in values.items()
    }
    return pa.table({key_name: sorted_keys[group_starts]} | list_columns)
