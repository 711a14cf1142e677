"""Exact substring deduplication with suffix arrays.

A full corpus is too large to index on one machine, so candidate passages are partitioned into
shards that co-locate identical substrings (:mod:`adtally.llm.passages`). Tasks index size-bounded
blocks of shards and extract maximal repeats from the interval tree (:mod:`adtally.llm.suffix_array`).

A skewed shard that exceeds the block size, e.g. for a text copied a million times, is indexed in
parts. Only the earliest occurrences in each part still need comparing across parts, so only those
are repartitioned by anchor. If an anchor is skewed too, its remaining windows are matched
individually with a join. Every step is exact.
"""

import hashlib
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sequence,
    sha2,
    struct,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from adtally.llm.batches import map_arrow_batches, limit_arrow_batch_size
from adtally.llm.columns import document_key, null_to_empty, with_lookup
from adtally.llm.passages import TextBlock, get_anchor_length, find_shared_passages
from adtally.llm.suffix_array import (
    Repeat,
    find_later_occurrences,
    find_maximal_repeats,
)
from adtally.operators.joins import (
    join_lookup,
    unique_column_name,
    with_group_aggregates,
)
from adtally.session import materialize_as_parquet

MIN_BYTES = 50
LONGEST_MIN_BYTES = 2**12
# Large shards are indexed in parts of about this size; small shards are batched up to half of it.
PART_BYTES = 2**19

# Indexing output schema. A row is either a span (length set) or a passage to reindex (text and shard set).
FINDINGS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "repeat_id": pa.string(),
        "text": pa.binary(),
        "shard": pa.int64(),
    }
)
SPAN = pa.struct({"start": pa.int64(), "end": pa.int64()})
CUT_TEXT = pa.struct({"kept": pa.binary(), "removed": pa.list_(SPAN)})


def remove_repeats(docs: DataFrame, *, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` that also occur in a document with a smaller ``doc_id``.

    Matching uses the original UTF-8 bytes, so the earliest copy is always preserved. Repeats only
    within one document, or between rows with the same ``doc_id``, are also kept. A null text is
    treated as empty. Rows with a null ``doc_id`` are excluded from matching. Texts of any length
    are searched in full. All rows and columns are returned, including duplicate rows.

    Adds or replaces these columns: ``removed_spans``, the maximal removed ``[start, end)`` ranges;
    ``kept_bytes``, the remaining bytes; and ``kept_text``, those bytes as a string, with U+FFFD
    where a character was split.
    """
    span = struct("start", (col("start") + col("length")).alias("end"))
    duplicates = _find_repeat_spans(docs, min_bytes, all_occurrences=False)
    spans_by_doc = duplicates.groupBy(
        struct("doc_id", "text_hash").alias("document")
    ).agg(collect_list(span))
    result_col = unique_column_name("cut", docs)

    def deduplicate_text(doc_spans: Column) -> dict[str, Column]:
        udf_input = struct(
            null_to_empty("text").cast("binary").alias("text"), doc_spans.alias("spans")
        )
        result_type = (
            "struct<kept: binary, removed: array<struct<start: bigint, end: bigint>>>"
        )
        return {
            result_col: map_arrow_batches(udf_input, lambda: _remove_spans, result_type)
        }

    kept_bytes = col(result_col)["kept"]
    output_columns = {
        "removed_spans": col(result_col)["removed"],
        "kept_bytes": kept_bytes,
        "kept_text": make_valid_utf8(kept_bytes.cast("string")),
    }
    return (
        with_lookup(docs, document_key(), spans_by_doc, deduplicate_text)
        .withColumns(output_columns)
        .drop(result_col)
    )


def find_repeat_groups(docs: DataFrame, *, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Find all occurrences of maximal repeats of at least ``min_bytes`` shared by multiple documents.

    Returns one row per occurrence: ``repeat_id`` (the SHA-256 of the repeated bytes), ``length``,
    ``doc_id`` and the zero-based byte offset ``start``. A repeat that crosses a passage or part
    boundary is reported as overlapping fragments, each in its own group. Together they cover every
    shared substring. Nulls and duplicate rows are handled as in :func:`remove_repeats`.
    """
    occurrences = _find_repeat_spans(docs, min_bytes, all_occurrences=True)
    return occurrences.select("repeat_id", "length", "doc_id", "start").distinct()


def _find_repeat_spans(
    docs: DataFrame, window: int, all_occurrences: bool
) -> DataFrame:
    """Return the spans of cross-document repeats, omitting the earliest unless ``all_occurrences`` is set."""
    if not 1 <= window <= LONGEST_MIN_BYTES:
        raise ValueError(
            f"the least length of a repeat must be 1 to {LONGEST_MIN_BYTES} bytes"
        )
    limit_arrow_batch_size(docs.sparkSession)
    passages = materialize_as_parquet(find_shared_passages(docs, window), "passages")
    span_dfs = []
    for next_gram in (get_anchor_length(window), window):
        index_fn = partial(
            _index_block,
            window=window,
            next_gram=next_gram,
            all_occurrences=all_occurrences,
        )
        index_results = materialize_as_parquet(
            _map_blocks(passages, index_fn), "repeats"
        )
        span_dfs.append(
            index_results.where(col("length").isNotNull()).drop("text", "shard")
        )
        passages = index_results.where(col("shard").isNotNull()).drop(
            "length", "repeat_id"
        )
        if passages.isEmpty():
            break
    else:
        span_dfs.append(_find_duplicate_windows(passages, window, all_occurrences))
    return reduce(DataFrame.unionByName, span_dfs)


def _map_blocks(
    passages: DataFrame, index_fn: Callable[[pa.Table], Iterator[dict]]
) -> DataFrame:
    """Salt skewed shards into parts and apply ``index_fn`` to size-bounded blocks of complete parts."""
    part_bytes = PART_BYTES
    num_parts = ceil(F.sum(octet_length("text") + 1) / part_bytes)
    skewed_shards = (
        passages.groupBy("shard").agg(num_parts.alias("parts")).where(col("parts") > 1)
    )
    salt = coalesce(
        pmod(xxhash64("doc_id", "text_hash", "start"), col("parts")), lit(-1)
    )
    salted = (
        join_lookup(passages, skewed_shards, ["shard"])
        .withColumn("part", salt)
        .drop("parts")
    )

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _split_into_blocks(batches, part_bytes // 2):
            for result in index_fn(block):
                nulls = {
                    field.name: pa.nulls(len(result["start"]), field.type)
                    for field in FINDINGS
                }
                yield from pa.table(nulls | result, FINDINGS).to_batches()

    sorted_passages = salted.repartition("shard", "part").sortWithinPartitions(
        "shard", "part"
    )
    return sorted_passages.mapInArrow(index_partition, from_arrow_schema(FINDINGS))


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], min_block_bytes: int
) -> Iterator[pa.Table]:
    """Split sorted passages into blocks, each ending at the first part boundary after ``min_block_bytes``."""
    buffer, buffered_bytes, current_part = [], 0, None
    for batch in batches:
        parts = zip(batch["shard"].to_pylist(), batch["part"].to_pylist(), strict=True)
        lengths = pc.binary_length(batch["text"]).to_pylist()
        start_index = 0
        for row_index, part in enumerate(parts):
            if part != current_part and buffered_bytes >= min_block_bytes:
                yield pa.Table.from_batches([*buffer, batch[start_index:row_index]])
                buffer = []
                buffered_bytes = 0
                start_index = row_index
            current_part = part
            buffered_bytes = buffered_bytes + lengths[row_index] + 1
        buffer.append(batch[start_index:])
    if buffered_bytes:
        yield pa.Table.from_batches(buffer)


def _index_block(
    passages: pa.Table, window: int, next_gram: int, all_occurrences: bool
) -> Iterator[dict]:
    block = TextBlock(passages, window)
    symbols = np.frombuffer(block.data, np.uint8).astype(np.int32)
    # A unique sentinel after each passage prevents matches from crossing passage boundaries.
    symbols[block.ends] = 256 + np.arange(len(block.ends))
    starts, repeats = find_maximal_repeats(symbols, window)
    doc_ids = block.locate(starts)["doc_id"]
    ranks, lengths = (
        np.array(list(find_later_occurrences(repeats, doc_ids.tolist())), np.int64)
        .reshape(-1, 2)
        .T
    )
    is_duplicate = block.windows_within(starts[ranks], starts[ranks] + lengths)
    if all_occurrences:
        yield from _iter_occurrences(block, starts, doc_ids, repeats)
    else:
        begins, ends = (
            np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
        )
        yield block.locate(begins) | {"length": ends - begins + window - 1}

    is_split = passages["part"].to_numpy() >= 0
    if is_split.any():
        needs_reindex = (
            block.windows_within(block.begins[is_split], block.ends[is_split])
            & ~is_duplicate
        )
        next_passages = block.passages(block.anchor_runs(needs_reindex, next_gram))
        yield dict(zip(next_passages.column_names, next_passages.columns, strict=True))


def _iter_occurrences(
    block: TextBlock, starts: np.ndarray, doc_ids: np.ndarray, repeats: list[Repeat]
) -> Iterator[dict]:
    for length, first, end in repeats:
        if (doc_ids[first:end] != doc_ids[first]).any():
            repeat_id = hashlib.sha256(
                block.data[starts[first] : starts[first] + length]
            ).hexdigest()
            group = {
                "length": pa.repeat(length, end - first),
                "repeat_id": pa.repeat(repeat_id, end - first),
            }
            yield block.locate(starts[first:end]) | group


def _find_duplicate_windows(
    passages: DataFrame, window: int, all_occurrences: bool
) -> DataFrame:
    offsets = explode(sequence(lit(0), octet_length("text") - window))
    windows = passages.withColumn("offset", offsets).select(
        "doc_id",
        "text_hash",
        (col("start") + col("offset")).alias("start"),
        lit(window).cast("bigint").alias("length"),
        substring("text", col("offset") + 1, window).alias("text"),
    )
    with_doc_id_range = with_group_aggregates(
        windows, ["text"], F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    duplicates = with_doc_id_range.where(
        col("last" if all_occurrences else "doc_id") > col("first")
    )
    return duplicates.withColumn("repeat_id", sha2("text", 256)).drop(
        "text", "first", "last"
    )


def _remove_spans(rows: pa.StructArray) -> pa.Array:
    results = []
    for text, spans in zip(
        rows.field("text").to_pylist(), rows.field("spans").to_pylist(), strict=True
    ):
        kept_segments, merged_spans, offset = [], [], 0
        for span in sorted(spans or [], key=lambda span: span["start"]):
            if span["start"] > offset or not merged_spans:
                kept_segments.append(text[offset : span["start"]])
                merged_spans.append(span)
            offset = merged_spans[-1]["end"] = max(offset, span["end"])
        results.append(
            {"kept": b"".join([*kept_segments, text[offset:]]), "removed": merged_spans}
        )
    return pa.array(results, CUT_TEXT)
