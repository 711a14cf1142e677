"""Benchmark contamination detection in training text by winnowing. Only DataFrame functions are used.

In each window of words, the k-gram with the smallest hash is selected as a fingerprint (Schleimer,
Wilkerson and Aiken, 2003). Identical windows select the same k-gram, so joining document and
benchmark fingerprints finds every shared window, even though most k-grams are never looked up.
Each hit is then expanded into the candidate windows that contain it, which are verified by exact match.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from adtally.llm.columns import (
    ascii_lower,
    document_key,
    let,
    matches,
    null_to_empty,
    map_sliding_windows,
    with_lookup,
)
from adtally.operators.joins import join_lookup
from adtally.session import materialize

# Words consist of digits, letters and any non-ASCII characters. Separators are listed individually
# so that Java can match them with one table lookup, which is many times faster than a chain of ranges.
SEPARATORS = "".join(f"\\x{code:02x}" for code in range(128) if not chr(code).isalnum())
WORD_PATTERN = f"[^{SEPARATORS}]+"
WINDOW_WORDS = 10
NGRAM_WORDS = 6
POSITION_MASK = 2**31 - 1


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = WINDOW_WORDS,
    gram_words: int = NGRAM_WORDS,
) -> DataFrame:
    """Flag the words of each document that fall in a window shared with a ``benchmark`` item.

    A window is ``window_words`` consecutive words of an item's ``text``, or the whole item if shorter.
    Matching ignores ASCII punctuation and case. ``gram_words`` affects performance but not results:
    longer k-grams produce more fingerprints, shorter ones more false positives to verify.

    Null or empty text has no words, in both documents and items. Duplicate items count once, while
    duplicate documents are preserved. An item with a null ``item_id`` flags words but is omitted
    from ``item_ids``. If the benchmark is empty, no document is contaminated.

    Adds or replaces these columns: ``n_words``; ``hit_positions``, the zero-based positions of flagged
    words; their count ``n_hit``; the sorted ``item_ids`` that matched; and ``contaminated``.
    """
    if min(window_words, gram_words) < 1:
        raise ValueError("windows and k-grams need at least one word")
    windows = materialize(_build_benchmark_windows(benchmark, window_words))
    # Safe to collect: one row per distinct length, so at most window_words rows.
    lengths = sorted(
        length for (length,) in windows.select(size("window")).distinct().collect()
    )
    texts = docs.select("doc_id", "text")
    hits = _find_fingerprint_matches(
        texts, windows, lengths or [window_words], gram_words
    )
    confirmed = join_lookup(
        _extract_candidate_windows(texts, hits, gram_words),
        windows,
        ["window"],
        "inner",
    )
    positions = sequence("start", col("start") + size("window") - 1)
    doc_matches = confirmed.groupBy("document").agg(
        struct(
            _sorted_union(positions).alias("positions"),
            _sorted_union(col("items")).alias("items"),
        )
    )

    def build_result_columns(doc_match: Column) -> dict[str, Column]:
        hit_positions = coalesce(doc_match["positions"], array())
        return {
            "n_words": regexp_count(null_to_empty("text"), lit(WORD_PATTERN)).cast(
                "bigint"
            ),
            "hit_positions": hit_positions,
            "n_hit": size(hit_positions).cast("bigint"),
            "item_ids": coalesce(doc_match["items"], array()),
            "contaminated": doc_match.isNotNull(),
        }

    return with_lookup(docs, document_key(), doc_matches, build_result_columns)


def winnow(words: Column, window_words: int, gram_words: int) -> Column:
    """Return the fingerprints of a word array as structs of ``length``, ``hash`` and position ``at``.

    Every window of ``window_words`` words contains a fingerprint, and identical windows select the
    same one. Ties go to the leftmost k-gram. ``length`` is always ``window_words``.
    """
    gram_words = min(gram_words, window_words)

    def select_fingerprints(hashes: Column) -> Column:
        # Pack the position into the low bits of the hash so that the minimum also gives the argmin.
        packed_hashes = transform(
            hashes, lambda value, pos: value.bitwiseAND(~POSITION_MASK) + pos
        )
        minima = map_sliding_windows(
            packed_hashes,
            window_words - gram_words + 1,
            lambda _, window: _least(window),
        )

        def unpack_fingerprint(packed: Column) -> Column:
            pos = packed.bitwiseAND(POSITION_MASK).cast("int")
            return struct(
                lit(window_words).alias("length"),
                hashes[pos].alias("hash"),
                pos.alias("at"),
            )

        return transform(array_distinct(minima), unpack_fingerprint)

    return let(
        map_sliding_windows(words, gram_words, lambda _, ngram: xxhash64(*ngram)),
        select_fingerprints,
    )


def _words() -> Column:
    return matches(ascii_lower(null_to_empty("text")), WORD_PATTERN)


def _least(values: Sequence[Column]) -> Column:
    return least(*values) if len(values) > 1 else values[0]


def _sorted_union(arrays: Column) -> Column:
    return sort_array(array_distinct(flatten(collect_set(arrays))))


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct ``window`` (an array of words) with the ``items`` that contain it."""

    def extract_windows(words: Column) -> Column:
        full_windows = map_sliding_windows(
            words, window_words, lambda _, window: array(*window)
        )
        return when(size(words).between(1, window_words - 1), array(words)).otherwise(
            full_windows
        )

    occurrences = benchmark.select(
        "item_id", explode(let(_words(), extract_windows)).alias("window")
    )
    return occurrences.groupBy("window").agg(
        sort_array(collect_set("item_id")).alias("items")
    )


def _find_fingerprint_matches(
    texts: DataFrame, windows: DataFrame, lengths: Sequence[int], gram_words: int
) -> DataFrame:
    """Return the lengths and positions of fingerprints that match a benchmark window, per ``document``."""

    def explode_fingerprints(words: Column) -> Column:
        return inline(
            let(
                words,
                lambda tokens: concat(
                    *[winnow(tokens, n, gram_words) for n in lengths]
                ),
            )
        )

    window_fingerprints = windows.select(
        size("window").alias("own_length"), explode_fingerprints(col("window"))
    )
    lookup = (
        window_fingerprints.filter(col("length") == col("own_length"))
        .select("length", "hash")
        .distinct()
    )
    keyed = texts.select(document_key().alias("document"), "text")
    doc_fingerprints = keyed.select("document", explode_fingerprints(_words()))
    hits = join_lookup(doc_fingerprints, lookup, ["length", "hash"], "inner")
    return hits.groupBy("document").agg(collect_set(struct("length", "at")))


def _extract_candidate_windows(
    texts: DataFrame, hits: DataFrame, gram_words: int
) -> DataFrame:
    """Return every ``window`` of a ``document`` that contains a matched k-gram, with its ``start``."""

    def expand_hit(hit: Column) -> Column:
        length, pos = hit["length"], hit["at"]
        min_start = greatest(pos - greatest(length - gram_words, lit(0)), lit(0))
        # Pack spans into bigints: Spark deduplicates those by hashing, but compares structs pairwise.
        length_bits = length.cast("bigint") * (POSITION_MASK + 1)
        return sequence(length_bits + min_start, length_bits + pos)

    def unpack_span(packed: Column) -> Column:
        start = packed.bitwiseAND(POSITION_MASK)
        length = shiftright(packed, POSITION_MASK.bit_length())
        return struct(
            start.cast("int").alias("start"), length.cast("int").alias("length")
        )

    def extract_windows(words: Column) -> Column:
        def slice_window(span: Column) -> Column:
            positions = sequence(span["start"], span["start"] + span["length"] - 1)
            return struct(
                span["start"].alias("start"),
                transform(positions, lambda pos: words[pos]).alias("window"),
            )

        valid_spans = F.filter(
            "spans", lambda span: span["start"] + span["length"] <= size(words)
        )
        return transform(valid_spans, slice_window)

    def build_span_columns(doc_hits: Column) -> dict[str, Column]:
        packed_spans = array_distinct(flatten(transform(doc_hits, expand_hit)))
        return {
            "document": document_key(),
            "spans": transform(packed_spans, unpack_span),
        }

    candidate_docs = with_lookup(
        texts, document_key(), hits, build_span_columns, "inner"
    )
    return candidate_docs.select("document", inline(let(_words(), extract_windows)))
