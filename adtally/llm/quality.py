"""Quality rules with adaptive thresholds per language and source, using only DataFrame functions.

Fixed thresholds generalise poorly: German words are longer than English ones, and forums contain
more symbols than newspapers. Each signal's distribution is summarised in a KLL sketch per peer
group (language and source). A document fails a rule if it lies far outside its group's
interquartile range (IQR). Unlike a fixed percentile cutoff, this keeps every document from a clean
source. Sketches are mergeable, so a source with few documents falls back to language-level or
corpus-level thresholds without another pass over the data.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    col,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    length,
    lit,
    max_by,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from adtally.llm.columns import (
    NON_WHITESPACE_PATTERN,
    matches,
    null_to_empty,
    map_sliding_windows,
    with_lookup,
)
from adtally.operators.joins import join_lookup
from adtally.session import materialize, materialize_as_parquet

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
SYMBOL_PATTERN = r"[#*$%&|<>]"
# A sketch is exact up to this many values, with a rank error of about 0.2% beyond that.
SKETCH_SIZE = 2048


@dataclass(frozen=True)
class QualityRule:
    """A threshold rule on the ratio of two counts from :func:`compute_text_counts`.

    Attributes:
        min_spread: Lower bound on the IQR. Most documents contain no symbols, and a single
            symbol should not make a document an outlier.
        two_sided: Whether unusually low values fail too.
    """

    name: str
    count: str
    per: str
    min_spread: float
    two_sided: bool = False

    @property
    def signal(self) -> Column:
        """The ratio ``count / per``, or null for a text with no words."""
        return try_divide(self.count, self.per)


RULES = (
    QualityRule(
        "word_length", "word_chars", per="n_words", min_spread=0.5, two_sided=True
    ),
    QualityRule("symbols", "n_symbols", per="n_words", min_spread=0.03),
    QualityRule("capitals", "n_capitals", per="word_chars", min_spread=0.05),
    QualityRule("non_letters", "n_non_letters", per="word_chars", min_spread=0.06),
    QualityRule("duplicate_lines", "n_dup_lines", per="n_lines", min_spread=0.1),
    QualityRule("repeated_words", "n_repeat_words", per="n_words", min_spread=0.1),
)


def assess_quality(
    docs: DataFrame,
    *,
    rules: Sequence[QualityRule] = RULES,
    iqr_multiplier: float = 3.0,
    min_peers: int = 100
) -> DataFrame:
    """Evaluate the quality rules on each row of ``docs``, which must also have ``lang`` and ``source``.

    A null language or source is treated as a regular group value. A null or empty text has no words
    and fails the base rules. Thresholds are inclusive. Duplicate rows are counted and returned once
    per occurrence. Other input columns are ignored, and empty input produces an empty result.

    Args:
        iqr_multiplier: Number of IQRs a value may lie beyond the nearest quartile.
        min_peers: Minimum number of documents for a source, or its fallback language, to get its
            own thresholds.

    Returns:
        The columns of :func:`compute_text_counts`; ``base_failed``, true if a text has fewer than
        50 words or over half of them are repeated; the names of the ``failed_rules``; and ``kept``.
    """
    counts = materialize_as_parquet(compute_text_counts(docs), "text-counts")
    limits = compute_adaptive_limits(counts, rules, iqr_multiplier, min_peers)
    evaluated = with_lookup(
        counts,
        _peer_group_key(),
        limits,
        lambda bounds: {"failed_rules": _failed_rule_names(rules, bounds)},
    )
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    passes_all_rules = ~base_failed & (size("failed_rules") == 0)
    return evaluated.withColumns({"base_failed": base_failed, "kept": passes_all_rules})


def compute_text_counts(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source`` and the counts used by the rules, computed on the full text.

    ``n_lines`` counts non-blank lines and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by any trigram that occurs more than once in the text.
    """
    text = null_to_empty("text")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE_PATTERN))
    tokenized = docs.select("doc_id", "lang", "source", "text").withColumns(
        {"words": matches(text, NON_WHITESPACE_PATTERN), "lines": lines}
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_non_letters": regexp_count(text, lit(r"[^\p{L}\s\p{M}]")),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_words_in_repeats(col("windows")),
    }
    return tokenized.withColumn("windows", _sorted_windows(col("words"))).select(
        "doc_id",
        "lang",
        "source",
        *[count.cast("bigint").alias(name) for name, count in counts.items()],
    )


def compute_adaptive_limits(
    counts: DataFrame,
    rules: Sequence[QualityRule],
    iqr_multiplier: float,
    min_peers: int,
) -> DataFrame:
    """Compute each rule's lower and upper ``limits`` for every ``peers`` group (language and source)."""
    sketches = [
        kll_sketch_agg_double(rule.signal, SKETCH_SIZE).alias(rule.name)
        for rule in rules
    ]
    by_peer_group = counts.filter(col("n_words") > 0).groupBy(
        _peer_group_key().alias("peers")
    )
    scoped = materialize(
        by_peer_group.agg(F.count("*").alias("size"), *sketches)
    ).withColumn("scope", explode(_peer_group_levels(col("peers"))))
    merged = scoped.groupBy("scope").agg(
        F.sum("size").alias("size"),
        *[
            kll_merge_agg_double(rule.name, SKETCH_SIZE).alias(rule.name)
            for rule in rules
        ],
    )
    eligible = merged.filter((col("size") >= min_peers) | (col("scope.depth") == 0))
    limits = struct(
        *[_iqr_bounds(rule, iqr_multiplier).alias(rule.name) for rule in rules]
    ).alias("limits")
    candidates = join_lookup(
        scoped.select("peers", "scope"),
        eligible.select("scope", limits),
        ["scope"],
        "inner",
    )
    return candidates.groupBy("peers").agg(
        max_by("limits", "scope.depth").alias("limits")
    )


def _sorted_windows(words: Column) -> Column:
    def build_window(start: Column, window_words: list[Column]) -> Column:
        return struct(concat_ws(" ", *window_words).alias("words"), start.alias("at"))

    return sort_array(map_sliding_windows(words, REPEAT_WINDOW, build_window))


def _count_words_in_repeats(windows: Column) -> Column:
    """Count the words covered by duplicate windows. The input is sorted, so duplicates are adjacent."""

    def is_duplicate(window: Column, index: Column) -> Column:
        prev_window = get(windows, index - 1)
        next_window = get(windows, index + 1)
        return (window["words"] == prev_window["words"]) | (
            window["words"] == next_window["words"]
        )

    starts = F.filter(windows, is_duplicate)["at"]
    covered_positions = transform(
        starts, lambda start: sequence(start, start + (REPEAT_WINDOW - 1))
    )
    return size(array_distinct(flatten(covered_positions)))


def _peer_group_key() -> Column:
    return struct("lang", "source")


def _peer_group_levels(group_key: Column) -> Column:
    """Return a peer group's rollup levels: the corpus, the language, and the language and source."""
    names = array(group_key["lang"].cast("string"), group_key["source"].cast("string"))
    return array(
        *[
            struct(lit(depth).alias("depth"), F.slice(names, 1, depth).alias("names"))
            for depth in range(3)
        ]
    )


def _iqr_bounds(rule: QualityRule, iqr_multiplier: float) -> Column:
    q1, q3 = (
        kll_sketch_get_quantile_double(rule.name, lit(rank)) for rank in (0.25, 0.75)
    )
    margin = iqr_multiplier * greatest(q3 - q1, lit(rule.min_spread))
    lower_bound = q1 - margin if rule.two_sided else lit(float("-inf"))
    return struct(lower_bound.alias("low"), (q3 + margin).alias("high"))


def _failed_rule_names(rules: Sequence[QualityRule], limits: Column) -> Column:
    def name_if_failed(rule: QualityRule) -> Column:
        bounds = limits[rule.name]
        return when(~rule.signal.between(bounds["low"], bounds["high"]), rule.name)

    return array_compact(array(*map(name_if_failed, rules)))
