"""Fit a pair of Kneser-Ney language models, one for toxic and one for ordinary text.

Each class predicts a word from its own word counts and backs off to its own character n-gram
model. Both classes share the lower orders, which are estimated from continuation counts over all
training text. Character n-grams let the model generalize from a toxic word to its inflections.

A class's discount grows with the count expected from the other class's frequencies, so only
discriminative words and n-grams keep class-specific counts. Rare ones, and those common to both
classes, fall through to the shared backoff, where they cancel out of the likelihood ratio instead
of adding sampling noise.

The models are stored as tables in the shared directory. They grow with the training data and have
no size limit; :mod:`adtally.llm.likelihood` uses them for scoring.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    left,
    lit,
    right,
    sequence,
    struct,
    substr,
    transform,
    when,
)

from adtally.llm.columns import let
from adtally.session import materialize_as_parquet

CLASSES = ("ordinary", "toxic")
# Pads the start of a word and marks its end.
BOUNDARY = " "


@dataclass(frozen=True)
class SmoothingParams:
    """Hyperparameters for Kneser-Ney smoothing.

    Attributes:
        order: Maximum n-gram length, in characters.
        discount: Absolute discount subtracted from every count and redistributed to the next lower order.
        contrast: Additional discount, as a multiple of the entry's expected count.
        pseudo_count: Added to the other class's count first, since a zero count may be sampling noise.
    """

    order: int = 6
    discount: float = 0.75
    contrast: float = 10.0
    pseudo_count: float = 2.0

    def __post_init__(self):
        if self.order < 2 or self.discount <= 0:
            raise ValueError(
                "backing off needs an order of at least 2 and a positive discount"
            )


@dataclass(frozen=True)
class ClassModels:
    """The fitted models. In both tables, ``ordinary`` and ``toxic`` hold an entry's discounted count
    divided by its context's total. A context's remaining probability mass is its backoff weight.

    Attributes:
        words: One row per ``word``. All words share the empty context.
        letters: One row per ``context`` and ``letter``. Below the highest order, both probabilities are equal.
    """

    order: int
    words: DataFrame
    letters: DataFrame


def fit_class_models(word_counts: DataFrame, smoothing: SmoothingParams) -> ClassModels:
    """Fit the models from one row per ``word`` with its ``ordinary`` and ``toxic`` counts.

    If either class has no words, no class-specific counts are kept and the two models are identical.
    """
    word_totals = _compute_class_totals(word_counts)
    totals = {label: lit(total) for label, total in word_totals.items()}
    word_probs = _compute_discounted_probs(
        _with_class_discounts(word_counts, word_totals, smoothing), ["word"], totals
    )

    word_ngrams = word_counts.select(
        explode(char_ngrams(smoothing.order)).alias("gram"), *CLASSES
    )
    sums = [F.sum(label).alias(label) for label in CLASSES]
    ngrams = materialize_as_parquet(
        word_ngrams.groupBy("gram").agg(*sums), "letter-counts"
    )
    all_orders = _with_class_discounts(
        ngrams, _compute_class_totals(ngrams), smoothing
    ).unionByName(_compute_continuation_counts(ngrams, smoothing))
    # A context has at most one row per character, so the alphabet size bounds each window partition.
    totals = {
        label: F.sum(label).over(Window.partitionBy("context")) for label in CLASSES
    }
    char_probs = _compute_discounted_probs(
        all_orders.withColumns(split_ngram("gram")), ["context", "letter"], totals
    )
    return ClassModels(
        smoothing.order,
        materialize_as_parquet(word_probs, "word-model"),
        materialize_as_parquet(char_probs, "letter-model"),
    )


def char_ngrams(order: int) -> Column:
    """Return the character n-grams of ``word``: one per character, plus one for the end boundary."""
    padded = concat(lit(BOUNDARY * (order - 1)), col("word"), lit(BOUNDARY))
    starts = sequence(lit(1), F.length("word") + 1)
    return let(
        padded, lambda word: transform(starts, lambda pos: word.substr(pos, lit(order)))
    )


def split_ngram(column: str) -> dict[str, Column]:
    """Split an n-gram column into its last character (``letter``) and the preceding ``context``."""
    return {
        "context": left(column, F.length(column) - 1),
        "letter": right(column, lit(1)),
    }


def explode_suffixes(column: str, lengths: range) -> Column:
    """Explode a string column into one suffix for each length in ``lengths``."""
    return explode(array(*[right(column, lit(length)) for length in lengths]))


def _compute_class_totals(counts: DataFrame) -> dict[str, int]:
    return (
        counts.agg(*[coalesce(F.sum(label), lit(0)).alias(label) for label in CLASSES])
        .first()
        .asDict()
    )


def _with_class_discounts(
    counts: DataFrame, totals: dict[str, int], smoothing: SmoothingParams
) -> DataFrame:
    """Add a per-class ``discount`` struct. If the other class is empty, the entire count is discounted."""

    def compute_discount(label: str, other_label: str) -> Column:
        if not totals[other_label]:
            return col(label).cast("double")
        expected_count = (col(other_label) + smoothing.pseudo_count) * (
            totals[label] / totals[other_label]
        )
        return smoothing.discount + smoothing.contrast * expected_count

    discounts = [
        compute_discount(label, other_label).alias(label)
        for label, other_label in (CLASSES, CLASSES[::-1])
    ]
    return counts.withColumn("discount", struct(*discounts))


def _compute_continuation_counts(
    ngrams: DataFrame, smoothing: SmoothingParams
) -> DataFrame:
    """Count the distinct characters that precede each lower-order n-gram, across both classes."""
    suffixes = ngrams.select(
        explode_suffixes("gram", range(2, smoothing.order + 1)).alias("gram")
    ).distinct()
    counts = suffixes.groupBy(substr("gram", lit(2)).alias("gram")).count()
    discount = struct(
        *[lit(float(smoothing.discount)).alias(label) for label in CLASSES]
    )
    class_counts = [col("count").alias(label) for label in CLASSES]
    return counts.select("gram", *class_counts, discount.alias("discount"))


def _compute_discounted_probs(
    counts: DataFrame, keys: list[str], totals: dict[str, Column]
) -> DataFrame:
    """Return discounted probabilities for entries whose count exceeds their ``discount`` in either class."""

    def compute_prob(label: str) -> Column:
        discounted_count = col(label) - col("discount")[label]
        return (
            when(discounted_count > 0, discounted_count / totals[label])
            .otherwise(0.0)
            .alias(label)
        )

    return counts.select(*keys, *map(compute_prob, CLASSES)).filter(
        greatest(*CLASSES) > 0
    )
