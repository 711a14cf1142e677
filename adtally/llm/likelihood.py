"""Score texts by their log-likelihood ratio under the two models from :mod:`adtally.llm.kneser_ney`.

Most model entries are shared by both classes and cancel out of the ratio. If the remaining entries
are few enough, they are broadcast and texts are scored without a shuffle. Otherwise, each distinct
word is scored once using joins. Both strategies give the same ratios, up to rounding error.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    exp,
    explode,
    length,
    lit,
    log,
    md5,
    sort_array,
    struct,
    unhex,
    when,
)

from adtally.llm.batches import (
    ArrayFunction,
    BoundedCache,
    map_arrow_batches,
    list_offsets,
    list_sums,
    limit_arrow_batch_size,
)
from adtally.llm.columns import null_to_empty, with_lookup
from adtally.llm.kneser_ney import (
    BOUNDARY,
    CLASSES,
    ClassModels,
    split_ngram,
    explode_suffixes,
    char_ngrams,
)
from adtally.operators.joins import join_lookup
from adtally.session import materialize_as_parquet

# This many entries use about 100 MB in a Python process.
MAX_BROADCAST_ENTRIES = 500_000
MAX_CACHE_ENTRIES = 2**17
UNSEEN_CHAR_PROB = 1 / 0x110000

# One value per class: (ordinary, toxic).
ClassPair = tuple[float, float]
ZERO_PROBS = (0.0, 0.0)


def with_log_ratio(
    docs: DataFrame,
    words: Column,
    models: ClassModels,
    max_broadcast_entries: int = MAX_BROADCAST_ENTRIES,
) -> DataFrame:
    """Add ``log_ratio``: the mean per-word log-likelihood ratio (toxic minus ordinary), or null if there are no words.

    Args:
        words: Array of each row's words. Must depend only on the ``text`` column.
        max_broadcast_entries: Maximum model entries to broadcast. Affects the query plan, not the result.
    """
    char_probs = _prune_char_ngrams(models)
    if models.words.count() + char_probs.count() > max_broadcast_entries:
        return _score_with_joins(docs, words, models)
    limit_arrow_batch_size(docs.sparkSession)
    broadcast_tables = docs.sparkSession.sparkContext.broadcast(
        (models.words.toArrow(), char_probs.toArrow())
    )
    order = models.order

    def init_scorer() -> ArrayFunction:
        return _make_log_ratio_scorer(
            LocalClassModels(order, *map(_rows, broadcast_tables.value))
        )

    return docs.withColumn("log_ratio", map_arrow_batches(words, init_scorer, "double"))


class LocalClassModels:
    """A task-local, in-memory copy of rows from the two :class:`ClassModels` tables."""

    def __init__(self, order: int, words: Iterable[tuple], chars: Iterable[tuple]):
        self._order = order
        self._words = {word: (ordinary, toxic) for word, ordinary, toxic in words}
        self._word_backoff = _compute_backoff_weights(self._words.values())
        self._letters = defaultdict(dict)
        for context, char, ordinary, toxic in chars:
            self._letters[context][char] = ordinary, toxic
        self._backoff = {
            context: _compute_backoff_weights(probs.values())
            for context, probs in self._letters.items()
        }
        self._logs = BoundedCache(
            lambda ngram: tuple(map(math.log, self.letter_probabilities(ngram))),
            MAX_CACHE_ENTRIES,
        )

    def letter_probabilities(self, ngram: str) -> ClassPair:
        """Return the per-class probability of an n-gram's last character given its context."""
        ordinary = toxic = UNSEEN_CHAR_PROB
        for start in reversed(range(self._order)):
            context = ngram[start:-1]
            if backoff := self._backoff.get(context):
                probs = self._letters[context].get(ngram[-1], ZERO_PROBS)
                ordinary = probs[0] + backoff[0] * ordinary
                toxic = probs[1] + backoff[1] * toxic
        return ordinary, toxic

    def word_log_ratio(self, word: str) -> float:
        """Return a word's log-likelihood ratio (toxic minus ordinary)."""
        context_length = self._order - 1
        padded = BOUNDARY * context_length + word + BOUNDARY
        word_probs = self._words.get(word)
        ordinary = toxic = 0.0
        for pos in range(len(word) + 1):
            # For out-of-vocabulary words, characters with equal probability in both classes cancel out.
            if word_probs or padded[pos : pos + context_length] in self._backoff:
                ordinary_log_prob, toxic_log_prob = self._logs[
                    padded[pos : pos + self._order]
                ]
                ordinary = ordinary + ordinary_log_prob
                toxic = toxic + toxic_log_prob
        ordinary, toxic = map(
            _log_likelihood,
            word_probs or ZERO_PROBS,
            self._word_backoff,
            (ordinary, toxic),
        )
        return toxic - ordinary


def _compute_backoff_weights(probs: Iterable[ClassPair]) -> ClassPair:
    return tuple(
        1 - math.fsum(class_probs)
        for class_probs in zip(ZERO_PROBS, *probs, strict=True)
    )


def _log_likelihood(own: float, backoff: float, log_spelling: float) -> float:
    return (
        math.log(own + backoff * math.exp(log_spelling))
        if own
        else math.log(backoff) + log_spelling
    )


def _rows(table: pa.Table) -> Iterator[tuple]:
    for batch in table.to_batches(MAX_CACHE_ENTRIES):
        yield from zip(
            *(column.to_numpy(zero_copy_only=False).tolist() for column in batch),
            strict=True,
        )


def _make_log_ratio_scorer(models: LocalClassModels) -> ArrayFunction:
    get_log_ratio = BoundedCache(models.word_log_ratio, MAX_CACHE_ENTRIES).__getitem__

    def score_batch(batch: pa.ListArray) -> pa.Array:
        words = batch.flatten().dictionary_encode()
        ratios = np.fromiter(
            map(get_log_ratio, words.dictionary.to_numpy(zero_copy_only=False)), float
        )
        offsets = list_offsets(batch)
        sums = list_sums(ratios[words.indices.to_numpy()], offsets)
        lengths = np.diff(offsets)
        return pa.array(sums / np.maximum(lengths, 1), mask=lengths == 0)

    return score_batch


def _prune_char_ngrams(models: ClassModels) -> DataFrame:
    """Keep only the character n-grams needed to score words or contexts with class-specific counts."""
    word_ngrams = models.words.select(explode(char_ngrams(models.order)).alias("gram"))
    word_contexts = word_ngrams.withColumns(split_ngram("gram")).select("context")
    class_contexts = models.letters.select("context").filter(
        length("context") == models.order - 1
    )
    contexts = word_contexts.union(class_contexts).select(
        explode_suffixes("context", range(models.order)).alias("context")
    )
    return join_lookup(
        models.letters, contexts.distinct(), ["context"], "inner", balanced=True
    )


def _score_with_joins(docs: DataFrame, words: Column, models: ClassModels) -> DataFrame:
    digest = unhex(md5(null_to_empty("text")))
    texts = docs.select(digest.alias("digest"), words.alias("words"))
    tokens = texts.select("digest", explode("words").alias("word"))
    ratios = _compute_word_log_ratios(
        materialize_as_parquet(tokens.select("word").distinct(), "vocabulary"), models
    )
    mean_ratios = (
        join_lookup(tokens, ratios, ["word"], "inner")
        .groupBy("digest")
        .agg(avg("log_ratio"))
    )
    return with_lookup(docs, digest, mean_ratios, lambda mean: {"log_ratio": mean})


def _compute_word_log_ratios(vocabulary: DataFrame, models: ClassModels) -> DataFrame:
    ngrams = vocabulary.select("word", explode(char_ngrams(models.order)).alias("gram"))
    char_probs = join_lookup(
        ngrams,
        _interpolate_char_probs(ngrams.select("gram").distinct(), models),
        ["gram"],
    )
    char_log_probs = char_probs.groupBy("word").agg(
        *[F.sum(log(label)).alias(label) for label in CLASSES]
    )
    word_mass = models.words.agg(
        *[F.sum(label).alias(label) for label in CLASSES]
    ).first()

    def log_likelihood(label: str) -> Column:
        word_prob = col("own")[label]
        backoff = 1 - (word_mass[label] or 0.0)
        char_log_prob = col(label)
        interpolated_log_prob = log(word_prob + backoff * exp(char_log_prob))
        return when(word_prob > 0, interpolated_log_prob).otherwise(
            math.log(backoff) + char_log_prob
        )

    word_probs = models.words.select("word", struct(*CLASSES).alias("own"))
    return join_lookup(char_log_probs, word_probs, ["word"], balanced=True).select(
        "word",
        (log_likelihood("toxic") - log_likelihood("ordinary")).alias("log_ratio"),
    )


def _interpolate_char_probs(ngrams: DataFrame, models: ClassModels) -> DataFrame:
    """Look up every suffix of each ``gram`` and interpolate from the lowest order to the highest."""

    def interpolate(label: str, acc: Column, entry: Column) -> Column:
        return (
            coalesce(entry["own"][label], lit(0.0))
            + coalesce(entry["left"][label], lit(1.0)) * acc
        )

    discounted_probs = models.letters.select(
        "context", "letter", struct(*CLASSES).alias("own")
    )
    backoff_weights = struct(
        *[(1 - F.sum(label)).alias(label) for label in CLASSES]
    ).alias("left")
    suffixes = ngrams.withColumn(
        "ending", explode_suffixes("gram", range(1, models.order + 1))
    )
    suffixes = join_lookup(
        suffixes.withColumns(split_ngram("ending")),
        discounted_probs,
        ["context", "letter"],
    )
    suffixes = join_lookup(
        suffixes, models.letters.groupBy("context").agg(backoff_weights), ["context"]
    )
    sorted_entries = sort_array(collect_list(struct(length("ending"), "own", "left")))
    probabilities = [
        aggregate(
            sorted_entries, lit(UNSEEN_CHAR_PROB), partial(interpolate, label)
        ).alias(label)
        for label in CLASSES
    ]
    return suffixes.groupBy("gram").agg(*probabilities)
