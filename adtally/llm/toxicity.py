"""Toxicity classification with class-conditional language models.

A text's evidence is its per-word log-likelihood ratio between the toxic and ordinary classes. The
evidence is calibrated to a probability on labelled texts held out from an initial fit.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asinh,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    lit,
    lower,
    pmod,
    struct,
    when,
    xxhash64,
)

from adtally.llm.columns import matches, null_to_empty
from adtally.llm.kneser_ney import (
    CLASSES,
    ClassModels,
    SmoothingParams,
    fit_class_models,
)
from adtally.llm.likelihood import MAX_BROADCAST_ENTRIES, with_log_ratio
from adtally.operators.joins import join_lookup
from adtally.session import materialize_as_parquet

# Longer alphanumeric runs are split into multiple words.
WORD_PATTERN = r"[\p{L}\p{N}\p{M}]{1,20}"
CALIBRATION_MODULUS = 5

# The evidence transform is roughly linear up to this value (nats per word) and logarithmic beyond it.
EVIDENCE_SCALE = 0.05
# Prior (slope, intercept) for calibration: zero evidence gives a probability of 0.5.
PRIOR_CALIBRATION = (3.0, 0.0)
PRIOR_WEIGHT = 1.0
CALIBRATION_STEPS = 100


@dataclass(frozen=True)
class ToxicityModel:
    """The two class language models and the linear calibration from evidence to log-odds."""

    language: ClassModels
    slope: float
    intercept: float


def train_toxicity(
    docs: DataFrame, labels: DataFrame, smoothing: SmoothingParams = SmoothingParams()
) -> ToxicityModel:
    """Train on all ``docs`` whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

    No sampling is applied. Null labels and IDs are ignored, and conflicting labels resolve to 1.
    Texts are deduplicated, as are the words within each text, so repetition can't skew the counts.
    Unless both classes contain words, nothing is learned and every text gets the same score.
    """
    valid_labels = (
        labels.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    labelled = join_lookup(
        docs.select("doc_id", null_to_empty("text").alias("text")),
        valid_labels,
        ["doc_id"],
        "inner",
    )
    deduplicated = labelled.groupBy("text").agg(
        F.max("toxic").cast("int").alias("toxic")
    )
    is_holdout = pmod(xxhash64("text"), lit(CALIBRATION_MODULUS)) == 0
    examples = materialize_as_parquet(
        deduplicated.withColumn("set_aside", is_holdout), "toxicity-examples"
    )

    counts = materialize_as_parquet(_count_words_by_class(examples), "toxicity-words")
    initial_models = fit_class_models(
        counts.select("word", "trial.*").filter("ordinary + toxic > 0"), smoothing
    )
    slope, intercept = _calibrate(
        with_log_ratio(examples.filter("set_aside"), _words(), initial_models)
    )
    return ToxicityModel(
        fit_class_models(counts.select("word", "final.*"), smoothing), slope, intercept
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    broadcast_entries: int = MAX_BROADCAST_ENTRIES
) -> DataFrame:
    """Add ``log_ratio`` (evidence in nats per word), ``score`` (0 to 1) and ``predicted`` columns.

    Scoring uses only ``text``, without truncation. A score of exactly 0.5 predicts 1. Null texts and
    texts without words get a ratio and score of 0. Duplicate rows are preserved, empty input gives
    empty output, and existing columns with the output names are overwritten.

    No shuffle is needed if the classes differ in at most ``broadcast_entries`` model entries.
    Larger models fall back to joins and produce the same scores.
    """
    log_odds = model.slope * _evidence() + model.intercept
    has_words = col("log_ratio").isNotNull()
    score = when(has_words, 1 / (1 + exp(-log_odds))).otherwise(0.0)
    return with_log_ratio(
        docs, _words(), model.language, broadcast_entries
    ).withColumns(
        {
            "log_ratio": coalesce("log_ratio", lit(0.0)),
            "score": score,
            "predicted": (score >= 0.5).cast("int"),
        }
    )


def _words() -> Column:
    return matches(lower(null_to_empty("text")), WORD_PATTERN)


def _evidence() -> Column:
    return asinh(col("log_ratio") / EVIDENCE_SCALE)


def _count_words_by_class(examples: DataFrame) -> DataFrame:
    """Compute per-class document frequencies: ``final`` covers all texts, ``trial`` omits the holdout."""

    def count_by_class(condition: Column) -> Column:
        labels = enumerate(CLASSES)
        return struct(
            *[
                count_if(condition & (col("toxic") == label)).alias(name)
                for label, name in labels
            ]
        )

    doc_words = examples.select(
        "toxic", "set_aside", explode(array_distinct(_words())).alias("word")
    )
    return doc_words.groupBy("word").agg(
        count_by_class(lit(True)).alias("final"),
        count_by_class(~col("set_aside")).alias("trial"),
    )


def _calibrate(scored: DataFrame) -> tuple[float, float]:
    """Fit a logistic regression of label on evidence, using a histogram of a few thousand bins."""
    bins = (
        scored.groupBy(F.round(_evidence(), 2).alias("evidence"), "toxic")
        .count()
        .dropna()
    )
    evidence, label, weight = np.array(sorted(bins.collect()), float).reshape(-1, 3).T
    features = np.column_stack([evidence, np.ones_like(evidence)])
    coefs = prior = np.array(PRIOR_CALIBRATION)
    target = features.T @ (weight * (label - 0.5)) + PRIOR_WEIGHT * prior
    for _ in range(CALIBRATION_STEPS):
        # Use the Jaakkola-Jordan quadratic bound: unlike Newton steps, these updates never overshoot.
        margin = np.maximum(np.abs(features @ coefs), 1e-6)
        curvature = weight * np.tanh(margin / 2) / (2 * margin)
        coefs = np.linalg.solve(
            (features.T * curvature) @ features + PRIOR_WEIGHT * np.eye(2), target
        )
    return float(coefs[0]), float(coefs[1])
