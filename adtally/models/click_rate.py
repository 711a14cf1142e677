"""Click-through rate prediction per placement (advertiser, position, terminal and ad duration)."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    exp,
    greatest,
    least,
    lit,
    posexplode,
)

from adtally.functions.dates import parse_day
from adtally.operators.filters import filter_valid_dates, filter_impressions_and_clicks
from adtally.operators.metrics import count_events
from adtally.session import materialize

PLACEMENT_KEYS = ("advertiser_id", "ad_position", "terminal_id", "duration")
NUM_HASH_FEATURES = 2**15
# Standard deviation of the zero-mean prior on each feature value's coefficient (log scale).
EFFECT_PRIOR_STDDEV = 0.25
MIN_RATE = 1e-9


def predict_click_rates(log: DataFrame, cutoff: str) -> DataFrame:
    """Train on the days before ``cutoff`` and score the placements with impressions on or after it.

    Returns those placements with their holdout ``pv`` and ``click`` counts and ``predicted_rate``.
    """
    events = filter_valid_dates(filter_impressions_and_clicks(log)).withColumn(
        "known", col("day") < parse_day(cutoff)
    )
    counts = materialize(count_events(events, [*PLACEMENT_KEYS, "known"]))
    holdout = counts.filter(~col("known") & (col("pv") > 0)).drop("known")
    return score_placements(counts.filter("known"), holdout)


def score_placements(history: DataFrame, placements: DataFrame) -> DataFrame:
    """Train on the counts in ``history`` and add ``predicted_rate``, strictly between 0 and 1.

    Clicks and impressions are separate log rows, so a count-weighted logistic regression is trained
    to distinguish them; its odds are then clicks per impression. L2 regularization shrinks rare
    feature values towards the overall rate, which is also the prediction for unseen values.
    """
    pv, click = (
        total or 0 for total in history.agg(F.sum("pv"), F.sum("click")).first()
    )
    if pv and click:
        weights = array("pv", "click")
        examples = _with_features(history).select(
            "features", posexplode(weights).alias("label", "events")
        )
        regression = LogisticRegression(
            weightCol="events",
            regParam=1 / (EFFECT_PRIOR_STDDEV**2 * (pv + click)),
            standardization=False,
            maxIter=60,
            tol=1e-5,
        )
        scored = regression.fit(examples.filter("events > 0")).transform(
            _with_features(placements)
        )
        rate = exp(vector_to_array(col("rawPrediction"))[1])
    else:
        scored = placements
        rate = lit((click + 0.5) / (pv + 1))
    clipped_rate = least(greatest(rate, lit(MIN_RATE)), lit(1 - MIN_RATE))
    return scored.select(*placements.columns, clipped_rate.alias("predicted_rate"))


def _with_features(placements: DataFrame) -> DataFrame:
    # FeatureHasher skips nulls, so encode them as a separate category with its own coefficient.
    encoded_cols = {
        f"{name}_value": coalesce(concat(lit(":"), name), lit("missing"))
        for name in PLACEMENT_KEYS
    }
    hasher = FeatureHasher(
        numFeatures=NUM_HASH_FEATURES,
        inputCols=list(encoded_cols),
        outputCol="features",
    )
    return hasher.transform(placements.withColumns(encoded_cols))
