"""Unsupervised scoring of devices for automated or fraudulent traffic.

Each signal pairs a count, such as clicks, with an exposure, such as the device's total events.
Every signal's baseline rate and its dispersion across legitimate devices are estimated from the log
by fitting a negative binomial distribution. A device is flagged as suspicious when its counts are
far above what that distribution predicts.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    greatest,
    isnotnull,
    lit,
    sqrt,
    struct,
    when,
)

from adtally.functions.measures import is_click, is_impression, sum_columns
from adtally.operators.filters import filter_complete_rows, filter_not_null
from adtally.operators.metrics import DEVICE_ADVERTISER_KEYS
from adtally.session import materialize

# Signal name -> (count column, exposure column).
SIGNALS = {
    "click_rate": ("click", "events"),
    "repeat_clicks": ("repeat_clicks", "events"),
    "blind_clicks": ("blind_clicks", "events"),
    "area_changes": ("extra_areas", "active_days"),
    "terminal_changes": ("extra_terminals", "active_days"),
}
CONTEXT_COLUMNS = ("log_date", "area_id", "terminal_id")
MIN_DISPERSION = 0.05
FITTING_PASSES = 3


@dataclass(frozen=True)
class SignalBaseline:
    """A signal's baseline distribution: mean ``m = rate * exposure``, variance ``m + dispersion * m**2``."""

    rate: float
    dispersion: float

    def excess(self, count: Column, exposure: Column) -> Column:
        """Return the deviance residual of ``count`` (roughly a z-score), or 0 if not above the mean."""
        mean = self.rate * exposure
        shape = 1 / self.dispersion
        deviance = count * F.log(count / mean) - (count + shape) * F.log(
            (count + shape) / (mean + shape)
        )
        return when(count > mean, sqrt(2 * greatest(deviance, lit(0.0)))).otherwise(0.0)


def assess_device_risk(log: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Return each device's features, ``score``, ``main_signal`` and ``suspicious`` flag.

    The score combines the excess across all signals. Baselines are refitted over several passes,
    each excluding the previous pass's outliers, so that fraudulent traffic does not inflate them.
    """
    devices = materialize(compute_device_features(log))
    inliers = devices
    for _ in range(FITTING_PASSES):
        scored = score_devices(devices, fit_baselines(inliers))
        inliers = scored.filter(col("score") <= threshold)
    return scored.withColumn("suspicious", col("score") > threshold)


def compute_device_features(log: DataFrame) -> DataFrame:
    """Aggregate the signal counts per device, deduplicating re-sent clicks.

    ``repeat_clicks`` are clicks after the first for the same advertiser and day. ``blind_clicks`` are
    clicks on advertisers with no impressions on the device.
    """
    # Pre-aggregate in one scan to the grain the signals need, keeping one row per distinct click.
    click_key = when(is_click(), struct("id", "duration", "ad_position")).alias("click")
    counts = materialize(
        filter_not_null(log, "device_id")
        .groupBy(*DEVICE_ADVERTISER_KEYS, *CONTEXT_COLUMNS, click_key)
        .agg(F.count("*").alias("rows"), count_if(is_impression()).alias("pv"))
    )
    has_click = isnotnull("click")
    interactions = counts.groupBy(*DEVICE_ADVERTISER_KEYS).agg(
        F.sum(when(has_click, 1).otherwise(col("rows"))).alias("events"),
        *sum_columns("pv"),
        F.count("click").alias("click"),
        count_distinct(when(has_click, struct("log_date"))).alias("click_days"),
    )
    contexts = filter_complete_rows(
        counts.unpivot("device_id", list(CONTEXT_COLUMNS), "field", "value")
    ).distinct()
    num_days, num_areas, num_terminals = (
        count_if(col("field") == name) for name in CONTEXT_COLUMNS
    )
    return (
        interactions.unionByName(contexts, allowMissingColumns=True)
        .groupBy("device_id")
        .agg(
            *sum_columns("events", "pv", "click"),
            F.sum(col("click") - col("click_days")).alias("repeat_clicks"),
            F.sum(when(col("pv") == 0, col("click")).otherwise(0)).alias(
                "blind_clicks"
            ),
            greatest(num_days, lit(1)).alias("active_days"),
            greatest(num_areas - 1, lit(0)).alias("extra_areas"),
            greatest(num_terminals - 1, lit(0)).alias("extra_terminals"),
        )
    )


def fit_baselines(devices: DataFrame) -> dict[str, SignalBaseline]:
    """Fit a :class:`SignalBaseline` per signal to the full device counts by the method of moments."""
    moments = []
    for name, (count_col, exposure_col) in SIGNALS.items():
        k = col(count_col).cast("double")
        n = col(exposure_col).cast("double")
        terms = [k, n, k * k, k * n, n * n]
        moments.append(
            array(*[coalesce(F.sum(term), lit(0.0)) for term in terms]).alias(name)
        )
    return {
        name: _baseline_from_moments(*totals)
        for name, totals in devices.agg(*moments).first().asDict().items()
    }


def score_devices(
    devices: DataFrame, baselines: dict[str, SignalBaseline]
) -> DataFrame:
    """Add ``score`` and its largest contributor, ``main_signal``, which is null when the score is 0."""
    excess_cols = {
        f"{name}_excess": baselines[name].excess(col(count_col), col(exposure_col))
        for name, (count_col, exposure_col) in SIGNALS.items()
    }
    score = sqrt(sum(col(excess) * col(excess) for excess in excess_cols))
    max_excess = greatest(*excess_cols)
    main_signal = coalesce(
        *[
            when((max_excess > 0) & (col(f"{name}_excess") == max_excess), name)
            for name in SIGNALS
        ]
    )
    return devices.withColumns(excess_cols).select(
        *devices.columns, score.alias("score"), main_signal.alias("main_signal")
    )


def _baseline_from_moments(
    sum_k: float, sum_n: float, sum_kk: float, sum_kn: float, sum_nn: float
) -> SignalBaseline:
    rate = (sum_k + 0.5) / (sum_n + 1)
    excess_variance = sum_kk - 2 * rate * sum_kn + rate**2 * sum_nn - rate * sum_n
    return SignalBaseline(
        rate, max(excess_variance / (rate**2 * sum_nn + 1), MIN_DISPERSION)
    )
