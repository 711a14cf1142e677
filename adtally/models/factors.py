"""Decompose the click rate into advertiser, page position and area effects.

The model is ``rate = base rate x advertiser factor x position factor x area factor``, fitted by
iterative proportional fitting. This controls for position bias, so an advertiser that buys good
positions is not mistaken for one with good ads.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    try_divide,
)

from adtally.functions.measures import sum_columns
from adtally.operators.filters import filter_impressions_and_clicks
from adtally.operators.joins import can_broadcast
from adtally.operators.metrics import count_events
from adtally.session import cached, materialize, default_num_partitions

FACTOR_COLUMNS = {
    "advertiser_id": "advertiser_factor",
    "ad_position": "position_factor",
    "area_id": "area_factor",
}
PLACEMENT_KEYS = ["advertiser_id", "ad_position"]
MIN_CELLS_PER_TASK = 25_000


def fit_rate_factors(log: DataFrame, sweeps: int = 10) -> DataFrame:
    """Return the counts and fitted ``factor`` for every advertiser, position and area.

    Each sweep updates the three dimensions in that order. A value's new factor is its observed clicks
    divided by the clicks expected from the other factors; add-one smoothing keeps rare values near 1.

    Only area cardinality grows with traffic, so the counts are partitioned by area once and cached.
    Each sweep then shuffles or broadcasts only one row per advertiser and position.
    """
    counts = materialize(
        count_events(
            filter_impressions_and_clicks(log, *FACTOR_COLUMNS), list(FACTOR_COLUMNS)
        )
    )
    overall_rate = coalesce(try_divide(F.sum("click"), F.sum("pv")), lit(0.0))
    num_cells, base_rate = counts.agg(count("*"), overall_rate).first()
    num_partitions = min(
        num_cells // MIN_CELLS_PER_TASK + 1, default_num_partitions(log.sparkSession)
    )
    with cached(
        counts.repartition(num_partitions, "area_id").sortWithinPartitions("area_id")
    ) as cells:
        fitted = cells.withColumns(dict.fromkeys(FACTOR_COLUMNS.values(), lit(1.0)))
        use_broadcast = None
        for _ in range(sweeps):
            placements = materialize(_refit_placements(fitted, base_rate))
            use_broadcast = (
                can_broadcast(placements) if use_broadcast is None else use_broadcast
            )
            joined = cells.join(
                broadcast(placements) if use_broadcast else placements, PLACEMENT_KEYS
            )
            exposure = col("pv") * col("advertiser_factor") * col("position_factor")
            fitted = joined.withColumn(
                "area_factor", _estimate_factor("area_id", base_rate * exposure)
            )
        return materialize(_unpivot_factors(fitted))


def _refit_placements(fitted: DataFrame, base_rate: float) -> DataFrame:
    placements = fitted.groupBy(*PLACEMENT_KEYS).agg(
        *sum_columns("click"),
        F.sum(base_rate * col("pv") * col("area_factor")).alias("expected"),
        F.max("position_factor").alias("position_factor"),
    )
    expected = col("expected")
    advertiser_factor = _estimate_factor(
        "advertiser_id", expected * col("position_factor")
    )
    position_factor = _estimate_factor(
        "ad_position", expected * col("advertiser_factor")
    )
    return placements.withColumn("advertiser_factor", advertiser_factor).select(
        *PLACEMENT_KEYS, "advertiser_factor", position_factor.alias("position_factor")
    )


def _estimate_factor(field: str, expected_clicks: Column) -> Column:
    window = Window.partitionBy(field)
    return (F.sum("click").over(window) + 1) / (F.sum(expected_clicks).over(window) + 1)


def _unpivot_factors(fitted: DataFrame) -> DataFrame:
    factor_structs = [
        struct(
            lit(field).alias("field_name"),
            col(field).alias("code"),
            col(factor).alias("f"),
        )
        for field, factor in FACTOR_COLUMNS.items()
    ]
    return (
        fitted.select(inline(array(*factor_structs)), "pv", "click")
        .groupBy("field_name", "code")
        .agg(*sum_columns("pv", "click"), F.max("f").alias("factor"))
    )
