"""Nowcast the final impression counts of recent days that are still receiving late-arriving data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnotnull, lit, sequence, when

from adtally.functions.dates import to_epoch_day, parse_day
from adtally.operators.filters import filter_valid_dates, filter_impressions

# Weight of the network-wide delay prior, as a pseudo-count of an advertiser's impressions.
DELAY_PRIOR = 2000


def nowcast_impressions(log: DataFrame, as_of: str, horizon_days: int = 7) -> DataFrame:
    """Estimate final impressions per advertiser for each of the last ``horizon_days`` days.

    Uses the chain-ladder method from claims reserving on data delivered up to ``as_of``. Closed
    days give the fraction of impressions that has arrived at each age, and each open day's count is
    divided by that fraction. All observed delays are included, however long, so the estimate also
    covers rows that arrive after a day is closed. If there are no closed days, counts are left
    unadjusted.

    Returns:
        ``delivered_pv`` so far, the estimated ``completeness`` at the day's ``age_days``, and
        ``expected_pv``.
    """
    age = col("age_days")
    delay = col("delay")
    pv = col("count")
    counts = (
        filter_impressions(log, "advertiser_id")
        .groupBy("advertiser_id", "log_date", "file_date")
        .count()
    )
    arrivals = (
        filter_valid_dates(counts)
        .withColumn("age_days", parse_day(as_of) - col("day"))
        .withColumn("delay", to_epoch_day("file_date") - col("day"))
        .filter((age >= 0) & (delay <= age))
    )
    # A closed day has passed every age in the horizon, so it contributes an observation to each.
    is_closed = age >= horizon_days
    ages = when(is_closed, sequence(lit(0), lit(horizon_days - 1))).otherwise(
        array(age)
    )
    counts_by_age = (
        arrivals.withColumn("at_age", explode(ages))
        .groupBy("advertiser_id", "at_age")
        .agg(
            F.max(when(~is_closed, col("log_date"))).alias("log_date"),
            F.sum(when(~is_closed, pv)).alias("delivered_pv"),
            F.sum(when(is_closed & (delay <= col("at_age")), pv).otherwise(0)).alias(
                "by_then"
            ),
            F.sum(when(is_closed, pv).otherwise(0)).alias("in_the_end"),
        )
    )
    age_window = Window.partitionBy("at_age")
    network_completeness = (F.sum("by_then").over(age_window) + 1) / (
        F.sum("in_the_end").over(age_window) + 1
    )
    completeness = (col("by_then") + DELAY_PRIOR * network_completeness) / (
        col("in_the_end") + DELAY_PRIOR
    )
    open_days = counts_by_age.withColumn("completeness", completeness).filter(
        isnotnull("log_date")
    )
    return open_days.select(
        "advertiser_id",
        "log_date",
        col("at_age").alias("age_days"),
        "delivered_pv",
        "completeness",
        (col("delivered_pv") / col("completeness")).alias("expected_pv"),
    )
