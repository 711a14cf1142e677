"""Jobs that precompute sketches and samples of the log for cheaper downstream queries."""

from pyspark.sql import DataFrame, SparkSession

from adtally.analytics.devices import sample_by_device
from adtally.analytics.sketches import area_user_sketches
from adtally.sinks.parquet import publish_table
from adtally.sources.tables import read_stored


def store_area_sketches(
    spark: SparkSession, log: str, output: str, *, replace: bool = False
) -> DataFrame:
    """Write one distinct-user sketch per day and area, and return the stored sketches."""
    return publish_table(
        area_user_sketches(read_stored(spark, log, "ad_log")), output, log, replace
    )


def store_device_panel(
    spark: SparkSession,
    log: str,
    output: str,
    *,
    share: float,
    seed: int = 0,
    replace: bool = False
) -> DataFrame:
    """Write all log rows for a reproducible random sample of devices, and return the stored rows."""
    sample_df = sample_by_device(read_stored(spark, log, "ad_log"), share, seed)
    return publish_table(sample_df, output, log, replace)
