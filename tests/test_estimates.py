"""Tests comparing sketch estimates and samples with exact counts."""

import math

import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from adtally.analytics import overlap, sketches
from adtally.analytics.devices import sample_by_device
from adtally.plans import estimates
from adtally.plans.audience import AUDIENCE_OVERLAP_SQL, audience_overlap
from adtally.sources.tables import load_table, table_path
from tests.support import (
    DEFAULT_EVENT,
    assert_matches_sql,
    row_multiset,
    collect_rows,
    run_sql,
)


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory):
    """Write a synthetic log whose audience cardinality far exceeds what a sketch can count exactly."""
    base_dir = str(tmp_path_factory.mktemp("crowded"))
    advertiser = pmod(xxhash64("id", lit(1)), 6)
    fields = {
        **{name: lit(value) for name, value in DEFAULT_EVENT.items()},
        "advertiser_id": advertiser.cast("string"),
        "area_id": pmod(xxhash64("id", lit(2)), 2).cast("string"),
        "log_date": (20190101 + pmod(xxhash64("id", lit(3)), 9)).cast("string"),
        "device_id": pmod(xxhash64("id"), 40_000 * (advertiser + 1)).cast("string"),
    }
    log_df = spark.range(600_000).select(
        *[value.alias(name) for name, value in fields.items()]
    )
    log_df.write.parquet(table_path(base_dir, "ad_log"))
    return base_dir


@pytest.fixture(params=["sample_dir", "awkward_dir", "crowded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def pair_estimates_with_exact(result_df, data_dir, sql, num_keys):
    """Return (estimated, exact) value pairs after checking that the schemas and keys match."""
    columns, rows = run_sql(data_dir, sql)
    assert result_df.dtypes == columns
    exact = {row[:num_keys]: row[num_keys:] for row in rows}
    estimated = collect_rows(result_df)
    assert len(estimated) == len(exact) > 0
    return [(row[num_keys:], exact.pop(row[:num_keys])) for row in estimated]


def test_approx_area_users_are_within_tolerance_at_every_grain(spark, data_dir):
    result_df = estimates.approx_area_users(spark, data_dir)
    for (estimate,), (exact,) in pair_estimates_with_exact(
        result_df, data_dir, estimates.EXACT_AREA_USERS_SQL, 3
    ):
        assert abs(estimate - exact) <= max(1, 0.03 * exact)


def test_sketches_of_overlapping_batches_count_each_device_once(spark, awkward_dir):
    log_df = load_table(spark, awkward_dir, "ad_log")
    batches = [
        log_df.filter("file_date <= '20190105'"),
        log_df.filter("file_date >= '20190101'"),
    ]
    first_df, second_df, full_df = map(sketches.area_user_sketches, [*batches, log_df])
    assert row_multiset(
        sketches.estimate_area_users(first_df.union(second_df))
    ) == row_multiset(sketches.estimate_area_users(full_df))


def test_weekly_reach_is_within_tolerance_and_impressions_are_exact(spark, data_dir):
    result_df = estimates.approx_rolling_reach(spark, data_dir)
    for (estimate,), (exact,) in pair_estimates_with_exact(
        result_df, data_dir, estimates.EXACT_ROLLING_REACH_SQL, 3
    ):
        assert abs(estimate - exact) <= max(1, 0.03 * exact)


def test_approx_overlap_is_within_tolerance_for_every_pair(spark, data_dir):
    result_df = estimates.approx_audience_overlap(spark, data_dir)
    pairs = pair_estimates_with_exact(
        result_df, data_dir, estimates.EXACT_AUDIENCE_UNIONS_SQL, 2
    )
    for (union, intersection), (exact_union, exact_intersection) in pairs:
        assert 0 <= intersection <= union
        assert (
            max(abs(union - exact_union), abs(intersection - exact_intersection))
            <= 0.04 * exact_union
        )


def test_exact_overlap_matches_sql_across_many_device_blocks(
    spark, crowded_dir, monkeypatch
):
    monkeypatch.setattr(overlap, "DEVICES_PER_BLOCK", 1000)
    assert_matches_sql(
        audience_overlap(spark, crowded_dir), crowded_dir, AUDIENCE_OVERLAP_SQL
    )


def test_panel_samples_ten_percent_of_devices_with_all_their_rows(spark, data_dir):
    _, population = run_sql(data_dir, estimates.DEVICE_TOTALS_SQL)
    panel = collect_rows(estimates.device_panel_sample(spark, data_dir))
    assert set(panel) <= set(population)
    assert abs(len(panel) - len(population) / 10) <= 1.2 * math.sqrt(len(population))


def test_panel_membership_depends_only_on_device_id_and_seed(spark, sample_dir):
    log_df = load_table(spark, sample_dir, "ad_log")

    def sample_ids(df, fraction, seed):
        return set(
            collect_rows(sample_by_device(df, fraction, seed).select("device_id"))
        )

    clicks_df = log_df.filter("view_type = 2")
    assert sample_ids(clicks_df, 0.1, 0) == sample_ids(log_df, 0.1, 0) & sample_ids(
        clicks_df, 1, 0
    )
    assert sample_ids(log_df, 0.1, 0) < sample_ids(log_df, 0.2, 0)
    assert (
        len(sample_ids(log_df, 0.1, 0) & sample_ids(log_df, 0.1, 1))
        < len(sample_ids(log_df, 0.1, 0)) / 4
    )
    assert sample_ids(log_df, 0, 0) == set()
