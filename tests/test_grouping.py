"""High-cardinality reports keep the task size constant as the log grows."""

import pytest

from adtally.operators import grouping
from adtally.plans import quality, traffic
from tests.support import (
    assert_matches_sql,
    event,
    physical_plan,
    collect_rows,
    write_parquet_table,
)


@pytest.fixture
def tiny_tasks(monkeypatch, settings):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(grouping, "RUN_BYTES", 800)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "10"})


def make_skewed_log(num_tasks, folder):
    """Write a single-file log sized for ``num_tasks`` tasks. A third of the rows duplicate one click."""
    terminals = ("1.1", "3.1", "5.1", None)
    advertisers = ("apple", "pear", "", None, "Apple")
    events = [
        (
            event(
                id=str(n),
                device_id=f"d{n // 7}",
                terminal_id=terminals[n % 4],
                advertiser_id=advertisers[n % 5],
            )
            if n % 3
            else event(view_type=2, device_id=None, log_date=None)
        )
        for n in range(num_tasks * grouping.ROWS_PER_TASK)
    ]
    write_parquet_table(folder / "ad_log.parquet", "ad_log", events)
    return str(folder)


@pytest.mark.usefixtures("tiny_tasks")
def test_partial_aggregate_processes_all_rows_in_bounded_chunks(spark):
    def count_rows(chunk):
        return chunk.group_by([]).aggregate([([], "count_all")]).rename_columns(["id"])

    df = spark.range(0, 250, numPartitions=1)
    assert collect_rows(grouping._partial_aggregate(df, count_rows, df.schema)) == [
        (100,),
        (100,),
        (50,),
    ]


@pytest.mark.usefixtures("tiny_tasks")
@pytest.mark.parametrize("growth", [1, 2])
def test_column_profile_partition_count_scales_with_log_size(spark, tmp_path, growth):
    num_tasks = growth * (spark.sparkContext.defaultParallelism + 1)
    data_dir = make_skewed_log(num_tasks, tmp_path)
    profile_df = quality.log_column_profile(spark, data_dir)
    scan_stage = physical_plan(profile_df, "simple").split("Exchange")[-1]
    assert f", {num_tasks}), REPARTITION_BY_NUM" in scan_stage
    assert "Aggregate" not in scan_stage
    assert_matches_sql(profile_df, data_dir, quality.LOG_COLUMN_PROFILE_SQL)


@pytest.mark.usefixtures("tiny_tasks")
@pytest.mark.parametrize("growth", [1, 2])
def test_cube_device_partition_count_scales_with_log_size(
    spark, tmp_path, stored_plans, growth
):
    num_tasks = growth * (spark.sparkContext.defaultParallelism + 1)
    data_dir = make_skewed_log(num_tasks, tmp_path)
    cube_df = traffic.metrics_cube(spark, data_dir)
    plan_lines = "\n".join([*stored_plans, physical_plan(cube_df)]).splitlines()
    device_shuffles = [
        line
        for line in plan_lines
        if "Arguments: hashpartitioning" in line and "device_id" in line
    ]
    assert [
        f", {num_tasks}), REPARTITION_BY_NUM" in line for line in device_shuffles
    ] == [True, True]
    assert_matches_sql(cube_df, data_dir, traffic.METRICS_CUBE_SQL)
