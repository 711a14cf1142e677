"""Tests for the physical plan properties that queries need to scale on a cluster."""

import re
from types import SimpleNamespace

import pytest

from adtally.errors import JobError
from adtally.operators.filters import filter_advertiser_lines
from adtally.operators.metrics import daily_metrics
from adtally.operators.parsing import parse_lines, filter_valid_lines
from adtally.plans import areas, audience, predictions, traffic
from adtally.session import (
    default_settings,
    materialize,
    scratch_path,
    get_checkpoint_dir,
)
from adtally.sources.layouts import LOG
from adtally.sources.tables import load_table
from tests.support import physical_plan


def test_advertiser_filter_is_pushed_down_and_does_not_shuffle(spark, sample_dir):
    plan = physical_plan(traffic.advertiser_rows(spark, sample_dir))
    assert "EqualTo(advertiser_id,apple)" in plan
    lines_df = filter_advertiser_lines(
        load_table(spark, sample_dir, "ad_log_lines"), "apple"
    )
    assert "Exchange" not in plan + physical_plan(lines_df)


def test_daily_metrics_prunes_columns_and_preaggregates_before_single_shuffle(
    spark, sample_dir
):
    plan = physical_plan(daily_metrics(load_table(spark, sample_dir, "ad_log")))
    assert "ReadSchema: struct<view_type:int,log_date:string>" in plan
    assert "partial_count" in plan
    assert plan.count("hashpartitioning") == 1


def test_lines_are_split_in_single_plan_node(spark, sample_dir):
    parsed_df = parse_lines(load_table(spark, sample_dir, "ad_log_lines"), LOG)
    nodes = physical_plan(daily_metrics(filter_valid_lines(parsed_df))).split("\n\n")
    assert sum("split(" in node for node in nodes) == 1


def test_dates_are_parsed_once_after_aggregation(spark, sample_dir):
    nodes = physical_plan(traffic.advertiser_trend(spark, sample_dir)).split("\n\n")
    (parse_index,) = [i for i, node in enumerate(nodes) if "unix_date" in node]
    assert any("hashpartitioning" in node for node in nodes[:parse_index])


def test_area_merge_uses_one_shuffle_and_no_join(spark, sample_dir):
    plan = physical_plan(areas.area_merge_by_day(spark, sample_dir))
    assert plan.count("hashpartitioning") == 1
    assert "Join" not in plan


def test_enrichment_broadcasts_small_lookup_and_falls_back_to_salted_join(
    spark, sample_dir, settings
):
    plan = physical_plan(traffic.log_enrichment(spark, sample_dir))
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan

    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = physical_plan(traffic.log_enrichment(spark, sample_dir))
    assert "Broadcast" not in plan
    assert re.search(r"hashpartitioning\(area_id#\d+, split#", plan)


@pytest.mark.parametrize(
    "query", [traffic.metrics_cube, predictions.invalid_traffic_model]
)
def test_multi_metric_queries_scan_log_once(spark, sample_dir, stored_plans, query):
    final_plan = physical_plan(query(spark, sample_dir))
    assert (
        len(re.findall(r"\(\d+\) Scan parquet", "".join([*stored_plans, final_plan])))
        == 1
    )


def test_global_device_ranking_avoids_window_operator(spark, sample_dir):
    assert "Window" not in physical_plan(
        audience.device_secondary_sort(spark, sample_dir)
    )


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    assert spark.sparkContext.getCheckpointDir().startswith(
        f"file:{get_checkpoint_dir(spark)}/"
    )
    assert "Range" not in physical_plan(materialize(spark.range(3))).split("\n\n")[0]
    assert scratch_path(spark, "report").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert scratch_path(spark, "report") != scratch_path(spark, "report")


def make_session_without_checkpoint_dir(master):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf={}, sparkContext=context)


def test_checkpoint_dir_falls_back_to_temp_dir_only_in_local_mode(
    monkeypatch, tmp_path
):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert get_checkpoint_dir(
        make_session_without_checkpoint_dir("local[2]")
    ).startswith(str(tmp_path))
    with pytest.raises(JobError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_session_without_checkpoint_dir("yarn"))


def test_default_settings_preserve_explicit_config_and_reset_on_exit(spark):
    explicit_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {explicit_key: "1", unset_key: "7"}):
        assert (spark.conf.get(explicit_key), spark.conf.get(unset_key)) == ("8", "7")
    assert spark.conf.get(unset_key, None) is None
