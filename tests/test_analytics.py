"""Edge-case tests for each analysis, with hand-computed expected rows."""

from functools import partial

import pytest

from adtally.analytics import (
    advertisers,
    attribution,
    devices,
    fraud,
    geography,
    planning,
    quality,
    reach,
    response,
    traffic,
)
from adtally.sources.tables import SCHEMAS
from tests.support import assert_same_rows, event, make_df, make_log_df, collect_rows


def shown(day=7, device="d1", **changes):
    return event(log_date=f"201901{day:02}", device_id=device, **changes)


click_event = partial(shown, view_type=2)


@pytest.fixture
def check(spark):
    def assert_analysis_rows(analysis, events, columns, expected):
        result_df = analysis(make_log_df(spark, events).coalesce(1))
        assert_same_rows(collect_rows(result_df.select(*columns.split())), expected)

    return assert_analysis_rows


def test_attribution_lookback_window_is_seven_days(check):
    events = [
        shown(1, id="10"),
        shown(1, id="9"),
        click_event(8, id="a"),
        click_event(9, id="b"),
        shown(10),
    ]
    expected = [("a", "9", 7), ("b", None, None)]
    check(
        attribution.attributed_clicks,
        events,
        "click_id impression_id lag_days",
        expected,
    )


def test_click_credit_is_split_evenly_across_impressions_in_lookback_window(check):
    events = [
        shown(1, ad_position="old"),
        shown(2, ad_position="2"),
        *[shown(9)] * 3,
        click_event(9),
    ]
    expected = [("old", 0.0), ("2", 0.25), ("1", 0.75)]
    check(
        attribution.shared_click_credit, events, "ad_position credited_click", expected
    )


def test_wear_out_bands_count_earlier_days_only(check):
    events = [*[shown(1)] * 3, shown(2), shown(3), click_event(3)]
    check(
        attribution.wear_out,
        events,
        "seen_before pv click",
        [(0, 3, 0), (2, 1, 0), (4, 1, 1)],
    )


def test_click_burst_requires_five_distinct_clicks(check):
    events = [click_event(id=n) for n in "12344"] + [
        click_event(device="d2", id=n) for n in "12345"
    ]
    columns = "click resent_click anonymous_click burst_click billable_click"
    check(
        advertisers.billable_clicks,
        [*events, click_event(device="")],
        columns,
        [(11, 1, 1, 5, 4)],
    )


def test_ad_lengths_are_banded_at_fifteen_and_thirty_seconds(check):
    events = [
        shown(duration=seconds) for seconds in ("015", "16", "30", "31", "15.0")
    ] + [click_event()]
    expected = [
        ("short", 1, 5.0),
        ("medium", 2, 0.0),
        ("long", 1, 0.0),
        ("unknown", 1, 0.0),
    ]
    check(advertisers.placement_lift, events, "length_band pv lift", expected)


def test_trend_spans_year_boundary_and_treats_missing_days_as_zero(check):
    events = [event(log_date="20181231")] * 3 + [shown(1), shown(7)]
    expected = [("20181231", 3, 3, 3), ("20190101", -2, 4, 4), ("20190107", 1, 2, 5)]
    check(
        advertisers.delivery_trend,
        events,
        "log_date pv_change pv_7d pv_to_date",
        expected,
    )


def test_click_anomaly_requires_four_unexpected_clicks(check):
    events = [
        shown(1),
        *[click_event(8)] * 4,
        shown(20),
        *[click_event(21)] * 3,
        *[click_event(30)] * 9,
    ]
    check(advertisers.click_anomalies, events, "log_date score", [("20190108", 4.0)])


def test_pivot_compares_terminal_ids_as_strings(check):
    events = [shown(), shown(terminal_id="1.10"), click_event(terminal_id="6.1")]
    check(
        advertisers.terminal_pivot,
        events,
        "mobile_pv pc_pv wechat_click unknown_pv",
        [(1, 0, 1, 1)],
    )


def test_frequency_metrics_exclude_click_only_devices(check):
    events = [
        shown(),
        shown(),
        click_event(),
        shown(device="d2"),
        click_event(device="d3"),
    ]
    columns = "frequency device_count clicking_devices devices_at_least"
    check(reach.frequency_distribution, events, columns, [(1, 1, 0, 2), (2, 1, 1, 1)])
    check(reach.frequency_percentiles, events, "device_count p50 p90", [(2, 1, 2)])


def test_returning_device_does_not_increase_cumulative_reach(check):
    events = [shown(1), shown(3), shown(3, "d2")]
    check(
        reach.reach_curve,
        events,
        "day_reach new_devices reach_to_date",
        [(1, 1, 1), (2, 1, 2)],
    )


def test_rolling_users_window_is_seven_days(check):
    expected = [("20190101", 1), ("20190107", 2), ("20190108", 1)]
    check(
        reach.rolling_users,
        [shown(1), shown(7, "d2"), shown(8, "d2")],
        "log_date week_users",
        expected,
    )


def test_retargeting_requires_three_impressions_and_no_click(check):
    events = [shown(day, device) for day in (1, 2, 3) for device in "ab"] + [
        click_event(9, "b"),
        shown(),
        shown(),
    ]
    check(
        reach.unresponsive_devices,
        events,
        "device_id pv last_seen",
        [("a", 3, "20190103")],
    )


def test_frequency_cap_saves_only_impressions_above_cap(check):
    cap_effects = partial(reach.frequency_cap_effects, highest_cap=2)
    check(
        cap_effects,
        [shown(), shown(), click_event()],
        "daily_cap saved_pv clicks_at_risk",
        [(1, 1, 0.5), (2, 0, 0.0)],
    )


def test_device_is_counted_in_exactly_one_screen_combination(check):
    events = [shown(), shown(terminal_id="3.1"), shown(device="d2")]
    check(
        reach.screen_combinations,
        events,
        "screens reach_share",
        [("Mobile+PC", 0.5), ("Mobile", 0.5)],
    )


def test_fraud_rings_link_devices_through_shared_five_click_bursts(check):
    bursts = [
        ("a", 1, 5),
        ("b", 1, 5),
        ("b", 2, 5),
        ("c", 2, 5),
        ("d", 2, 4),
        ("e", 3, 5),
    ]
    events = [
        click_event(day, device) for device, day, size in bursts for _ in range(size)
    ]
    expected = [("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("e", "e", 1)]
    check(fraud.burst_rings, events, "device_id ring_id ring_size", expected)


def test_primary_area_tie_breaks_on_lexicographically_smallest_id(check):
    events = [
        shown(1, area_id="9"),
        shown(1, area_id="10"),
        shown(5, area_id="9"),
        shown(6, area_id="9"),
    ]
    check(
        geography.device_flows, events, "from_area to_area move_count", [("10", "9", 1)]
    )


def test_markets_are_connected_components_of_partner_areas(check):
    visits = {"a": "12", "b": "23", "c": "23", "d": "4"}
    events = [
        shown(device=device, area_id=area)
        for device, areas in visits.items()
        for area in areas
    ]
    expected = [("1", "2", "1"), ("2", "3", "1"), ("3", "2", "1"), ("4", None, "4")]
    check(geography.markets, events, "area_id partner_id market_id", expected)


def test_activity_streaks_and_cohort_retention_use_calendar_days(check):
    events = [
        event(log_date="20181231", device_id=device) for device in ("d1", "d2")
    ] + [shown(1), shown(3)]
    check(
        devices.activity_spells,
        events,
        "device_id day_count",
        [("d1", 2), ("d1", 1), ("d2", 1)],
    )
    check(
        devices.cohort_retention,
        events,
        "day_offset retention",
        [(0, 1.0), (1, 0.5), (3, 0.5)],
    )


def test_arrival_delay_can_be_negative_or_null(check):
    events = [shown(8), shown(32), event(log_date="20181231"), event(log_date=None)]
    check(
        quality.arrival_delays,
        events,
        "delay_days row_share",
        [(-1, 0.25), (7, 0.25), (None, 0.5)],
    )


def test_distinguishes_duplicate_events_from_conflicting_events(check):
    events = [
        shown(),
        shown(file_date="20190108"),
        shown(id="2"),
        shown(id="2", area_id=None),
    ]
    check(quality.repeat_inflation, events, "pv unique_pv", [(4, 3)])
    check(quality.conflicting_events, events, "id changed_fields", [("2", "area_id")])


def test_unmapped_codes_include_nulls_and_unnamed_areas(spark, check):
    lookup_df = make_df(
        spark, [("11", "named"), ("12", None)], "area_id string, area_name string"
    )
    events = [shown(), shown(area_id="12", terminal_id=None, view_type=3)]
    expected = [("area_id", "12"), ("terminal_id", None), ("view_type", "3")]
    check(
        partial(quality.unmapped_codes, entries=lookup_df),
        events,
        "field_name code",
        expected,
    )


def test_column_profile_distinguishes_null_from_empty(check):
    def profile_id_column(log_df):
        return quality.profile_columns(log_df).filter("column_name = 'id'")

    events = [shown(id=value) for value in (None, "", "b", "b", "aa", "aa")]
    check(
        profile_id_column,
        events,
        "null_count empty_count distinct_count max_length top_value",
        [(1, 1, 3, 2, "aa")],
    )


def test_subtotal_counts_distinct_users_across_terminals(check):
    def get_terminal_rollup(log_df):
        return traffic.build_dashboard_cube(log_df).filter("rolled_up >= 6")

    events = [shown(), shown(8, terminal_id="3.1"), shown(device=None)]
    check(
        get_terminal_rollup,
        events,
        "terminal_type pv user_count",
        [("Mobile", 2, 1), ("PC", 1, 1), (None, 3, 1)],
    )


def test_tied_areas_share_rank_and_feed_gaps_are_reported(spark):
    rows = [("20181231", "a", 5, 1), ("20181231", "b", 5, 1), ("20181231", "c", 1, 0)]
    feed_df = make_df(
        spark,
        [*rows, ("20190101", "c", 1, 0), ("20190102", "a", 1, 0)],
        SCHEMAS["area_traffic"],
    )
    ranks = collect_rows(
        traffic.compute_rank_changes(feed_df).select(
            "area_id", "area_rank", "rank_change"
        )
    )
    assert_same_rows(
        ranks,
        [("a", 1, None), ("b", 1, None), ("c", 3, None), ("c", 1, 2), ("a", 1, None)],
    )
    audit_df = quality.find_feed_gaps_and_conflicts(
        feed_df, feed_df.withColumnRenamed("pv", "user_count")
    )
    assert collect_rows(audit_df) == [("a", "20190101", 0, 0)]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_greedy_plan_selects_by_incremental_reach_and_stops_at_target(
    check, settings, broadcast_limit
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    audiences = {"1": "abcdef", "2": "abcde", "9": "gh", "10": "ij"}
    events = [
        shown(device=device, ad_position=position)
        for position, ids in audiences.items()
        for device in ids
    ]
    expected = [
        ("apple", 1, "1", 6, 0.6),
        ("apple", 2, "10", 2, 0.8),
        ("birch", 1, "1", 1, 1.0),
    ]
    columns = "advertiser_id pick_no ad_position new_devices reach_share"
    check(
        planning.greedy_reach_plan,
        [*events, shown(advertiser_id="birch")],
        columns,
        expected,
    )


def test_first_click_curve_censors_devices_at_end_of_observation(check):
    events = [
        shown(1, "a"),
        click_event(1, "a"),
        click_event(1, "b"),
        shown(2, "b"),
        click_event(4, "b"),
    ]
    events += [shown(9, "c"), click_event(11, "c"), shown(5, "d")]
    expected = [(0, 4, 0.25), (1, 3, 0.25), (2, 2, 0.625), (5, 1, 0.625)]
    check(
        partial(response.first_click_curve, end="20190110"),
        events,
        "day_offset at_risk clicked_share",
        expected,
    )


def test_clicks_clustered_on_one_device_widen_confidence_interval(check):
    events = [shown(), shown(device=None), click_event()] * 4
    expected = [(4.0, (6 - 20**0.5) / 8, (6 + 20**0.5) / 8)]
    check(
        partial(response.rate_intervals, z=1),
        events,
        "design_effect rate_low rate_high",
        expected,
    )


def test_shift_to_higher_ctr_placement_counts_as_mix_effect(check):
    first_week = [shown(7), click_event(7), *[shown(7, ad_position="2")] * 3]
    second_week = [
        *[shown(8), click_event(8)] * 3,
        shown(8, ad_position="2"),
        click_event(8, ad_position=None),
    ]
    columns = "week_start rate_change mix_effect within_effect stray_effect"
    rate_changes = partial(response.weekly_rate_changes, week_start="20190101")
    check(
        rate_changes,
        first_week + second_week,
        columns,
        [("20190108", 0.75, 0.5, 0.0, 0.25)],
    )
