"""Test the models against brute-force implementations, held-out days and synthetic patterns."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from adtally.functions.dates import parse_day
from adtally.models import lookalikes
from adtally.models.click_rate import predict_click_rates
from adtally.models.factors import fit_rate_factors
from adtally.models.forecast import forecast_weekly_impressions
from adtally.models.invalid_traffic import assess_device_risk
from adtally.models.nowcast import nowcast_impressions
from adtally.models.segments import assign_audience_segments
from adtally.plans import predictions
from adtally.plans.audience import CLICK_RINGS_SQL
from adtally.plans.sql_parts import EVENT_COUNTS, DATED_LOG
from adtally.sources.tables import load_table
from tests.support import (
    assert_same_rows,
    event,
    make_log_df,
    collect_rows,
    run_sql,
    sample_data_dir,
)

CUTOFF = "20190108"


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")


def select(data_dir, sql):
    return run_sql(data_dir, sql)[1]


def test_factors_match_row_by_row_reference_fit(spark, data_dir):
    fields = ["advertiser_id", "ad_position", "area_id"]
    rows = select(data_dir, f"SELECT {', '.join(fields)}, view_type FROM ad_log")
    impressions, clicks = (
        [r for r in rows if None not in r and r[3] == view_type] for view_type in (1, 2)
    )
    pv_counts, click_counts = (
        [Counter(row[i] for row in events) for i in range(3)]
        for events in (impressions, clicks)
    )
    factors = [dict.fromkeys(pv_counts[i] + click_counts[i], 1.0) for i in range(3)]
    for i in [0, 1, 2] * 10:
        expected_clicks = Counter()
        for row in impressions:
            other_factors = math.prod(factors[j][row[j]] for j in range(3) if j != i)
            expected_clicks[row[i]] += len(clicks) / len(impressions) * other_factors
        factors[i] = {
            code: (click_counts[i][code] + 1) / (expected_clicks[code] + 1)
            for code in factors[i]
        }
    assert_same_rows(
        collect_rows(predictions.click_rate_factors(spark, data_dir)),
        [
            (fields[i], c, pv_counts[i][c], click_counts[i][c], f)
            for i in range(3)
            for c, f in factors[i].items()
        ],
    )


def test_factors_are_defined_without_impressions(spark):
    factors_df = fit_rate_factors(
        make_log_df(spark, [event(view_type=2)] * 2), sweeps=1
    )
    assert {row.factor for row in factors_df.collect()} == {3.0}


def test_click_rate_model_beats_global_rate_on_holdout(spark, sample_dir):
    rows = predictions.click_rate_model(spark, sample_dir).collect()
    [(train_pv, train_clicks)] = select(
        sample_dir,
        f"SELECT {EVENT_COUNTS} FROM {DATED_LOG} WHERE log_date < '{CUTOFF}'",
    )

    def poisson_loss(rate_fn):
        return sum(
            row.pv * rate_fn(row) - row.click * math.log(rate_fn(row)) for row in rows
        )

    assert poisson_loss(lambda row: row.predicted_rate) < 0.98 * poisson_loss(
        lambda row: train_clicks / train_pv
    )
    predicted_clicks = sum(row.pv * row.predicted_rate for row in rows)
    [(_, holdout_clicks)] = select(
        sample_dir,
        f"SELECT {EVENT_COUNTS} FROM {DATED_LOG} WHERE log_date >= '{CUTOFF}'",
    )
    assert predicted_clicks == pytest.approx(holdout_clicks, rel=0.1)
    # Some holdout clicks belong to placements with no holdout impressions, which have no output row.
    assert predicted_clicks == pytest.approx(sum(row.click for row in rows), rel=0.15)


def test_high_volume_placement_gets_full_training_weight(spark):
    high_volume = [event()] * 20_000 + [event(view_type=2)] * 6000
    low_volume = [
        event(advertiser_id=str(n % 50), view_type=1 + (n < 50)) for n in range(5000)
    ]
    log_df = make_log_df(spark, [*high_volume, *low_volume, event(log_date=CUTOFF)])
    assert predict_click_rates(log_df, CUTOFF).first().predicted_rate == pytest.approx(
        0.3, rel=0.03
    )


def test_predicts_rate_for_every_holdout_placement(spark, data_dir):
    rows = collect_rows(predictions.click_rate_model(spark, data_dir))
    placements_sql = f"""SELECT advertiser_id, ad_position, terminal_id, duration, {EVENT_COUNTS}
        FROM {DATED_LOG} WHERE log_date >= '{CUTOFF}' GROUP BY ALL HAVING pv > 0"""
    assert_same_rows([row[:-1] for row in rows], select(data_dir, placements_sql))
    assert all(0 < row[-1] < 1 for row in rows)


@pytest.mark.parametrize("view_types", [[], [1], [2], [1, 2, 2, 2], [1, 1, 1, 2]])
def test_holdout_clicks_do_not_leak_into_predicted_rates(spark, view_types):
    events = [event(view_type=view_type) for view_type in view_types] + [
        event(log_date=CUTOFF, duration=None)
    ]
    holdout_clicks = [event(log_date=CUTOFF, duration=None, view_type=2)] * 50
    rate, rate_with_clicks = (
        predict_click_rates(make_log_df(spark, rows), CUTOFF).first().predicted_rate
        for rows in (events, events + holdout_clicks)
    )
    assert 0 < rate < 1
    assert rate == pytest.approx(rate_with_clicks)


def test_forecast_beats_daily_mean_baseline(spark):
    rows = predictions.impression_forecast(spark, sample_data_dir("sf0.1")).collect()
    error = sum(abs(row.forecast_pv - row.actual_pv) for row in rows)
    assert error < 0.7 * sum(abs(row.baseline_pv - row.actual_pv) for row in rows)


def test_forecast_covers_seven_days_per_advertiser_with_history(spark, data_dir):
    rows = collect_rows(predictions.impression_forecast(spark, data_dir))
    expected_sql = f"""SELECT advertiser_id, target::VARCHAR, count(*) FILTER (log_date = target::VARCHAR),
            count(*) FILTER (log_date BETWEEN '20181218' AND '20190107') / 21 AS baseline
        FROM {DATED_LOG}, range(20190108, 20190115) days(target)
        WHERE view_type = 1 AND advertiser_id IS NOT NULL GROUP BY ALL HAVING baseline > 0"""
    assert_same_rows([row[:-1] for row in rows], select(data_dir, expected_sql))
    assert all(0 <= row[-1] < math.inf for row in rows)


def test_forecast_counts_spikes_in_full_and_extrapolates_new_campaigns(spark):
    events = [event(advertiser_id="once", log_date="20181227")] * 6000
    events += [
        event(advertiser_id="new", log_date=str(day))
        for day in range(20190101, 20190108)
    ] * 300
    rows = forecast_weekly_impressions(make_log_df(spark, events), CUTOFF).collect()
    assert sum(
        row.forecast_pv for row in rows if row.advertiser_id == "once"
    ) == pytest.approx(2000)
    assert all(
        200 < row.forecast_pv < 550 for row in rows if row.advertiser_id == "new"
    )


def test_forecast_depends_only_on_history_window(spark, sample_dir):
    log_df = load_table(spark, sample_dir, "ad_log")
    history_df = log_df.filter("log_date BETWEEN '20181218' AND '20190107'")
    assert_same_rows(
        *[
            collect_rows(forecast_weekly_impressions(df, CUTOFF).drop("actual_pv"))
            for df in (log_df, history_df)
        ]
    )


def test_nowcast_accounts_for_late_arriving_rows(spark):
    data_dir = sample_data_dir("sf0.1")
    final_pv_sql = f"""SELECT log_date, count(*) FROM {DATED_LOG}
        WHERE view_type = 1 AND advertiser_id IS NOT NULL AND log_date BETWEEN '20190101' AND '20190107'
        GROUP BY ALL"""
    final_pv = dict(select(data_dir, final_pv_sql))
    nowcast_df = predictions.impression_nowcast(spark, data_dir)
    daily_totals = collect_rows(
        nowcast_df.groupBy("log_date").sum("delivered_pv", "expected_pv")
    )
    assert len(daily_totals) == 7
    undelivered_pv = sum(
        final_pv[day] - delivered for day, delivered, _ in daily_totals
    )
    assert (
        sum(abs(final_pv[day] - expected) for day, _, expected in daily_totals)
        < 0.25 * undelivered_pv
    )


def test_nowcast_accounts_for_multi_week_delivery_lag(spark):
    closed_day_events = [
        event(log_date="20181201", file_date=day) for day in ("20181201", "20181229")
    ] * 1000
    (open_day,) = nowcast_impressions(
        make_log_df(spark, closed_day_events + [event()] * 100), "20190107"
    ).collect()
    assert open_day.expected_pv == pytest.approx(200, rel=0.01)


def test_nowcast_covers_open_days_and_ignores_future_deliveries(spark, data_dir):
    log_df = load_table(spark, data_dir, "ad_log")
    rows = collect_rows(nowcast_impressions(log_df, "20190107"))
    assert_same_rows(
        rows,
        collect_rows(
            nowcast_impressions(log_df.filter("file_date < '20190108'"), "20190107")
        ),
    )
    delivered_sql = f"""SELECT advertiser_id, log_date, DATE '2019-01-07' - day, count(*) FROM {DATED_LOG}
        WHERE view_type = 1 AND advertiser_id IS NOT NULL AND log_date >= '20190101'
            AND greatest(file_date, log_date) <= '20190107' GROUP BY ALL"""
    assert_same_rows([row[:4] for row in rows], select(data_dir, delivered_sql))
    assert all(
        0 < completeness <= 1 and expected >= pv
        for *_, pv, completeness, expected in rows
    )


def test_segments_converge_to_compact_clusters(spark, data_dir):
    rows = predictions.device_segments(spark, data_dir).collect()
    counts = defaultdict(Counter)
    impressions = select(
        data_dir, "SELECT device_id, advertiser_id FROM ad_log WHERE view_type = 1"
    )
    for device, advertiser in impressions:
        if None not in (device, advertiser):
            counts[device][advertiser] += 1
    assert sorted((r.device_id, r.pv) for r in rows) == sorted(
        (d, c.total()) for d, c in counts.items()
    )

    advertisers = sorted(set().union(*counts.values()))
    profiles = np.array(
        [[counts[row.device_id][a] for a in advertisers] for row in rows], float
    )
    profiles /= np.linalg.norm(profiles, axis=1, keepdims=True)
    labels = np.array([row.segment for row in rows])
    assert set(labels) == set(range(8))
    centroids = np.array(
        [profiles[labels == segment].mean(axis=0) for segment in range(8)]
    )
    squared_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.98
    inertia = squared_distances[np.arange(len(rows)), labels].sum()
    assert inertia <= 0.86 * ((profiles - profiles.mean(axis=0)) ** 2).sum()


def test_devices_with_same_advertiser_mix_share_segment_regardless_of_volume(spark):
    advertisers_by_device = {"light": "ab", "heavy": "ab" * 30, "other": "c"}
    events = [
        event(device_id=d, advertiser_id=a)
        for d, advertisers in advertisers_by_device.items()
        for a in advertisers
    ]
    segments = {
        row.device_id: row.segment
        for row in assign_audience_segments(make_log_df(spark, events)).collect()
    }
    assert segments["light"] == segments["heavy"] != segments["other"]


def score_all_pairs(data_dir):
    """Return candidate scores per advertiser, and the (advertiser, device) pairs with a holdout click."""
    events_sql = f"""SELECT advertiser_id, device_id, view_type, log_date FROM {DATED_LOG}
        WHERE view_type IN (1, 2) AND advertiser_id IS NOT NULL AND device_id IS NOT NULL"""
    rows = select(data_dir, events_sql)
    train_rows = [row for row in rows if row[3] < CUTOFF]
    advertiser_counts = Counter(row[0] for row in train_rows)
    device_counts = Counter(row[1] for row in train_rows)
    pair_counts = Counter(row[:2] for row in train_rows)
    clicked_pairs = {row[:2] for row in train_rows if row[2] == 2}
    click_counts = Counter(row[1] for row in train_rows if row[2] == 2)
    decayed_activity = Counter()
    for _, device, _, day in train_rows:
        age = parse_day(CUTOFF) - parse_day(day)
        decayed_activity[device] += (
            math.floor(1e6 * 0.5 ** (age / lookalikes.HALF_LIFE_DAYS)) / 1e6
        )

    def score_pair(advertiser, device):
        smoothed_clicks = click_counts[
            device
        ] + lookalikes.CLICK_PRIOR * click_counts.total() / len(train_rows)
        affinity = pair_counts[
            advertiser, device
        ] + lookalikes.TASTE_PRIOR * advertiser_counts[advertiser] / len(train_rows)
        click_rate = smoothed_clicks / (device_counts[device] + lookalikes.CLICK_PRIOR)
        return (
            decayed_activity[device]
            * click_rate
            * affinity
            / (device_counts[device] + lookalikes.TASTE_PRIOR)
        )

    scores = {
        advertiser: {
            d: score_pair(advertiser, d)
            for d in device_counts
            if (advertiser, d) not in clicked_pairs
        }
        for advertiser in {advertiser for advertiser, _ in clicked_pairs}
    }
    return scores, {row[:2] for row in rows if row[2] == 2 and row[3] >= CUTOFF}


@pytest.mark.parametrize("size", [5, 100])
def test_lookalikes_match_brute_force_top_k(spark, data_dir, monkeypatch, size):
    monkeypatch.setattr(lookalikes, "PAGE_SIZE", 2)
    scores, holdout_clicks = score_all_pairs(data_dir)
    audiences = defaultdict(list)
    result_df = lookalikes.find_likely_clickers(
        load_table(spark, data_dir, "ad_log"), CUTOFF, size
    )
    for row in result_df.orderBy("audience_rank").collect():
        audiences[row.advertiser_id].append(row)
    assert audiences.keys() == {
        advertiser for advertiser in scores if scores[advertiser]
    }
    for advertiser, rows in audiences.items():
        top_scores = sorted(scores[advertiser].values(), reverse=True)[:size]
        assert [row.audience_rank for row in rows] == list(
            range(1, len(top_scores) + 1)
        )
        assert len({row.device_id for row in rows}) == len(rows)
        assert rows == sorted(rows, key=lambda row: (-row.score, row.device_id))
        assert np.allclose([row.score for row in rows], top_scores)
        assert np.allclose(
            [scores[advertiser][row.device_id] for row in rows], top_scores
        )
        assert all(
            row.clicked_later == ((advertiser, row.device_id) in holdout_clicks)
            for row in rows
        )


def test_lookalikes_show_click_lift_over_candidate_baseline(spark, sample_dir):
    scores, holdout_clicks = score_all_pairs(sample_dir)
    hits = sum(
        device in scores.get(advertiser, ()) for advertiser, device in holdout_clicks
    )
    audience_labels = [
        row.clicked_later
        for row in predictions.lookalike_audiences(spark, sample_dir).collect()
    ]
    assert np.mean(audience_labels) > 4 * hits / sum(map(len, scores.values()))


def test_risk_score_flags_synthetic_bots_but_not_normal_high_volume_device(spark):
    rng = random.Random(4)

    def generate_normal_events(device, num_impressions):
        for _ in range(num_impressions):
            fields = {"device_id": device, "advertiser_id": str(rng.randrange(300))}
            fields["log_date"] = str(20190101 + rng.randrange(28))
            yield event(**fields)
            if rng.random() < 0.1:
                yield from [event(view_type=2, **fields)] * rng.choice([1, 1, 9])

    events = [
        row
        for n in range(400)
        for row in generate_normal_events(f"d{n}", rng.randrange(1, 40))
    ]
    events += generate_normal_events("huge", 4000)
    events += [
        event(device_id="burst", id=str(n), view_type=1 + (n > 8)) for n in range(17)
    ]
    events += [
        event(device_id="blind", advertiser_id=str(n), view_type=2) for n in range(8)
    ]
    events += [event(device_id="roaming", area_id=str(n)) for n in range(20)]
    events += [
        event(device_id=None),
        event(device_id="bare", view_type=None, log_date=None, area_id=None),
    ]
    rows = assess_device_risk(make_log_df(spark, events)).collect()
    assert len(rows) == 405
    assert all(0 <= row.score < math.inf for row in rows)
    assert {row.device_id: row.main_signal for row in rows if row.suspicious} == {
        "burst": "repeat_clicks",
        "blind": "blind_clicks",
        "roaming": "area_changes",
    }


def test_risk_score_flags_burst_devices_in_sample_data(spark, sample_dir):
    burst_devices = {row[0] for row in select(sample_dir, CLICK_RINGS_SQL)}
    rows = predictions.invalid_traffic_model(spark, sample_dir).collect()
    flagged_devices = {row.device_id for row in rows if row.suspicious}
    assert len(flagged_devices & burst_devices) >= 0.9 * len(burst_devices) > 0
    assert len(flagged_devices) <= 0.05 * len(rows)
