"""Test the shared operators against plain Python references, on single and multiple partitions."""

import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, spark_partition_id, when

from adtally.operators import graph, joins
from adtally.operators.areas import merge_area_reports, tagged_union
from adtally.operators.frequent import (
    build_frequent_key_predicate,
    build_hot_key_predicate,
)
from adtally.operators.metrics import (
    DAY_AREA_KEYS,
    area_metrics,
    area_totals,
    area_users,
    count_events,
    daily_metrics,
    get_latest_per_key,
    merge_metrics,
    terminal_report,
)
from adtally.operators.ordering import (
    bucketed_sort,
    order_by_key,
    order_by_pv_click,
    with_row_number,
)
from adtally.operators.words import frequent_words
from adtally.sources.layouts import AREA_TRAFFIC, AREA_USERS
from tests.support import (
    row_multiset,
    event,
    make_df,
    make_log_df,
    physical_plan,
    collect_rows,
)

EVENTS = st.lists(
    st.builds(
        event,
        area_id=st.sampled_from(["1", "01", ""]),
        terminal_id=st.sampled_from(["1.1", "3.1", "1.10", None]),
        view_type=st.sampled_from([1, 2, 3, None]),
        device_id=st.sampled_from(["a", "b", "", None]),
        log_date=st.sampled_from(["20190101", "20190102", ""]),
        file_date=st.sampled_from(["20190101", "20190102", "20190103"]),
    ),
    max_size=40,
)
few_examples = settings(max_examples=8, deadline=None, database=None)


@few_examples
@given(EVENTS)
def test_merged_partials_match_full_aggregation(spark, events):
    log_df = make_log_df(spark, events)
    merged_df = merge_metrics(
        count_events(log_df, ["file_date", "log_date"]), ["log_date"]
    )
    assert row_multiset(merged_df.drop("partial_count")) == row_multiset(
        daily_metrics(log_df)
    )


@few_examples
@given(EVENTS)
def test_terminal_slots_sum_to_log_totals(spark, events):
    report = terminal_report(make_log_df(spark, events)).collect()
    view_type_counts = Counter(row[6] for row in events)
    assert sorted(row.slot for row in report) == [0, 1, 2, 3]
    assert sum(row.pv for row in report) == view_type_counts[1]
    assert sum(row.click for row in report) == view_type_counts[2]


@few_examples
@given(EVENTS)
def test_area_totals_match_merged_traffic_and_user_reports(spark, events):
    log_df = make_log_df(spark, events)
    merged_df = merge_area_reports(
        area_metrics(log_df), area_users(log_df), on=DAY_AREA_KEYS
    )
    assert row_multiset(area_totals(log_df)) == row_multiset(merged_df)


def test_tagged_union_zero_fills_metrics_and_tags_source(spark):
    users_df = make_df(spark, [("d", "1", 5)] * 2, AREA_USERS.ddl)
    traffic_df = make_df(spark, [("d", "1", 7, 2)], AREA_TRAFFIC.ddl)
    assert row_multiset(tagged_union(users_df, traffic_df)) == {
        ("d", "1", 0, 0, 5, "1"): 2,
        ("d", "1", 7, 2, 0, "2"): 1,
    }


def test_get_latest_per_key_keeps_entire_row(spark):
    rows = [
        ("k", "9", None),
        ("k", "10", 5),
        ("k", None, 9),
        (None, "1", 1),
        (None, "1", 2),
    ]
    latest_df = get_latest_per_key(
        make_df(spark, rows, "key string, at string, n int"), ["key"], ["at"]
    )
    assert set(collect_rows(latest_df)) == {("k", "9", None), (None, "1", 2)}


def test_keys_sort_in_byte_order(spark):
    keys = ["", "10", "9", "B", "a", "é", "ａ", "😀"]
    df = make_df(spark, [(key,) for key in reversed(keys)], "key string")
    assert [row.key for row in order_by_key(df, ["key"]).collect()] == keys


def test_bucketing_uses_full_64_bit_count(spark):
    counts = [-4, 0, 2**31, 2**40 + 1]
    bucketed_df = bucketed_sort(
        make_df(spark, [(pv, 0) for pv in counts], "pv bigint, click bigint"), 3
    )
    assert {row.pv: row.bucket for row in bucketed_df.collect()} == {
        pv: pv % 3 for pv in counts
    }


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("within", [[], ["day"]])
def test_row_numbering_handles_multiple_partitions_ties_and_null_groups(spark, within):
    rng = random.Random(2)
    rows = [
        (rng.choice(["a", "a", "a", "b", None]), rng.randrange(9), 1)
        for _ in range(900)
    ]
    sorted_df = order_by_pv_click(
        make_df(spark, rows, "day string, pv int, click int"), within
    )

    def group_key(row):
        return (row[0] or "") if within else ""

    expected, group_counts = [], Counter()
    for row in sorted(rows, key=lambda row: (group_key(row), -row[1], row[0] or "")):
        group_counts[group_key(row)] += 1
        expected.append((group_counts[group_key(row)], *row))
    assert row_multiset(with_row_number(sorted_df, within)) == Counter(expected)


@pytest.mark.usefixtures("as_if_large")
def test_sort_distributes_duplicate_rows_across_partitions(spark):
    duplicates_df = (
        spark.range(0, 5000, 1, 10)
        .select(*[(col("id") / 1e9).cast("int")] * 2)
        .toDF("pv", "click")
    )
    assert (
        max(
            row_multiset(
                order_by_pv_click(duplicates_df).select(spark_partition_id())
            ).values()
        )
        <= 2000
    )


@pytest.fixture
def skewed(spark):
    """Return a DataFrame whose keys are one third ``hot``, one third null and one third unique."""
    remainder = col("id") % 3
    key = when(remainder == 0, "hot").when(remainder == 1, col("id").cast("string"))
    return spark.range(0, 9000, 1, 10).select(key.alias("key"))


def test_frequent_keys_are_detected_with_few_false_positives(skewed):
    matched_keys = {
        row.key
        for row in skewed.filter(
            build_frequent_key_predicate(skewed, ["key"], 0.1)
        ).collect()
    }
    assert {"hot", None} <= matched_keys
    assert len(matched_keys) <= 10


def test_hot_key_predicate_matches_only_keys_above_threshold(skewed):
    assert set(
        collect_rows(skewed.filter(build_hot_key_predicate(skewed, ["key"], 0.001)))
    ) == {("hot",), (None,)}
    assert skewed.filter(
        build_hot_key_predicate(skewed, ["key"], 0.001, min_rows=3000)
    ).isEmpty()


@pytest.mark.usefixtures("as_if_large")
def test_salting_preserves_existing_column_named_split(spark, skewed):
    lookup_df = make_df(spark, [("hot", 1)], "key string, n int")
    joined_df = joins.join_lookup(
        skewed.withColumn("Split", lit("train")), lookup_df, ["key"], "inner"
    )
    assert row_multiset(joined_df) == {("hot", "train", 1): 3000}


@pytest.mark.usefixtures("as_if_large")
def test_join_salts_hot_keys_when_lookup_is_too_large_to_broadcast(spark, skewed):
    lookup_df = make_df(
        spark, [("hot", 1), ("4", 2), ("unused", 3), (None, 4)], "key string, n int"
    )
    joined_df = joins.join_lookup(skewed, lookup_df, ["key"])
    assert row_multiset(joined_df.select("n")) == {(1,): 3000, (2,): 1, (None,): 5999}
    assert (
        max(row_multiset(joined_df.select(spark_partition_id(), "key")).values())
        <= 1800
    )
    assert joins.join_lookup(skewed, lookup_df, ["key"], "inner").count() == 3001


def test_salting_handles_large_shuffle_partition_count(spark, settings, skewed):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "20000",
        }
    )
    lookup_df = make_df(spark, [("hot", 1), ("4", 2)], "key string, n int")
    assert joins.join_lookup(skewed, lookup_df, ["key"], "inner").count() == 3001


def test_can_broadcast_checks_measured_size_against_threshold(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    assert joins.can_broadcast(
        make_df(spark, [("1", "x" * 100)], "id string, name string")
    )
    assert not joins.can_broadcast(
        make_df(spark, [("1", "词" * 400)], "id string, name string")
    )
    assert not joins.can_broadcast(spark.range(100))
    for nested_expr in (
        "struct(array(repeat('x', {})))",
        "map(1, repeat('x', {}))",
        "sequence(1, {})",
    ):
        assert joins.can_broadcast(
            spark.range(1).selectExpr(nested_expr.format(10) + " AS value")
        )
        assert not joins.can_broadcast(
            spark.range(1).selectExpr(nested_expr.format(1000) + " AS value")
        )


@pytest.mark.usefixtures("as_if_large")
def test_frequent_word_counts_are_exact_on_long_tail_data(spark):
    lines = [
        f"rare{n}\tscarce{n % 700}\tcommon{n % 7}" + "\tedge" * (n < 91)
        for n in range(3000)
    ]
    lines_df = make_df(
        spark, [(line,) for line in lines], "raw_line string"
    ).repartition(6)
    counts = Counter(word for line in lines for word in line.split("\t"))
    expected = {(word, n, 9091) for word, n in counts.items() if n * 100 >= 9091}
    assert ("edge", 91, 9091) in expected
    assert set(collect_rows(frequent_words(lines_df, one_in=100))) == expected


def reference_components(edges):
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return {
        (node, min(component))
        for node, component in components.items()
        if len(component) > 1
    }


def make_graph_cases():
    rng = random.Random(3)
    chain = rng.sample([str(n) for n in range(1200)], 1200)
    return {
        "long chain": list(zip(chain, chain[1:], strict=False)),
        "hub": [("zz", str(n)) for n in range(400)]
        + [("ａ", "😀"), ("", "é"), ("self", "self")],
        "sparse": [
            (str(rng.randrange(600)), str(rng.randrange(600))) for _ in range(330)
        ]
        * 2,
        "empty": [],
    }


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("shape", make_graph_cases())
def test_finds_connected_components_across_partitions(
    spark, settings, monkeypatch, shape
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "8"})
    monkeypatch.setattr(graph, "EDGES_IN_MEMORY", 16)
    edges = make_graph_cases()[shape]
    labels_df = graph.connected_components(
        make_df(spark, edges, "one string, other string")
    )
    assert row_multiset(labels_df) == Counter(reference_components(edges))
    # Size estimates that grow with each iteration would stall query planning on a larger graph.
    assert set(
        re.findall(r"sizeInBytes=[0-9.]+ ?(\w+)", physical_plan(labels_df, "cost"))
    ) <= {"B", "KiB"}
