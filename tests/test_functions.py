"""Tests comparing column expressions with pure Python reference implementations."""

import random
import re
from datetime import date

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from adtally.functions.dates import (
    date_partition_value,
    to_epoch_day,
    from_epoch_day,
    parse_day,
)
from adtally.functions.fields import (
    contains_delimiter,
    join_fields,
    parse_number,
    split_fields,
    split_lines,
)
from adtally.functions.measures import click_rate
from adtally.operators.filters import classify_terminals, with_event_flags
from tests.support import make_df, collect_rows

TEXTS = st.lists(st.text("\t\n\r .|ab\x85 词", max_size=8), min_size=30, max_size=60)


def evaluate(spark, expression, texts):
    df = make_df(spark, [(text,) for text in texts], "text string").select(expression)
    return [value for (value,) in collect_rows(df)]


def reference_fields(line, separator):
    fields = line.split(separator)
    while line and fields and fields[-1] == "":
        fields.pop()
    return fields


@settings(max_examples=12, deadline=None, database=None)
@given(TEXTS, st.sampled_from("\t .|a词"))
def test_split_fields_drops_only_trailing_empty_fields(spark, texts, separator):
    expected = [reference_fields(text, separator) for text in texts]
    assert evaluate(spark, split_fields(col("text"), separator), texts) == expected


def test_empty_line_has_one_field_and_tab_only_line_has_none(spark):
    lines = ["", "\t\t", "\ta\t\tb\t\t", "a\t\x85", None]
    expected = [[""], [], ["", "a", "", "b"], ["a", "\x85"], []]
    assert evaluate(spark, split_fields(col("text")), lines) == expected


@pytest.mark.usefixtures("spark")
def test_split_fields_rejects_multi_character_separator():
    with pytest.raises(ValueError, match="one character"):
        split_fields(col("text"), ", ")


@settings(max_examples=8, deadline=None, database=None)
@given(TEXTS)
def test_lines_end_at_lf_crlf_or_cr_only(spark, texts):
    split_texts = [re.split("\r\n|\r|\n", text) for text in texts]
    expected = [lines[:-1] if lines[-1] == "" else lines for lines in split_texts]
    assert evaluate(spark, split_lines(col("text")), texts) == expected


@pytest.mark.parametrize(
    ("data_type", "sound", "malformed"),
    [
        (
            "int",
            {
                "1": 1,
                "01": 1,
                "+1": 1,
                "-0": 0,
                "-2147483648": -(2**31),
                "0" * 40 + "2": 2,
            },
            ["", "x", "1.0", " 1", "1 ", "1\n", "+", "１", "2147483648", "1e3", None],
        ),
        (
            "bigint",
            {"9223372036854775807": 2**63 - 1},
            ["9223372036854775808", "1,204", "3L"],
        ),
        (
            "float",
            {"0.5": 0.5, "2.5E-1": 0.25, "2": 2.0, ".5": 0.5},
            ["", "0,5", "1d", " 1", "e"],
        ),
    ],
)
def test_numbers_are_parsed_strictly(spark, data_type, sound, malformed):
    values = evaluate(spark, parse_number(col("text"), data_type), [*sound, *malformed])
    assert values == [*sound.values(), *[None] * len(malformed)]


def test_join_fields_preserves_null_field_positions(spark):
    df = make_df(
        spark, [(None, -1, ' "x" '), ("a\rb", None, "")], "a string, b int, c string"
    )
    lines_df = df.select(
        join_fields(df.columns, "null"), contains_delimiter(df.columns)
    )
    assert collect_rows(lines_df) == [
        ('null\t-1\t "x" ', False),
        ("a\rb\tnull\t", True),
    ]


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Apia"])
def test_only_valid_yyyymmdd_dates_convert_to_epoch_days(spark, settings, zone):
    settings({"spark.sql.session.timeZone": zone})
    valid = [
        "20190107",
        "19700101",
        "20160229",
        "20111230",
        "15821010",
        "00010101",
        "99991231",
    ]
    invalid = [
        "20190229",
        "20190132",
        "2019017",
        "2019017 ",
        "20190107 ",
        "2019-01-07",
        "00000101",
    ]
    invalid += ["２０１９０１０７", "+2019017", "20190107\n", "", None]
    epoch_days = [(date.fromisoformat(text) - date(1970, 1, 1)).days for text in valid]
    assert evaluate(spark, to_epoch_day("text"), valid + invalid) == epoch_days + [
        None
    ] * len(invalid)
    assert evaluate(spark, from_epoch_day(to_epoch_day("text")), valid) == valid
    assert evaluate(spark, date_partition_value("text"), valid + invalid) == valid + [
        "undated"
    ] * len(invalid)
    assert [parse_day(text) for text in valid] == epoch_days


@pytest.mark.parametrize("text", ["2019017", "20190229", "2019-1-7"])
def test_parse_day_rejects_invalid_dates(text):
    with pytest.raises(ValueError):
        parse_day(text)


def test_click_rate_matches_float32_division_for_large_counts(spark):
    rng = random.Random(1)
    pairs = [(rng.randrange(1, 2**40), rng.randrange(1, 2**40)) for _ in range(2000)]
    pairs += [(475, 1025), (2, 1), (-3, 4)]
    # Repartition to prevent the optimizer from constant-folding the rates.
    counts_df = make_df(
        spark, [*pairs, (0, -5), (5, 0)], "click bigint, pv bigint"
    ).repartition(2)
    rates = {
        (click, pv): rate
        for click, pv, rate in collect_rows(counts_df.select("*", click_rate()))
    }
    assert all(
        rates[click, pv] == np.float32(click) / np.float32(pv) for click, pv in pairs
    )
    assert str(rates[0, -5]) == str(rates[5, 0]) == "0.0"


def test_event_flags_are_set_only_for_view_types_one_and_two(spark):
    flags_df = with_event_flags(
        make_df(spark, [(1,), (2,), (3,), (None,)], "view_type int")
    )
    assert collect_rows(flags_df) == [(1, 1, 0), (2, 0, 1), (3, 0, 0), (None, 0, 0)]


def test_classify_terminals_compares_ids_as_strings(spark):
    log_df = make_df(
        spark, [("1.1",), ("3.1",), ("6.1",), ("1.10",), (None,)], "terminal_id string"
    )
    default_classes = [row[1:] for row in collect_rows(classify_terminals(log_df))]
    assert default_classes == [
        (0, "Mobile"),
        (1, "PC"),
        (2, "WeChat"),
        (3, None),
        (3, None),
    ]
    custom_classes = [
        row[1:] for row in collect_rows(classify_terminals(log_df, {"Odd": ["1.10"]}))
    ]
    assert custom_classes == [(1, None), (1, None), (1, None), (0, "Odd"), (1, None)]
