"""Tests for boilerplate removal based on the fraction of a host's pages that contain each line."""

import pytest
from pyspark.sql.functions import col

from adtally.llm.boilerplate import drop_boilerplate_lines, extract_host
from tests.llm.support import assert_input_columns_preserved, with_conflicting_columns
from tests.support import make_df, collect_rows


def run_boilerplate_removal(spark, rows, **thresholds):
    docs_df = with_conflicting_columns(
        make_df(spark, rows, "doc_id bigint, host string, text string"),
        "n_lines_dropped",
    )
    result_rows = drop_boilerplate_lines(docs_df, col("host"), **thresholds).collect()
    assert len(result_rows) == len(rows)
    assert_input_columns_preserved(result_rows)
    return {row.doc_id: (row.text, row.n_lines_dropped) for row in result_rows}


def test_boilerplate_threshold_is_relative_to_host_page_count(spark):
    pages_per_host = {"small": 5, "on the ratio": 6, "large": 20}
    rows = [
        (
            100 * n_pages + n,
            host,
            f"own {n}" + "\nmenu" * (n < 3) + "\ntwice\ntwice" * (n < 2),
        )
        for host, n_pages in pages_per_host.items()
        for n in range(n_pages)
    ]
    actual = run_boilerplate_removal(spark, rows, max_ratio=0.5, min_pages=2)
    assert {doc_id for doc_id, (_, n_dropped) in actual.items() if n_dropped} == {
        500,
        501,
        502,
    }
    assert actual[500] == ("own 0\ntwice\ntwice", 1)


@pytest.mark.usefixtures("as_if_large")
def test_handles_edge_cases_and_duplicates(spark):
    body = [f"line {n}" for n in range(20_000)]
    rows = [
        (1, None, "menu\n\nkeep\n \n menu\r\nMenu\n"),
        (2, None, "menu"),
        (2, None, "menu"),
        (3, None, None),
        (4, None, ""),
        (None, None, "\n \nmenu"),
        (5, None, "\nmenu\n".join(body)),
        (6, "alone", "menu"),
    ]
    assert run_boilerplate_removal(spark, rows, max_ratio=0.1, min_pages=2) == {
        1: ("\nkeep\n \nMenu\n", 2),
        2: ("", 1),
        3: (None, 0),
        4: ("", 0),
        None: ("\n ", 1),
        5: ("\n".join(body), 19_999),
        6: ("menu", 0),
    }


def test_extracts_host_from_url(spark):
    urls_df = make_df(
        spark, [("https://A.Example.org:8/x?y",), ("no url",), (None,)], "url string"
    )
    assert collect_rows(urls_df.select(extract_host(col("url")))) == [
        ("a.example.org",),
        (None,),
        (None,),
    ]
