"""Tests for the predefined queries on sample and empty tables."""

import html
import re

import pytest
from pyspark.sql.functions import col

from adtally.llm import queries
from adtally.llm.tables import load_corpus_table
from tests.llm.support import write_tables
from tests.support import assert_matches_sql, row_multiset, sample_data_dir

ALL_QUERIES = [
    queries.bpe_round_trip,
    queries.quality_verdicts,
    queries.texts_without_boilerplate,
    queries.toxicity_scores,
    queries.simhash_groups,
    queries.repeat_removal,
    queries.page_texts,
    queries.warc_round_trip,
    queries.benchmark_overlap,
    queries.chat_perspectives,
]


@pytest.mark.parametrize("query", ALL_QUERIES)
def test_returns_no_rows_for_empty_tables(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path)).collect() == []


def test_boilerplate_matches_reference_sql(spark, sample_dir):
    result_df = queries.texts_without_boilerplate(spark, sample_dir)
    assert_matches_sql(result_df, sample_dir, queries.TEXTS_WITHOUT_BOILERPLATE_SQL)


def test_benchmark_overlap_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.benchmark_overlap(spark, sample_dir),
        sample_dir,
        queries.BENCHMARK_OVERLAP_SQL,
    )


def test_detects_toxicity_in_held_out_documents(spark):
    data_dir = sample_data_dir("sf0.1")
    held_out_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    confusion_matrix = row_multiset(
        held_out_df.join(load_corpus_table(spark, data_dir, "labels"), "doc_id").select(
            "toxic", "predicted"
        )
    )
    assert confusion_matrix[1, 1] >= 9 * max(
        confusion_matrix[1, 0], confusion_matrix[0, 1], 1
    )


def test_quality_rules_agree_with_labels(spark, sample_dir):
    assessed_df = queries.quality_verdicts(spark, sample_dir).filter(
        ~col("base_failed")
    )
    confusion_matrix = row_multiset(
        assessed_df.join(
            load_corpus_table(spark, sample_dir, "labels"), "doc_id"
        ).select("quality", "kept")
    )
    assert confusion_matrix[1, True] >= 50 * max(confusion_matrix[1, False], 1)
    assert confusion_matrix[0, False] >= 9 * max(confusion_matrix[0, True], 1)


def test_sample_page_text_matches_article_element(spark, sample_dir):
    def extract_article_text(page_html):
        fragments = re.split(
            "<[^>]*>", page_html.partition("<article>")[2].partition("</article>")[0]
        )
        return "\n\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )

    expected = {
        row.page_id: extract_article_text(row.html)
        for row in load_corpus_table(spark, sample_dir, "pages").collect()
    }
    assert (
        dict(queries.page_texts(spark, sample_dir).select("page_id", "text").collect())
        == expected
    )
