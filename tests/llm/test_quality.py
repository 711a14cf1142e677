"""Tests for text counts against a Python reference and for thresholds from per-group distributions."""

import random
import re
from collections import Counter

import pytest

from adtally.llm.quality import assess_quality, compute_text_counts
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import row_multiset, make_df, physical_plan

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def make_corpus_df(spark, rows):
    return make_df(
        spark, rows, "doc_id bigint, text string, lang string, source string"
    )


def reference_counts(text):
    find_words = re.compile(r"[^\x20\x09-\x0D]+").findall
    words = find_words(text)
    lines = [line for line in text.split("\n") if find_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    n_repeated = len(
        {
            pos + n
            for pos, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for n in range(3)
        }
    )
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    base_failed = len(words) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def generate_fixed_length_words(seed, word_length, n_words=60):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnop", k=word_length)) for _ in range(n_words)
    )


def test_counts_match_reference_on_edge_cases_and_duplicates(spark):
    half_repeated = f"{generate_fixed_length_words(1, 5, 25)} {generate_fixed_length_words(2, 5, 50)} {generate_fixed_length_words(1, 5, 25)}"
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b c a b c",
        "x\n \nx\n \nx \nx\r",
        half_repeated,
        half_repeated + " z z z z",
    ]
    texts += [
        generate_fixed_length_words(3, 5, 49),
        generate_fixed_length_words(3, 5, 50),
        generate_text(1, 50_000),
        "la " * 50_000,
    ]
    rows = [(n, text, None, None) for n, text in enumerate(texts)] + [
        (None, half_repeated, "en", None)
    ] * 2
    assessed_df = assess_quality(
        with_conflicting_columns(
            make_corpus_df(spark, rows), "n_words", "kept", "windows"
        )
    )
    expected = Counter(
        (doc_id, *reference_counts(text or "")) for doc_id, text, _, _ in rows
    )
    assert row_multiset(assessed_df.select("doc_id", *COUNT_COLUMNS)) == expected
    assert assessed_df.filter("base_failed AND kept").isEmpty()


@pytest.mark.usefixtures("as_if_large")
def test_thresholds_are_per_source_with_fallback_to_broader_group(spark):
    group_specs = {
        ("en", "short"): (3, 90),
        ("en", "long"): (12, 20),
        ("de", None): (12, 20),
        (None, None): (3, 80),
    }
    rows = [
        (-1, generate_fixed_length_words(n, word_length), *group)
        for group, (word_length, n_docs) in group_specs.items()
        for n in range(n_docs)
    ]
    probe_groups = [
        ("en", "short"),
        ("en", "long"),
        ("de", "tiny"),
        ("xx", "tiny"),
        (None, None),
    ]
    rows += [
        (n, generate_fixed_length_words(n, 12), *group)
        for n, group in enumerate(probe_groups)
    ]
    assessed_rows = assess_quality(make_corpus_df(spark, rows), min_peers=20).collect()
    assert all(row.kept for row in assessed_rows if row.doc_id == -1)
    failures = {row.doc_id: row.failed_rules for row in assessed_rows if not row.kept}
    assert failures == dict.fromkeys([0, 3, 4], ["word_length"])


def test_low_quality_texts_fail_expected_rules(spark):
    text = generate_text(0, 200)
    bad_text_by_rule = {
        "symbols": text.replace(" ", " | ", 60),
        "capitals": text.upper(),
        "non_letters": text.replace("a", "1").replace("o", "2").replace("i", "3"),
        "duplicate_lines": text + "\nagain" * 9,
        "repeated_words": f"{text} {' '.join(text.split()[:60])}",
    }
    rows = [(n, generate_text(n, 200), "en", "web") for n in range(40)] + [
        (-1, text, "en", rule) for rule, text in bad_text_by_rule.items()
    ]
    rejected_rows = (
        assess_quality(make_corpus_df(spark, rows)).filter("NOT kept").collect()
    )
    assert {
        row.source for row in rejected_rows if row.source in row.failed_rules
    } == set(bad_text_by_rule)
    assert len(rejected_rows) == len(bad_text_by_rule)


def test_text_counts_plan_has_no_python_udf_or_shuffle(spark):
    docs_df = spark.range(3).selectExpr(
        "id AS doc_id", "string(id) AS text", "'' AS lang", "'' AS source"
    )
    assert not re.search(
        "Python|Arrow|Exchange", physical_plan(compute_text_counts(docs_df))
    )
