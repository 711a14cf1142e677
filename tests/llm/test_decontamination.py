"""Tests for winnowing against a brute-force reference that checks every window at every position."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import split

from adtally.llm.decontamination import find_contamination, winnow
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df


def tokenize_words(text):
    return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def reference_contamination(text, items):
    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize_words(item_text)
        size = min(len(item_words), 10)
        windows = {
            item_words[pos : pos + size]
            for pos in range(len(item_words) - size + 1)
            if size
        }
        for pos in (
            pos for pos in range(len(words)) if words[pos : pos + size] in windows
        ):
            hit_positions.update(range(pos, pos + size))
            matched_ids.add(item_id)
    item_ids = tuple(sorted(matched_ids - {None}))
    return (
        len(words),
        tuple(sorted(hit_positions)),
        len(hit_positions),
        item_ids,
        bool(hit_positions),
    )


def assert_contamination_matches_reference(spark, rows, items, **options):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "n_words", "contaminated", "hash", "length"
    )
    benchmark_df = with_conflicting_columns(
        make_df(spark, items, "item_id bigint, text string"), "items"
    )
    result_rows = find_contamination(docs_df, benchmark_df, **options).collect()
    actual = [
        (
            row.doc_id,
            row.n_words,
            tuple(row.hit_positions),
            row.n_hit,
            tuple(row.item_ids),
            row.contaminated,
        )
        for row in result_rows
    ]
    assert Counter(actual) == Counter(
        (doc_id, *reference_contamination(text, items)) for doc_id, text in rows
    )
    assert_input_columns_preserved(result_rows)


def test_handles_short_items_edge_cases_and_duplicates(spark):
    words = generate_text(1, 30).split()
    items = [
        (10, " ".join(words)),
        (9, " ".join(words[5:20])),
        (9, " ".join(words[5:20])),
        (None, "no id here"),
    ]
    items += [
        (1, "One"),
        (2, "two, words"),
        (3, "été"),
        (4, None),
        (5, "?!"),
        (6, "a b c d e f g h i"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(words[:9]),
        ", ".join(words[:10]).upper(),
        " ".join(words[8:19] * 2),
        "no id here",
    ]
    texts += [
        "a b c d e f g h",
        "x a b c d e f g h i",
        "Été été",
        f"{generate_text(2, 30_000)} {' '.join(words[-10:])}",
    ]
    assert_contamination_matches_reference(
        spark, [*enumerate(texts), (None, "one"), (4, "one"), (4, "clean")], items
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("gram_words", [1, 6, 10])
def test_finds_all_windows_with_frequent_k_gram_ties(spark, gram_words):
    rng = random.Random(4)
    items = [(n, " ".join(rng.choices("ab", k=14))) for n in range(5)] + [
        (5, "a " * 12)
    ]
    rows = [(n, " ".join(rng.choices("aab", k=80))) for n in range(40)] + [
        (40, "a " * 300)
    ]
    assert_contamination_matches_reference(spark, rows, items, gram_words=gram_words)


def test_flags_every_word_of_long_fully_contaminated_document(spark):
    item_text = generate_text(1, 200)
    assert_contamination_matches_reference(
        spark, [(1, " ".join([item_text] * 750))], [(1, item_text)]
    )


def test_empty_benchmark_flags_no_documents(spark):
    assert_contamination_matches_reference(spark, [(1, generate_text(1, 30))], [])


def test_winnowing_selects_about_one_third_of_k_grams(spark):
    fingerprints = winnow(split("text", " "), 10, 6)
    (n_fingerprints,) = (
        make_documents_df(spark, [(1, generate_text(1, 3000))])
        .select(F.size(fingerprints))
        .first()
    )
    assert 900 < n_fingerprints < 1100
