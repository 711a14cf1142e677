"""Tests for suffix arrays, maximal repeats and repeat removal against brute-force references."""

import hashlib
import random
from collections import Counter, defaultdict
from itertools import groupby, pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from adtally.llm import repeats
from adtally.llm.suffix_array import build_enhanced_suffix_array, find_maximal_repeats
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows

SYMBOLS = st.lists(st.integers(0, 2), max_size=40).map(lambda symbols: [*symbols, 9])


def reference_removal(rows, window):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for pos in range(len(text) - window + 1):
            first_doc_by_window.setdefault(text[pos : pos + window], doc_id)
    for doc_id, text in texts:
        removal_mask = [False] * len(text)
        for pos in range(len(text) - window + 1):
            if (
                doc_id is not None
                and first_doc_by_window[text[pos : pos + window]] < doc_id
            ):
                removal_mask[pos : pos + window] = [True] * window
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removal_mask.__getitem__)
            if is_removed
        ]
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip(text, removal_mask, strict=True)
            if not is_removed
        )
        yield doc_id, kept_bytes, tuple((run[0], run[-1] + 1) for run in runs)


def assert_removal_matches_reference(spark, rows, window):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "kept_bytes", "start", "chunk"
    )
    result_rows = repeats.remove_repeats(docs_df, min_bytes=window).collect()
    actual = [
        (row.doc_id, row.kept_bytes, tuple(map(tuple, row.removed_spans)))
        for row in result_rows
    ]
    assert Counter(actual) == Counter(reference_removal(rows, window))
    assert_input_columns_preserved(result_rows)


def generate_near_duplicates(n_docs, n_words):
    rng = random.Random(2)
    for _ in range(n_docs):
        yield " ".join(
            generate_text(rng.random(), 1) if rng.random() < 0.04 else w
            for w in generate_text(9, n_words).split()
        )


@given(SYMBOLS)
def test_suffix_and_lcp_arrays_match_brute_force(symbols):
    suffix_array, lcp = build_enhanced_suffix_array(np.array(symbols))
    assert suffix_array.tolist() == sorted(
        range(len(symbols)), key=lambda pos: symbols[pos:]
    )
    assert lcp.tolist() == [
        len(commonprefix([symbols[a:], symbols[b:]])) for a, b in pairwise(suffix_array)
    ] + [0]


@given(SYMBOLS, st.integers(1, 4))
def test_finds_all_occurrences_of_every_maximal_repeat(symbols, min_length):
    occurrences = defaultdict(set)
    for pos in range(len(symbols)):
        for end in range(pos + min_length, len(symbols)):
            occurrences[tuple(symbols[pos:end])].add(pos)
    expected = [
        (len(repeat), sorted(starts))
        for repeat, starts in occurrences.items()
        if all(
            len({symbols[pos + offset] for pos in starts}) > 1
            for offset in (-1, len(repeat))
        )
    ]
    starts, intervals = find_maximal_repeats(np.array(symbols), min_length)
    assert sorted(
        (length, sorted(starts[first:end])) for length, first, end in intervals
    ) == sorted(expected)


def test_removal_matches_brute_force_on_edge_cases_and_duplicates(spark):
    shared = generate_text(1, 40)
    long_text = generate_text(2, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        shared,
        f"<{shared[:49]}>",
        f"[{shared[:50]}]",
        shared[:30],
        shared[30:60],
        shared,
    ]
    texts += [
        generate_text(3, 20) * 3,
        long_text,
        long_text.replace("kaka ", "é "),
        "a" * 40_000,
        "b" + "a" * 70_000,
    ]
    texts += [
        "é" * 24 + "xé",
        "é" * 24 + "xè",
        "\0" * 49,
        "\0" * 60,
        "\0" * 50,
        *generate_near_duplicates(20, 150),
    ]
    rows = [
        *enumerate(texts),
        (None, shared),
        (-5, shared[100:]),
        (14, shared),
        (14, generate_text(4, 40)),
        (14, generate_text(4, 30)),
    ]
    assert_removal_matches_reference(spark, rows, 50)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("window", [1, 9, 50])
def test_splitting_oversized_shards_preserves_result(
    spark, monkeypatch, settings, window
):
    monkeypatch.setattr(repeats, "PART_BYTES", 600)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "40"})
    assert_removal_matches_reference(
        spark,
        list(enumerate([*generate_near_duplicates(90, 60), "ab" * 900, "ba" * 700])),
        window,
    )


def test_repeat_group_lists_all_occurrences(spark):
    passage = generate_text(1, 30)
    rows = [
        (3, f"1{passage}2"),
        (1, f"33{passage}4{passage}"),
        (2, f"{passage}5"),
        (4, generate_text(5, 20) * 2),
    ]
    digest = hashlib.sha256(passage.encode()).hexdigest()
    occurrences = [(1, 2), (1, len(passage) + 3), (2, 0), (3, 1)]
    groups_df = repeats.find_repeat_groups(make_documents_df(spark, rows))
    assert sorted(collect_rows(groups_df)) == [
        (digest, len(passage), *occurrence) for occurrence in occurrences
    ]
