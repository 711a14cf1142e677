"""Tests for SimHash fingerprints and near-duplicate groups against an all-pairs Python reference."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from adtally.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import row_multiset, make_df, collect_rows


def reference_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [words[pos : pos + 3] for pos in range(max(len(words) - 2, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def pairs_within_hamming_distance(fingerprints, distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_masks_cover_all_bit_flips_within_distance_at_every_depth(distance):
    fixed_mask = 0
    while (
        len(free_bits := [bit for bit in range(64) if not fixed_mask >> bit & 1])
        > distance
    ):
        masks = covering_masks(fixed_mask, distance)
        assert all(mask & fixed_mask == fixed_mask != mask for mask in masks)
        for flipped_bits in combinations(free_bits, distance):
            assert any(
                not mask & sum(1 << bit for bit in flipped_bits) for mask in masks
            )
        fixed_mask = masks[-1]


@pytest.mark.usefixtures("as_if_large")
def test_splitting_oversized_buckets_preserves_connected_components(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rng = random.Random(5)
    free_bits = [bit for bit in range(63) if not covering_masks(0, 2)[0] >> bit & 1]
    fingerprints = {
        -1 ^ sum(1 << bit for bit in rng.sample(free_bits, rng.randint(3, 6)))
        for _ in range(600)
    }
    fingerprints_df = make_df(
        spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint bigint"
    )
    edges = collect_rows(build_fingerprint_edges(fingerprints_df, 2, bucket_limit=8))
    expected = reference_components(
        fingerprints, pairs_within_hamming_distance(fingerprints, 2)
    )
    assert 20 < len(set(expected.values())) < 500
    assert reference_components(fingerprints, edges) == expected


def test_groups_match_brute_force_on_edit_chains_and_edge_cases(spark):
    rng = random.Random(1)
    words = generate_text(1, 400).split()
    texts = [*EDGE_CASE_TEXTS, "two words", "a b c d"]
    for _ in range(60):
        words[rng.randrange(400)] = "edit"
        texts.append(" ".join(words))
    rows = [*enumerate([*texts, generate_text(2, 30_000)]), (None, "one"), (4, "one")]
    fingerprints = {text: reference_fingerprint(text) for _, text in rows}
    groups = reference_components(
        fingerprints.values(),
        pairs_within_hamming_distance(set(fingerprints.values()), 2),
    )
    assert max(map(len, groups.values())) > 2

    def min_doc_id_in_group(text):
        return min(
            n
            for n, other in rows
            if n is not None and fingerprints[other] in groups[fingerprints[text]]
        )

    result_df = find_near_duplicate_groups(
        with_conflicting_columns(
            make_documents_df(spark, rows), "fingerprint", "hashes"
        )
    )
    assert row_multiset(result_df) == Counter(
        (n, f"{fingerprints[text]:016x}", min_doc_id_in_group(text)) for n, text in rows
    )


@pytest.mark.usefixtures("as_if_large")
def test_deduplicates_large_group_to_one_document(spark):
    rows = [(n, generate_text(max(n, 300), 30)) for n in range(320)] + [
        (None, generate_text(300, 30)),
        (400, None),
        (401, ""),
    ]
    result_rows = drop_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, rows))
    ).collect()
    assert sorted(row.doc_id for row in result_rows) == [0, *range(301, 320), 400]
    assert_input_columns_preserved(result_rows)
