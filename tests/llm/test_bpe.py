"""Tests for the backtracking BPE encoder, using tiktoken's pairwise merging as the reference."""

import hashlib

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from adtally.llm.bpe import (
    BpeEncoder,
    Vocabulary,
    decode_tokens,
    encode_and_decode,
    encode_texts,
)
from adtally.llm.queries import bpe_round_trip, load_multilingual_vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    write_tables,
)
from tests.support import physical_plan

BYTE_VOCABULARY = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return load_multilingual_vocabulary()


@pytest.fixture(scope="module")
def encoders(vocabulary):
    return make_backtracking_encoder(vocabulary), merging(vocabulary)


def make_backtracking_encoder(vocabulary):
    encoder = BpeEncoder(vocabulary.ranks, vocabulary.pattern)
    return lambda text: encoder.encode(pa.array([text]))[0].as_py()


def merging(vocabulary):
    options = {
        "pat_str": vocabulary.pattern,
        "mergeable_ranks": vocabulary.ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **options).encode_ordinary


@settings(max_examples=300, deadline=None)
@given(
    st.text(
        st.characters(exclude_categories=["Cs", "Cn"])
        | st.sampled_from(" \n'stheingé1.")
    )
)
def test_matches_tiktoken_on_arbitrary_text(encoders, text):
    encode, reference_encode = encoders
    assert encode(text) == reference_encode(text)


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", max_size=40),
)
def test_matches_tiktoken_with_arbitrary_ranks(tokens, text):
    custom_vocab = Vocabulary(
        BYTE_VOCABULARY | {token.encode(): 256 + n for n, token in enumerate(tokens)},
        r"\S+",
    )
    assert make_backtracking_encoder(custom_vocab)(text) == merging(custom_vocab)(text)


@pytest.mark.parametrize(
    "unit", ["a", "ab", "=", "汉", generate_text(1, 50).replace(" ", "")]
)
def test_matches_tiktoken_on_very_long_word(encoders, unit):
    encode, reference_encode = encoders
    text = unit * (30_001 // len(unit))
    assert encode(text) == reference_encode(text)


def test_round_trips_edge_cases_and_duplicates(spark, vocabulary, encoders):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(2, 60_000)]),
        (None, "no id"),
        (4, "one"),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows).coalesce(2), "token_ids", "decoded"
    )
    result_df = decode_tokens(encode_texts(docs_df, vocabulary), vocabulary)
    assert "Exchange" not in physical_plan(result_df)
    result_rows = result_df.collect()
    assert [(row.doc_id, row.text) for row in result_rows] == rows
    assert [row.token_ids for row in result_rows] == [
        encoders[1](text or "") for _, text in rows
    ]
    assert [row.decoded for row in result_rows] == [
        (text or "").encode() for _, text in rows
    ]
    assert_input_columns_preserved(result_rows)
    assert encode_and_decode(docs_df, vocabulary).collect() == result_rows


def test_query_hashes_comma_separated_token_ids(spark, tmp_path, encoders):
    data_dir = write_tables(
        tmp_path,
        documents=[(n, text, None, None, 0) for n, text in enumerate(EDGE_CASE_TEXTS)],
    )
    joined_ids = [
        ",".join(map(str, encoders[1](text or ""))) for text in EDGE_CASE_TEXTS
    ]
    result_rows = sorted(bpe_round_trip(spark, data_dir).collect())
    assert [row.ids_sha256 for row in result_rows] == [
        hashlib.sha256(text.encode()).hexdigest() for text in joined_ids
    ]


def test_unknown_or_null_token_ids_decode_to_null(spark):
    token_ids_df = spark.createDataFrame(
        [([104, 105],), ([],), (None,), ([104, 999],), ([None],)],
        "token_ids array<int>",
    )
    decoded_rows = decode_tokens(
        token_ids_df.coalesce(1), Vocabulary(BYTE_VOCABULARY)
    ).collect()
    assert [row.decoded for row in decoded_rows] == [b"hi", b"", None, None, None]


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})
