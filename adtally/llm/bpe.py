"""Byte-level BPE encoding and decoding with a vocabulary of ranked byte strings.

Repeatedly merging the lowest-rank pair takes quadratic time on a long piece. This encoder produces
the same tokens in linear time using an invariant: a token sequence is a valid BPE encoding if and
only if re-encoding the bytes of each adjacent pair yields that same pair. It greedily picks the
longest token compatible with the previous one and backtracks when there is none. Each prefix has
exactly one valid encoding, so no token is tried twice at the same position.

Bytes are represented as Latin-1 characters because the Aho-Corasick automaton used for longest-prefix
matching operates on strings.
"""

import base64
import sys
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from adtally.llm.batches import (
    MAX_CACHE_ENTRIES,
    ArrayFunction,
    BoundedCache,
    map_arrow_batches,
    list_offsets,
    limit_arrow_batch_size,
)
from adtally.llm.columns import null_to_empty
from adtally.operators.joins import unique_column_name

# Pre-tokenization pattern: contractions, words, numbers, punctuation and whitespace are encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MAX_VOCABULARY_BYTES = 32 * 2**20
NO_RANK = 2**31


@dataclass(frozen=True)
class Vocabulary:
    """A token-to-rank mapping and its pre-tokenization pattern. Ranks also serve as token ids."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        if sum(map(len, self.ranks)) > MAX_VOCABULARY_BYTES:
            raise ValueError("the vocabulary is too large to send to every task")

    @classmethod
    def from_rank_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a vocabulary from a local file with one base64-encoded token and its rank per line."""
        with open(path, "rb") as rank_file:
            entries = [line.split() for line in rank_file if line.strip()]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )


def encode_texts(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize the full ``text`` into a ``token_ids`` column, without special tokens.

    Null or empty text yields no tokens. Ties in merge rank go to the leftmost pair. Runtime is
    linear in text length, even for a single very long word. No shuffle is needed, duplicate rows
    are preserved, and an existing ``token_ids`` column is overwritten.
    """
    limit_arrow_batch_size(docs_df.sparkSession)
    ranks_bc = docs_df.sparkSession.sparkContext.broadcast(dict(vocabulary.ranks))
    pattern = vocabulary.pattern
    ids = map_arrow_batches(
        null_to_empty("text"),
        lambda: BpeEncoder(ranks_bc.value, pattern).encode,
        "array<int>",
    )
    return docs_df.withColumn("token_ids", ids)


def decode_tokens(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, overwriting it if present.

    An empty array yields empty bytes. A null array, or one with a null or unknown id, yields null.
    """
    limit_arrow_batch_size(encoded_df.sparkSession)
    ranks_bc = encoded_df.sparkSession.sparkContext.broadcast(dict(vocabulary.ranks))
    ids = col("token_ids").cast("array<int>")
    return encoded_df.withColumn(
        "decoded",
        map_arrow_batches(ids, lambda: BpeDecoder(ranks_bc.value).decode, "binary"),
    )


def encode_and_decode(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Combine :func:`encode_texts` and :func:`decode_tokens` in one UDF to use one Python worker per task."""
    limit_arrow_batch_size(docs_df.sparkSession)
    ranks_bc = docs_df.sparkSession.sparkContext.broadcast(dict(vocabulary.ranks))
    pattern = vocabulary.pattern

    def create_mapper() -> ArrayFunction:
        return partial(
            _round_trip, BpeEncoder(ranks_bc.value, pattern), BpeDecoder(ranks_bc.value)
        )

    temp_col = unique_column_name("round_trip", docs_df)
    result_struct = map_arrow_batches(
        null_to_empty("text"),
        create_mapper,
        "struct<token_ids: array<int>, decoded: binary>",
    )
    output_columns = {name: col(temp_col)[name] for name in ("token_ids", "decoded")}
    return (
        docs_df.withColumn(temp_col, result_struct)
        .withColumns(output_columns)
        .drop(temp_col)
    )


class BpeEncoder:
    """Per-task backtracking encoder with bounded caches for encoded pieces and token pair compatibility."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str):
        self._ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self._packed_id = {
            token: np.int32(rank).tobytes() for token, rank in self._ranks.items()
        }
        self._longest_token = max(map(len, ranks))
        self._find_pieces = partial(regex.compile(pattern).findall, concurrent=False)
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for token in self._ranks:
            self._automaton.add_word(token)
        self._automaton.make_automaton()
        self._packed_ids = BoundedCache(self._encode_piece)
        self._tokens_starting = BoundedCache(self._leading_tokens)
        self._may_follow = BoundedCache(
            lambda left: BoundedCache(partial(self._stay_apart, left))
        )
        self._pairs_known = 0

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        get_packed_ids = self._packed_ids.__getitem__
        packed = [
            b"".join(map(get_packed_ids, self._find_pieces(text)))
            for text in texts.to_pylist()
        ]
        ids = np.frombuffer(b"".join(packed), np.int32)
        offsets = np.cumsum([0, *map(len, packed)]) // ids.itemsize
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def _encode_piece(self, piece: str) -> bytes:
        data = piece.encode().decode("latin-1")
        tokens = [data] if data in self._ranks else self._backtrack(data)
        return b"".join(map(self._packed_id.__getitem__, tokens))

    def _backtrack(self, data: str) -> list[str]:
        pair_cache = self._may_follow
        prefix_cache = self._tokens_starting
        longest_prefix = self._automaton.longest_prefix
        max_token_length = self._longest_token
        # For each selected token, the stack holds the shorter candidates to try when backtracking.
        tokens, candidate_stack, offset = [""], [], 0
        candidates = iter(prefix_cache[data[: longest_prefix(data[:max_token_length])]])
        while True:
            is_compatible = pair_cache[tokens[-1]]
            for token in candidates:
                if is_compatible[token]:
                    break
            else:
                offset -= len(tokens.pop())
                candidates = candidate_stack.pop()
                continue
            tokens.append(token)
            offset += len(token)
            if not (lookahead := data[offset : offset + max_token_length]):
                return tokens[1:]
            candidate_stack.append(candidates)
            candidates = iter(prefix_cache[lookahead[: longest_prefix(lookahead)]])

    def _leading_tokens(self, match: str) -> tuple[str, ...]:
        """Return the tokens that are prefixes of ``match``, longest first."""
        lengths = [
            length
            for end_index, length in self._automaton.iter(match)
            if length == end_index + 1
        ]
        return tuple(sys.intern(match[:length]) for length in reversed(lengths))

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether BPE-encoding ``left + right`` yields the same tokens. ``left`` may be empty."""
        self._pairs_known += 1
        if self._pairs_known % MAX_CACHE_ENTRIES == 0:
            self._may_follow.clear()
        parts = list(left + right)
        get_rank = self._ranks.get
        ranks = [get_rank(first + second, NO_RANK) for first, second in pairwise(parts)]
        while ranks and (min_rank := min(ranks)) != NO_RANK:
            index = ranks.index(min_rank)
            parts[index] += parts.pop(index + 1)
            del ranks[index]
            if index > 0:
                ranks[index - 1] = get_rank(parts[index - 1] + parts[index], NO_RANK)
            if index < len(ranks):
                ranks[index] = get_rank(parts[index] + parts[index + 1], NO_RANK)
        return parts == ([left, right] if left else [right])


class BpeDecoder:
    """Per-task decoder backed by a lookup table from token ids to bytes."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._tokens = pa.array(ranks.keys(), pa.binary())
        self._ids = pa.array(ranks.values(), pa.int32())

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        tokens = self._tokens.take(pc.index_in(id_lists.flatten(), self._ids))
        token_lists = pa.ListArray.from_arrays(
            list_offsets(id_lists), tokens, mask=id_lists.is_null()
        )
        return pc.binary_join(token_lists, pa.scalar(b"", pa.binary()))


def _round_trip(
    encoder: BpeEncoder, decoder: BpeDecoder, texts: pa.Array
) -> pa.StructArray:
    ids = encoder.encode(texts)
    return pa.StructArray.from_arrays(
        [ids, decoder.decode(ids)], ["token_ids", "decoded"]
    )
