"""Byte-level BPE codec with a backtracking encoder.

A token sequence equals the result of rank-based merging if and only if every adjacent pair equals
the result of merging that pair's bytes. The encoder therefore takes the longest token matched by
an Aho-Corasick automaton at each position and backtracks to shorter ones until adjacent tokens
are compatible. Each prefix has a unique encoding, so failed positions are never retried and the
runtime is linear in the text length. Token ids match those of the tiktoken library.
"""

import base64
import re
import sys
from array import array
from collections.abc import Iterator
from functools import cache, partial
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from navledger.llm.arrays import from_lists, to_list_array
from navledger.llm.texts import BoundedCache, split_at_starts, map_texts, utf8_bytes

# Pre-tokenization pattern; L, N and S are placeholders for letters, numbers and whitespace.
SPLIT_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
# Characters with the Unicode White_Space property.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

_MAX_CACHED_BYTES = 5 << 20
_MAX_CACHED_PAIRS = 340_000
_NO_RANK = sys.maxsize


def read_ranks(path: str) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a ``.tiktoken`` file. Ranks are also the token ids."""
    lines = map(bytes.split, filter(bytes.strip, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


@cache
def _build_split_pattern() -> str:
    """Expand the character classes in ``SPLIT_PATTERN`` using Arrow's Unicode tables, which have
    the same Unicode version as tiktoken's."""
    code_points = np.delete(np.arange(sys.maxunicode + 1), np.s_[0xD800:0xE000])
    characters = pa.array(code_points.astype("<u4").view("<U1"))

    def to_char_class(is_member: pa.Array) -> str:
        members = code_points[is_member.to_numpy(zero_copy_only=False)]
        runs = np.split(members, np.flatnonzero(np.diff(members) > 1) + 1)
        return "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs)

    letters = pc.utf8_is_alpha(characters)
    numbers = pc.utf8_is_numeric(characters)
    return SPLIT_PATTERN.format(
        L=to_char_class(letters), N=to_char_class(numbers), S=WHITE_SPACE
    )


class _Encoder:
    """Per-task BPE encoder. Stores bytes as Latin-1 strings so the automaton can search them."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        self.ranks = {
            sys.intern(token.decode("latin-1")): rank for token, rank in ranks.items()
        }
        self.split = re.compile(pattern).findall
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for token in self.ranks:
            self.automaton.add_word(token)
        self.automaton.make_automaton()
        self.max_length = max(map(len, self.ranks))
        self.first_token = BoundedCache(self._first_token, _MAX_CACHED_BYTES)
        self.compatible = BoundedCache(self._compatible, 2 * _MAX_CACHED_PAIRS)
        self.word_ids = BoundedCache(self._word_ids, _MAX_CACHED_BYTES)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        # Pre-tokenization always splits before a space adjacent to a visible character, and between
        # a letter and following punctuation. Splitting there yields words that repeat, so each
        # distinct word is encoded only once.
        data, offsets = utf8_bytes(texts)
        is_visible = np.pad((data > 0x20) & (data < 0x7F), 1)
        is_letter = np.pad((data | 0x20) - ord("a") < 26, 1)
        visible_in_same_text = is_visible[1:].copy()
        visible_in_same_text[offsets] = False
        at_space = (data == 0x20) & (is_visible[:-2] | visible_in_same_text[1:])
        words = split_at_starts(
            data, offsets, at_space | is_letter[:-2] & (is_visible & ~is_letter)[1:-1]
        )
        packed = pa.array(
            [*map(self.word_ids.__getitem__, words.distinct())], pa.large_binary()
        )
        id_bytes, byte_offsets = utf8_bytes(packed.take(words.numbers))
        return to_list_array(id_bytes.view(np.int32), byte_offsets[words.bounds] // 4)

    def _word_ids(self, word: bytes) -> bytes:
        tokens = []
        for piece in self.split(word.decode()):
            piece = piece.encode().decode("latin-1")
            tokens += (piece,) if piece in self.ranks else self._tokens(piece)
        return array("i", [self.ranks[token] for token in tokens]).tobytes()

    def _tokens(self, piece: str) -> list[str]:
        longest_prefix = self.automaton.longest_prefix
        first_token = self.first_token
        tokens, failed_positions, pos = [""], set(), 0
        while lookahead := piece[pos : pos + self.max_length]:
            token = first_token[lookahead[: longest_prefix(lookahead)]]
            while (
                pos + len(token) in failed_positions
                or not self.compatible[tokens[-1], token]
            ):
                while len(token) == 1:
                    failed_positions.add(pos)
                    token = tokens.pop()
                    pos -= len(token)
                token = first_token[token[:-1]]
            tokens.append(token)
            pos += len(token)
        return tokens[1:]

    def _first_token(self, prefix: str) -> str:
        """Return the longest token that ``prefix`` starts with."""
        while prefix not in self.ranks:
            prefix = prefix[:-1]
        return sys.intern(prefix)

    def _compatible(self, pair: tuple[str, str]) -> bool:
        """Check whether rank-based merging of a token pair's bytes reproduces the same pair.

        At the start of a piece, the first token is empty.
        """
        parts = list("".join(pair))
        while len(parts) > 1:
            ranks = [self.ranks.get(a + b, _NO_RANK) for a, b in zip(parts, parts[1:])]
            if min(ranks) == _NO_RANK:
                break
            pos = ranks.index(min(ranks))
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        return parts == [*filter(None, pair)]


class _Decoder:
    """Per-task BPE decoder."""

    def __init__(self, ranks: dict[bytes, int]):
        id_to_token = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
        )

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        ids, offsets = from_lists(id_lists)
        ids = ids.fill_null(-1).to_numpy()
        tokens = self.tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.tokens)))
        )
        joined = pc.binary_join(
            to_list_array(tokens, offsets), pa.scalar(b"", pa.large_binary())
        )
        return pc.if_else(id_lists.is_valid(), joined, None).cast(pa.binary())


class BytePairCodec:
    """Column functions for encoding and decoding with a BPE vocabulary.

    The vocabulary is broadcast, since its size is bounded by the vocabulary file. There are no
    special tokens, so special token strings are encoded as ordinary text.
    """

    def __init__(self, spark: SparkSession, ranks: dict[bytes, int]):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        broadcast_ranks = spark.sparkContext.broadcast(ranks)
        pattern = _build_split_pattern()
        self._encoder = lambda: _Encoder(broadcast_ranks.value, pattern)
        self._decoder = lambda: _Decoder(broadcast_ranks.value)

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids. Null or empty text returns an empty array."""
        return map_texts(text, "array<int>", self._encoder)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes; null if the array is null or has a null or unknown id."""
        make_decoder = self._decoder

        @arrow_udf("binary")
        def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(make_decoder(), batches)

        return decode_ids(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a text's token ``ids`` and their ``decoded`` bytes using a single Python UDF."""
        make_encoder = self._encoder
        make_decoder = self._decoder

        def encode_and_decode(
            encode: _Encoder, decode: _Decoder, texts: pa.Array
        ) -> pa.Array:
            ids = encode(texts)
            return pa.StructArray.from_arrays([ids, decode(ids)], ["ids", "decoded"])

        result_type = "ids array<int>, decoded binary"
        return map_texts(
            text,
            result_type,
            lambda: partial(encode_and_decode, make_encoder(), make_decoder()),
        )
