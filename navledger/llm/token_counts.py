"""Token counting for unigram tokenizers, without building the token sequence.

An Aho-Corasick automaton yields a word's vocabulary matches in order of end position. A Viterbi
pass then tracks only the best score and its piece count, with no backpointers.

Segmentation follows the unigram model (Kudo, 2018). Ties go to the path with the longer last
piece. An out-of-vocabulary character scores ten below the lowest-scoring piece. With byte
fallback it counts as one token per UTF-8 byte; otherwise, a run of such characters counts as one
token. Scores are summed in double precision.
"""

from collections.abc import Callable
from math import inf
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from sentencepiece import SentencePieceProcessor

from navledger.llm.arrays import lengths_to_offsets
from navledger.llm.texts import (
    BoundedCache,
    split_at_starts,
    map_texts,
    cache_per_worker,
    utf8_bytes,
)

SPACE_MARKER = "▁"
UNKNOWN_PENALTY = 10.0

_MAX_CACHED_BYTES = 7 << 20


class _PieceCounter:
    """Counts the pieces of normalised texts on one worker."""

    def __init__(self, scores: dict[str, float], byte_fallback: bool):
        self.byte_fallback = byte_fallback
        self.characters = {piece for piece in scores if len(piece) == 1}
        self.unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self.words_stand_alone = SPACE_MARKER in self.characters and not any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in scores
        )
        self.automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self.automaton.add_word(piece, (len(piece), score, 1))
        self.automaton.make_automaton()
        self.count = BoundedCache(self._count, _MAX_CACHED_BYTES)

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, offsets = utf8_bytes(texts)
        padded = np.pad(data, 3)
        marker = SPACE_MARKER.encode()
        is_space = (
            (padded[:-3] == marker[0])
            & (padded[1:-2] == marker[1])
            & (padded[2:-1] == marker[2])
        )
        # If no piece can span the start of a run of spaces, every segmentation splits there.
        words = split_at_starts(
            data, offsets, is_space[3:] & ~is_space[:-3] & self.words_stand_alone
        )
        counts = np.fromiter(map(self.count.__getitem__, words.distinct()), np.int64)
        return pa.array(
            np.diff(lengths_to_offsets(counts[words.numbers])[words.bounds])
        )

    def _count(self, word_bytes: bytes) -> int:
        word = word_bytes.decode()
        matches = self.automaton.iter(word)
        if not self.characters.issuperset(word):
            matches = sorted(
                [*matches, *self._unknown(word)], key=lambda match: match[0]
            )

        # Both lists are indexed by inclusive end position; the extra entry at -1 is the start state.
        best_scores = [-inf] * len(word) + [0.0]
        piece_counts = [0] * (len(word) + 1)
        last_unknown = None
        # Matches with the same end position arrive longest first, so ties keep the longer piece.
        for end, (length, score, n_pieces) in matches:
            score += best_scores[end - length]
            if score > best_scores[end]:
                if not n_pieces:
                    n_pieces = last_unknown != end - 1
                    last_unknown = end
                best_scores[end], piece_counts[end] = (
                    score,
                    piece_counts[end - length] + n_pieces,
                )
        return piece_counts[-2]

    def _unknown(self, word: str) -> list[tuple]:
        """Return matches for unknown characters. A piece count of 0 makes a run count as one."""
        return [
            (
                index,
                (
                    1,
                    self.unknown_score,
                    len(character.encode()) if self.byte_fallback else 0,
                ),
            )
            for index, character in enumerate(word)
            if character not in self.characters
        ]


def count_pieces(
    spark: SparkSession,
    text: Column | str,
    scores: dict[str, float],
    byte_fallback: bool = False,
) -> Column:
    """Count the pieces in the best segmentation of a normalised text, given their log scores."""
    return map_texts(
        text, "bigint", cache_per_worker(spark, _PieceCounter, scores, byte_fallback)
    )


def count_tokens(spark: SparkSession, text: Column | str, model_path: str) -> Column:
    """Count tokens using the normaliser, pieces and scores of a SentencePiece ``.model`` file.

    The model is broadcast and treated as a unigram vocabulary regardless of how it was trained.
    Null and empty texts have zero tokens, and control pieces never match.
    """
    get_counter = cache_per_worker(
        spark, _make_token_counter, Path(model_path).read_bytes()
    )
    return map_texts(text, "bigint", get_counter)


def _make_token_counter(model: bytes) -> Callable[[pa.Array], pa.Array]:
    processor = SentencePieceProcessor(model_proto=model)
    piece_ids = range(processor.get_piece_size())
    special_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
        processor.is_byte,
    )
    normal_ids = [
        piece_id
        for piece_id in piece_ids
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = {
        processor.id_to_piece(piece_id): processor.get_score(piece_id)
        for piece_id in normal_ids
    }
    counter = _PieceCounter(
        scores, byte_fallback=any(map(processor.is_byte, piece_ids))
    )
    return lambda texts: counter(
        pa.array(map(processor.normalize, texts.to_pylist()), texts.type)
    )
