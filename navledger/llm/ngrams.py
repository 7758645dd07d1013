"""Extract tokens and n-grams from a slice of texts as hash keys partitioned by shard.

Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended. A
token's key is a 64-bit hash, wide enough for exact counting. Higher-order n-grams are only stored
in a Bloom filter, whose false positives far outnumber 32-bit hash collisions within a shard. Their
key is therefore the shard id plus a 32-bit fingerprint, and only the fingerprint is shuffled.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from navledger.llm.arrays import mix64, to_list_array
from navledger.llm.texts import NON_SPACE, split_words

_END, _START = np.uint64(1), np.uint64(2)


class KeyCounts(NamedTuple):
    """Sorted distinct keys with their ``shards`` and ``counts``. Key order is also shard order."""

    values: np.ndarray
    shards: np.ndarray
    counts: np.ndarray

    def by_shard(self, column: np.ndarray, shards: np.ndarray) -> pa.ListArray:
        """Group per-key values into one list per shard; ``shards`` must be sorted and cover all keys."""
        return to_list_array(
            column, np.append(np.searchsorted(self.shards, shards), len(column))
        )


class Ngrams:
    """Distinct unigrams (``words``) and higher-order n-grams (``longer``) of up to ``order`` tokens.

    The tokens of text ``i`` span offsets ``bounds[i]`` to ``bounds[i + 1]``.
    """

    def __init__(self, texts: pa.Array, order: int, n_shards: int):
        def assign_shards(hashes: np.ndarray) -> np.ndarray:
            return (hashes >> 32) * np.uint64(n_shards) >> 32

        tokenized = split_words(texts, NON_SPACE)
        self.bounds = tokenized.bounds + np.arange(len(tokenized.bounds))
        self._tokens = hashes = np.insert(
            tokenized.hashes(), tokenized.bounds[1:], _END
        )
        self._longer = np.empty((order - 1, len(hashes)), np.uint64)
        for keys in self._longer:
            hashes = mix64(mix64(self.before(hashes, _START)) + self._tokens)
            keys[:] = ngram_keys(assign_shards(hashes), hashes)

        words, counts = np.unique(self._tokens, return_counts=True)
        self.words = KeyCounts(words, assign_shards(words).view(np.int64), counts)
        longer, counts = np.unique(self._longer, return_counts=True)
        self.longer = KeyCounts(longer, (longer >> 32).view(np.int64), counts)

    def before(self, values: np.ndarray, fill_value) -> np.ndarray:
        """Lag ``values`` by one token within each text, using ``fill_value`` for the first token."""
        lagged = np.roll(values, 1)
        lagged[self.bounds[:-1]] = fill_value
        return lagged

    def slots(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's index in ``words`` and, for each higher order, the index in
        ``longer`` of the n-gram ending at each token."""
        return _find_key_indices(self._tokens, self.words), _find_key_indices(
            self._longer, self.longer
        )

    def rows_by_shard(self) -> pa.RecordBatch:
        """Return one row per non-empty shard, with lists of its keys and their counts."""
        words, longer = self.words, self.longer
        shards, _ = np.unique(
            np.concatenate([words.shards, longer.shards]), return_counts=True
        )
        return pa.record_batch(
            {
                "shard": shards,
                "words": words.by_shard(words.values.view(np.int64), shards),
                "longer": longer.by_shard(longer.values.astype(np.int32), shards),
                "word_counts": words.by_shard(words.counts.astype(np.int32), shards),
                "longer_counts": longer.by_shard(
                    longer.counts.astype(np.int32), shards
                ),
            }
        )


def ngram_keys(shard, fingerprints: np.ndarray) -> np.ndarray:
    """Build n-gram keys from the shard id and the low 32 bits of each hash."""
    return np.uint64(shard) << 32 | fingerprints.astype(np.uint32)


def _find_key_indices(occurrences: np.ndarray, keys: KeyCounts) -> np.ndarray:
    indices = np.empty(occurrences.size, np.int64)
    indices[np.argsort(occurrences, axis=None)] = np.repeat(
        np.arange(len(keys.counts)), keys.counts
    )
    return indices.reshape(occurrences.shape)
