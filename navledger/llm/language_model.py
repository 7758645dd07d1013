"""Score texts with an n-gram model backed by a log-frequency Bloom filter.

All n-grams in the training texts are counted without pruning, and the filter is sized to fit them.
The model also stores exact token counts for a unigram baseline.

A model within the size limit is broadcast, so scoring needs no shuffle. A larger model stays
sharded, and lookups are shuffled to the shards instead. Both paths read the same filter bits.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from navledger.llm.arrays import lengths_to_offsets, from_lists, to_list_array
from navledger.llm.bloom import build_shard, probe_levels, estimate_counts
from navledger.llm.documents import sanitize_text
from navledger.llm.ngrams import Ngrams, ngram_keys
from navledger.llm.texts import SLICE_BYTES, slice_text_batches
from navledger.session import materialize

ORDER = 2
TEXT_BYTES_PER_SHARD = 4 << 20
MAX_BROADCAST_BYTES = 256 << 20

# A context seen c times has weight MAX_WEIGHT * c / (c + HALF_WEIGHT_COUNT). The remaining weight
# goes to the next lower-order context (Jelinek-Mercer interpolation).
MAX_WEIGHT = 0.5
HALF_WEIGHT_COUNT = 50

_KEYS_AT_ONCE = 1 << 20
_KEYS = "shard BIGINT, words ARRAY<BIGINT>, longer ARRAY<INT>"
_COUNTED = f"{_KEYS}, word_counts ARRAY<INT>, longer_counts ARRAY<INT>"
_FOUND = "exact ARRAY<BIGINT>, word_levels ARRAY<TINYINT>, longer_levels ARRAY<TINYINT>"
_SHARDS = "shard BIGINT, bits BINARY, words BINARY, counts BINARY, tokens BIGINT"
_SCORES = (
    "doc_id BIGINT, n_tokens BIGINT, n_known BIGINT, base_score DOUBLE, score DOUBLE"
)


class CorpusStats(NamedTuple):
    """A model's n-gram ``order`` and its training text count, token count and vocabulary size."""

    order: int
    texts: int
    tokens: int
    vocabulary: int


@dataclass(frozen=True)
class NgramModel:
    """An n-gram model materialized as one row per shard, with its ``size`` in bytes."""

    shards: DataFrame
    n_shards: int
    size: int
    totals: CorpusStats


def _count_texts_and_bytes(texts: DataFrame) -> tuple[int, int]:
    return texts.agg(
        count("*"), coalesce(F.sum(octet_length("text") + 1), lit(1))
    ).first()


def train_model(
    docs: DataFrame, order: int = ORDER, shard_bytes: int = TEXT_BYTES_PER_SHARD
) -> NgramModel:
    """Count all n-grams of up to ``order`` tokens, with one shard per ``shard_bytes`` of text.

    Counts are pre-aggregated per text slice, so a frequent n-gram shuffles only one entry per
    slice. Rows are not deduplicated. A model trained on no texts gives every token probability 1.
    """
    texts = docs.select(sanitize_text().alias("text"))
    n_texts, n_bytes = _count_texts_and_bytes(texts)
    n_shards = ceil(n_bytes / shard_bytes)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            yield Ngrams(batch["text"], order, n_shards).rows_by_shard()

    shard_ids = docs.sparkSession.range(n_shards).withColumnRenamed("id", "shard")
    shards = (
        texts.mapInArrow(count_ngrams, _COUNTED)
        .unionByName(shard_ids, allowMissingColumns=True)
        .groupBy("shard")
        .applyInArrow(_build_model_shard, _SHARDS)
    )
    shards = materialize(shards, "ngram-filter")
    size, n_tokens, word_bytes = shards.agg(
        F.sum(length("bits") + 2 * length("words")),
        F.sum("tokens"),
        F.sum(length("words")),
    ).first()
    return NgramModel(
        shards, n_shards, size, CorpusStats(order, n_texts, n_tokens, word_bytes // 8)
    )


def _build_model_shard(
    group: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shard = group[0].as_py()
    empty = (np.empty(0, np.uint64), np.empty(0, np.int64))
    words, longer, n_pending = [empty], [empty], 0
    for batch in batches:
        words.append(
            (
                _flatten_lists(batch["words"]).view(np.uint64),
                _flatten_lists(batch["word_counts"]),
            )
        )
        longer.append(
            (
                ngram_keys(shard, _flatten_lists(batch["longer"])),
                _flatten_lists(batch["longer_counts"]),
            )
        )
        n_pending += len(words[-1][0]) + len(longer[-1][0])
        if n_pending > _KEYS_AT_ONCE:
            words = [_merge_counts(words)]
            longer = [_merge_counts(longer)]
            n_pending = 0
    (word_keys, word_counts), (longer_keys, longer_counts) = _merge_counts(
        words
    ), _merge_counts(longer)
    bits = build_shard(
        np.append(word_keys, longer_keys), np.append(word_counts, longer_counts)
    )
    yield pa.record_batch(
        {
            "shard": [shard],
            "bits": [bits],
            "words": [word_keys.tobytes()],
            "counts": [word_counts.tobytes()],
            "tokens": [int(word_counts.sum())],
        }
    )


def _flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return from_lists(lists)[0].to_numpy()


def _merge_counts(
    parts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*parts, strict=True))
    keys, inverse = np.unique(keys, return_inverse=True)
    return keys, np.bincount(inverse, counts).astype(np.int64)


def _pack_shards(shards: Iterable) -> dict:
    """Concatenate consecutive shards, using plain types that any executor can deserialize."""
    packed = {name: bytearray() for name in ("bits", "words", "counts")}
    sizes = []
    for shard in shards:
        sizes.append(len(shard["bits"]))
        for name, buffer in packed.items():
            buffer += shard[name]
    return packed | {"bounds": lengths_to_offsets(sizes)}


def _lookup_levels(packed: dict, shards: np.ndarray, keys: np.ndarray) -> np.ndarray:
    bounds = packed["bounds"]
    return probe_levels(packed["bits"], bounds[shards], np.diff(bounds)[shards], keys)


def _lookup_exact_counts(packed: dict, keys: np.ndarray) -> np.ndarray:
    words = np.frombuffer(packed["words"], np.uint64)
    counts = np.zeros(len(keys), np.int64)
    indices = np.searchsorted(words, keys)
    is_known = np.searchsorted(words, keys, "right") > indices
    counts[is_known] = np.frombuffer(packed["counts"], np.int64)[indices[is_known]]
    return counts


def _compute_scores(
    doc_ids: pa.Array,
    ngrams: Ngrams,
    stats: CorpusStats,
    exact: np.ndarray,
    word_levels: np.ndarray,
    longer_levels: np.ndarray,
) -> pa.RecordBatch:
    word_indices, longer_indices = ngrams.slots()
    denominator = stats.tokens + stats.vocabulary + 1
    ngram_counts = np.minimum(estimate_counts(word_levels), stats.tokens)[word_indices]
    probability = (ngram_counts + 1) / denominator
    for estimates in estimate_counts(longer_levels)[longer_indices]:
        context_counts = ngrams.before(ngram_counts, stats.texts)
        # An n-gram is no more frequent than its prefix or suffix, which corrects many false positives.
        ngram_counts = np.minimum(estimates, np.minimum(context_counts, ngram_counts))
        unit_weight = MAX_WEIGHT / (context_counts + HALF_WEIGHT_COUNT)
        probability = (
            unit_weight * ngram_counts
            + (1 - unit_weight * context_counts) * probability
        )

    counts = exact[word_indices]
    starts = ngrams.bounds[:-1]
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "n_tokens": np.diff(ngrams.bounds),
            "n_known": np.add.reduceat(counts > 0, starts, dtype=np.int64),
            "base_score": np.add.reduceat(np.log10((counts + 1) / denominator), starts),
            "score": np.add.reduceat(np.log10(probability), starts),
        }
    )


def score_documents(
    docs: DataFrame, model: NgramModel, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Compute each document's ``score``, the log10 probability of its text under the model.

    ``base_score`` is the log10 probability under exact unigram counts with add-one smoothing.
    ``n_known`` of the text's ``n_tokens`` were seen in training. An empty text has a single
    end-of-text token.
    """
    texts = docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    if model.size > max_broadcast_bytes:
        return _score_with_shuffle(texts, model)
    sorted_shards = sorted(
        model.shards.toLocalIterator(), key=lambda shard: -shard["shard"]
    )
    packed = _pack_shards(sorted_shards.pop() for _ in range(model.n_shards))
    broadcast_model = docs.sparkSession.sparkContext.broadcast(packed)
    n_shards, stats = model.n_shards, model.totals

    def score_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            ngrams = Ngrams(batch["text"], stats.order, n_shards)
            key_sets = ngrams.words, ngrams.longer
            levels = [
                _lookup_levels(broadcast_model.value, keys.shards, keys.values)
                for keys in key_sets
            ]
            exact = _lookup_exact_counts(broadcast_model.value, ngrams.words.values)
            yield _compute_scores(batch["doc_id"], ngrams, stats, exact, *levels)

    return texts.mapInArrow(score_slices, _SCORES)


def _score_with_shuffle(texts: DataFrame, model: NgramModel) -> DataFrame:
    """Score texts in hash-partitioned blocks, looking up each block's distinct n-grams by shard.

    Rows are hashed on id and text, so duplicate texts spread across blocks if their ids differ.
    """
    n_shards, stats = model.n_shards, model.totals
    n_blocks = ceil(_count_texts_and_bytes(texts)[1] / SLICE_BYTES)
    # Replicate shards to spread the lookups when the input is much larger than the training set.
    n_replicas = ceil(n_blocks * SLICE_BYTES / (2 * n_shards * TEXT_BYTES_PER_SHARD))

    def extract_ngrams(block: pa.Table) -> Ngrams:
        return Ngrams(block["text"].combine_chunks(), stats.order, n_shards)

    def build_requests(block: pa.Table) -> pa.Table:
        requests = pa.table(extract_ngrams(block).rows_by_shard()).select(
            ["shard", "words", "longer"]
        )
        return requests.append_column(
            "block", pa.repeat(block["block"][0], len(requests))
        )

    def probe_shard(requests: pa.Table, shard: pa.Table) -> pa.Table:
        packed = _pack_shards(shard.to_pylist())
        (words, word_bounds), (longer, bounds) = map(from_lists, requests.columns[1:3])
        words = words.to_numpy().view(np.uint64)
        longer = ngram_keys(shard["shard"][0].as_py(), longer.to_numpy())
        levels = [
            _lookup_levels(packed, np.zeros(len(keys), np.int64), keys)
            for keys in (words, longer)
        ]
        return pa.table(
            {
                "block": requests["block"],
                "shard": requests["shard"],
                "exact": to_list_array(
                    _lookup_exact_counts(packed, words), word_bounds
                ),
                "word_levels": to_list_array(levels[0], word_bounds),
                "longer_levels": to_list_array(levels[1], bounds),
            }
        )

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        lookups = map(
            _flatten_lists,
            responses.sort_by("shard").drop_columns(["block", "shard"]).columns,
        )
        return pa.table(
            _compute_scores(
                block["doc_id"].combine_chunks(), extract_ngrams(block), stats, *lookups
            )
        )

    block_id = pmod(xxhash64("doc_id", "text"), lit(n_blocks))
    blocks = texts.withColumn("block", block_id).groupBy("block")
    replica_ids = explode(sequence(lit(0).cast("bigint"), lit(n_replicas - 1)))
    responses = (
        blocks.applyInArrow(build_requests, f"{_KEYS}, block BIGINT")
        .withColumn("copy", col("block") % n_replicas)
        .groupBy("shard", "copy")
        .cogroup(model.shards.withColumn("copy", replica_ids).groupBy("shard", "copy"))
        .applyInArrow(probe_shard, f"block BIGINT, shard BIGINT, {_FOUND}")
    )
    return blocks.cogroup(responses.groupBy("block")).applyInArrow(score_block, _SCORES)
