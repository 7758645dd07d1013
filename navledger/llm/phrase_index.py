"""A positional inverted index with phrase and proximity search.

The index is partitioned by document: each shard covers a few megabytes of text and has one posting
list per term. Even the most frequent term's list is therefore bounded by the shard's word count.
Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    inline,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    struct,
)

from navledger.llm.arrays import (
    lengths_to_offsets,
    from_lists,
    concat_ranges,
    chunk_by_size,
    to_list_array,
)
from navledger.llm.documents import lower_ascii, row_key, sanitize_text
from navledger.llm.texts import ALPHANUMERIC, split_words, slice_text_batches
from navledger.operators.joins import join_lookup
from navledger.session import materialize

SHARD_BYTES = 8 << 20
PHRASES_PER_BATCH = 100_000

_DOCUMENTS_SCHEMA = "ARRAY<STRUCT<doc_id BIGINT, text_hash BIGINT, n_words BIGINT>>"
INDEX_SCHEMA = f"shard BIGINT, term STRING, occurrences INT, gaps ARRAY<INT>, documents {_DOCUMENTS_SCHEMA}"
_PASSAGES_SCHEMA = "doc_id BIGINT, text_hash BIGINT, item_id {}, start BIGINT, end BIGINT, exact BOOLEAN"

# Sentinel term for the row that lists a shard's documents. Real terms are never empty.
_DIRECTORY_TERM = ""
_CANDIDATE_BATCH_SIZE = 1 << 20
# A posting is packed into one integer: term id * _TERM_STRIDE + position in the shard.
_TERM_STRIDE = 1 << 32


def tokenize_text(text: Column | str) -> Column:
    """Split text into words using the same tokenization as the index."""
    word_pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    return regexp_extract_all(lower_ascii(sanitize_text(text)), lit(word_pattern), 0)


def build_index(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Build and materialize an index of every word in every document, without a shuffle.

    Each row holds the number of ``occurrences`` of a ``term`` in a ``shard``, with their positions
    delta-encoded as ``gaps``. One extra row per shard lists its ``documents`` in order. The index
    can be saved like any other table and reused for new sets of phrases.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_shard = TaskContext.get().partitionId() << 32
        for shard, batch in enumerate(
            slice_text_batches(batches, shard_bytes), first_shard
        ):
            yield _index_shard(shard, batch)

    texts = docs.select(*row_key(), sanitize_text().alias("text"))
    return materialize(texts.mapInArrow(index_partition, INDEX_SCHEMA), "phrase-index")


def _index_shard(shard: int, docs: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(docs["text"], ALPHANUMERIC)
    postings = words.numbers.astype(np.int64) * _TERM_STRIDE + np.arange(
        len(words.numbers)
    )
    postings.sort()
    positions = (postings % _TERM_STRIDE).astype(np.int32)
    # The first row is the document directory, which has no postings.
    occurrences = np.bincount(words.numbers + 1, minlength=1).astype(np.int32)
    bounds = lengths_to_offsets(occurrences)
    gaps = np.diff(positions, prepend=np.int32(0))
    gaps[bounds[1:-1]] = positions[bounds[1:-1]]
    documents = pa.StructArray.from_arrays(
        [docs["doc_id"], docs["text_hash"], np.diff(words.bounds)],
        ["doc_id", "text_hash", "n_words"],
    )
    return pa.record_batch(
        {
            "shard": np.full(len(occurrences), shard),
            "term": pa.concat_arrays(
                [pa.array([_DIRECTORY_TERM]), words.vocabulary.cast(pa.string())]
            ),
            "occurrences": occurrences,
            "gaps": to_list_array(gaps, bounds),
            "documents": to_list_array(
                documents, np.append(0, np.full(len(occurrences), len(docs)))
            ),
        }
    )


def get_indexed_documents(index: DataFrame) -> DataFrame:
    """Return the ``doc_id``, ``text_hash`` and ``n_words`` of every indexed document."""
    return index.filter(col("term") == _DIRECTORY_TERM).select(inline("documents"))


def find_passages(
    index: DataFrame,
    phrases: DataFrame,
    slop: int = 0,
    batch_size: int = PHRASES_PER_BATCH,
) -> DataFrame:
    """Find the passages in the indexed documents that match each phrase's ``words``.

    A match contains the words in order, with at most ``slop`` intervening words in total, and is
    ``exact`` if it has none. Overlapping matches with the same ``exact`` flag and ``item_id`` are
    merged into one passage. Returns ``doc_id``, ``text_hash``, ``item_id``, ``exact`` and the
    zero-based word offsets ``start`` and ``end`` (exclusive). An empty phrase matches nothing.

    A phrase is routed only to shards that contain its rarest term. Each task handles one shard's
    posting lists and up to about ``batch_size`` phrases; passages are not merged across batches.
    """
    queries = phrases.select("item_id", "words").filter(F.size("words") > 0).distinct()
    queries = materialize(queries, "phrases")
    n_batches = max(1, ceil(queries.count() / batch_size))
    queries = queries.withColumn(
        "batch", pmod(F.hash("item_id", "words"), lit(n_batches))
    )
    query_terms = queries.withColumn("term", explode("words")).filter(
        col("term") != _DIRECTORY_TERM
    )

    terms = materialize(query_terms.select("term", "batch").distinct(), "phrase-terms")
    posting_lists = join_lookup(index, terms, ["term"])
    term_counts = posting_lists.groupBy("term", "batch").agg(
        F.sum("occurrences").alias("total")
    )
    frequency_key = struct(coalesce("total", lit(0)).alias("total"), "term")
    anchored = (
        join_lookup(
            query_terms,
            materialize(term_counts, "term-totals"),
            ["term", "batch"],
            "left",
        )
        .groupBy("batch", "item_id", "words")
        .agg(F.min(frequency_key).alias("rarest"))
        .filter(col("rarest.total") > 0)
        .select("batch", "item_id", "words", "rarest.term")
    )
    anchored = materialize(anchored, "anchored-phrases")
    probes = join_lookup(index.select("shard", "term"), anchored, ["term"]).select(
        col("shard").alias("to_shard"), "batch", "item_id", "words"
    )
    batch_ids = explode(sequence(lit(0), lit(n_batches - 1)))
    directories = index.filter(col("term") == _DIRECTORY_TERM).withColumn(
        "batch", batch_ids
    )
    return (
        posting_lists.unionByName(directories)
        .groupBy("shard", "batch")
        .cogroup(probes.groupBy("to_shard", "batch"))
        .applyInArrow(
            lambda shard, shard_queries: _search_shard(shard, shard_queries, slop),
            _PASSAGES_SCHEMA.format(queries.schema["item_id"].dataType.simpleString()),
        )
    )


class _Postings:
    """A shard's posting lists packed into one sorted array, with term ids in input order."""

    def __init__(self, gap_lists: pa.ChunkedArray):
        gaps, self.bounds = from_lists(gap_lists)
        self.lengths = np.diff(self.bounds)
        prefix_sums = lengths_to_offsets(gaps.to_numpy())
        shifts = (
            np.arange(len(self.lengths)) * _TERM_STRIDE - prefix_sums[self.bounds[:-1]]
        )
        sentinel = (len(self.lengths) + 1) * _TERM_STRIDE
        self.keys = np.append(
            prefix_sums[1:] + np.repeat(shifts, self.lengths), sentinel
        )

    def positions(self, terms: np.ndarray) -> np.ndarray:
        """Return the concatenated position lists of ``terms``."""
        return (
            self.keys[concat_ranges(self.bounds[terms], self.lengths[terms])]
            % _TERM_STRIDE
        )

    def next_position(self, terms: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Return each term's first position >= ``start``, or a value past the shard's end if none."""
        base_keys = terms * _TERM_STRIDE
        return self.keys[np.searchsorted(self.keys, base_keys + start)] - base_keys

    def matches(self, phrases: np.ndarray, slop: int) -> tuple[np.ndarray, ...]:
        """Return the phrase index, start and end of each match, given phrases as rows of term ids."""
        by_frequency = np.argsort(self.lengths[phrases], axis=1)
        rarest = phrases[np.arange(len(phrases)), by_frequency[:, 0]]
        phrase_idx = np.repeat(np.arange(len(phrases)), self.lengths[rarest])
        start = (self.positions(rarest) - by_frequency[phrase_idx, 0])[
            :, None
        ] - np.arange(slop + 1)
        phrase_idx = np.repeat(phrase_idx, slop + 1)
        start = start.ravel()

        # Intersect the posting lists, shortest first, shifting each back by its phrase offset.
        for offsets in by_frequency.T[1:]:
            expected = start + offsets[phrase_idx]
            keep = (
                self.next_position(phrases[phrase_idx, offsets[phrase_idx]], expected)
                <= expected + slop
            )
            phrase_idx, start = phrase_idx[keep], start[keep]

        # Verify term order for the remaining candidates, which also finds each match's end.
        end = start
        for offset, terms in enumerate(phrases.T):
            position = self.next_position(terms[phrase_idx], end)
            keep = position <= start + offset + (slop if offset else 0)
            phrase_idx = phrase_idx[keep]
            start = start[keep]
            end = position[keep] + 1
        return phrase_idx, start, end


def _search_shard(shard: pa.Table, queries: pa.Table, slop: int) -> pa.Table:
    documents, _ = from_lists(shard["documents"])
    doc_bounds = lengths_to_offsets(documents.field("n_words").to_numpy())
    postings = _Postings(shard["gaps"])
    words, word_bounds = from_lists(queries["words"])
    # Map words missing from the shard to the directory row's empty posting list.
    missing_term = pc.index(shard["term"], _DIRECTORY_TERM).as_py()
    terms = (
        pc.index_in(words, shard["term"])
        .fill_null(missing_term)
        .to_numpy()
        .astype(np.int64)
    )
    items = (
        queries["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    )
    item_codes = items.indices.to_numpy().astype(np.int64)
    sizes = np.diff(word_bounds)

    spans = [np.empty((3, 0), np.int64)]
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        phrases = terms[word_bounds[rows, None] + np.arange(size)]
        candidate_counts = postings.lengths[phrases].min(axis=1) * (slop + 1)
        for chunk in chunk_by_size(candidate_counts, _CANDIDATE_BATCH_SIZE):
            phrase_idx, start, end = postings.matches(phrases[chunk], slop)
            label = item_codes[rows[chunk][phrase_idx]] * 2 + (end - start == size)
            within_doc = end <= doc_bounds[np.searchsorted(doc_bounds, start, "right")]
            spans.append(
                _merge_overlapping_spans(*np.stack([label, start, end])[:, within_doc])
            )

    label, start, end = _merge_overlapping_spans(*np.hstack(spans))
    doc_idx = np.searchsorted(doc_bounds, start, "right") - 1
    return pa.table(
        {
            "doc_id": documents.field("doc_id").take(doc_idx),
            "text_hash": documents.field("text_hash").take(doc_idx),
            "item_id": items.dictionary.take(label // 2),
            "start": start - doc_bounds[doc_idx],
            "end": end - doc_bounds[doc_idx],
            "exact": label % 2 == 1,
        }
    )


def _merge_overlapping_spans(
    label: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Merge overlapping spans with the same label and return their labels, starts and ends."""
    starts = np.sort(label * _TERM_STRIDE + start)
    ends = np.sort(label * _TERM_STRIDE + end)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] >= ends[:-1]
    return np.stack(
        [
            *np.divmod(starts[is_new_span], _TERM_STRIDE),
            ends[np.roll(is_new_span, -1)] % _TERM_STRIDE,
        ]
    )
