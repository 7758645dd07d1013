"""Vectorized tokenization of text batches within a task, without a Python object per word."""

import gc
import re
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from navledger.llm.arrays import chunk_by_size
from navledger.llm.documents import sanitize_text

# Processing a slice of text takes about 20 times its size in memory.
SLICE_BYTES = 2 << 20


def byte_classes(*patterns: bytes) -> bytes:
    """Map each byte value to the 1-based index of the first matching pattern, or 0 if none."""
    return bytes(
        next(
            (
                n
                for n, pattern in enumerate(patterns, 1)
                if re.match(pattern, bytes([value]))
            ),
            0,
        )
        for value in range(256)
    )


# Byte classes for words: anything but ASCII whitespace, or only letters, digits and non-ASCII bytes.
NON_SPACE = byte_classes(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_classes(rb"[A-Za-z0-9\x80-\xFF]")


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words for a batch of texts: word ``i`` is ``vocabulary[numbers[i]]``,
    and ``bounds`` holds the word offsets that delimit each text."""

    vocabulary: pa.LargeBinaryArray
    numbers: np.ndarray
    bounds: np.ndarray

    def distinct(self) -> np.ndarray:
        """Return the vocabulary as an array of Python bytes objects."""
        return self.vocabulary.to_numpy(zero_copy_only=False)

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word, in text order."""
        return np.fromiter(map(xxhash.xxh3_64_intdigest, self.distinct()), np.uint64)[
            self.numbers
        ]


class BoundedCache(dict):
    """A memoization cache that limits the total length of its keys to ``capacity``.

    The cache is cleared when full. This is cheaper than LRU tracking, because frequent words are
    quickly cached again.
    """

    def __init__(self, function: Callable, capacity: float):
        self.function = function
        self.capacity = capacity
        self.used = 0

    def __missing__(self, key):
        self.used += len(key)
        if self.used > self.capacity:
            self.clear()
            self.used = len(key)
        result = self[key] = self.function(key)
        return result


def cache_per_worker(spark: SparkSession, factory: Callable, *args) -> Callable:
    """Broadcast ``args`` and return a getter that lazily computes and caches ``factory(*args)``.

    Workers retain broadcast values across tasks, so ``factory`` runs only once per worker.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create():
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(*broadcast.value["arguments"])
        return broadcast.value["built"]

    return get_or_create


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array from bytes and offsets; the inverse of :func:`utf8_bytes`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_at_starts(
    data: np.ndarray, offsets: np.ndarray, is_start: np.ndarray
) -> TokenizedTexts:
    """Split texts before each byte flagged in ``is_start``, preserving all bytes."""
    is_start = np.append(is_start, True)
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    return _dictionary_encode_words(
        binary_array(data, starts), np.searchsorted(starts, offsets)
    )


def split_words(
    texts: pa.Array, class_table: bytes, lower: bool = True
) -> TokenizedTexts:
    """Split texts into runs of bytes of the same non-zero class; ``lower`` applies to A-Z only."""
    data, offsets = utf8_bytes(texts)
    raw = data.tobytes()
    class_ids = np.frombuffer(raw.translate(class_table), np.uint8)
    in_word = class_ids > 0
    is_start = np.ones(len(class_ids) + 1, bool)
    is_start[1:-1] = class_ids[1:] != class_ids[:-1]
    is_start[offsets] = True
    is_start = is_start[:-1] & in_word
    word_bytes = np.frombuffer(raw.lower() if lower else raw, np.uint8)[in_word]
    words = binary_array(
        word_bytes, np.append(np.flatnonzero(is_start[in_word]), len(word_bytes))
    )
    return _dictionary_encode_words(
        words, np.searchsorted(np.flatnonzero(is_start), offsets)
    )


def _dictionary_encode_words(words: pa.Array, offsets: np.ndarray) -> TokenizedTexts:
    encoded = words.dictionary_encode()
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with at most ``max_bytes`` of ``text``, or a single oversized row."""
    for batch in batches:
        for row_slice in chunk_by_size(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch[row_slice]


def map_texts(
    text: Column | str,
    result_type: str,
    make_transform: Callable[[], Callable[[pa.Array], pa.Array]],
) -> Column:
    """Apply the function returned by ``make_transform`` to slices of a text column.

    ``make_transform`` runs once per task, so its function can hold lookup tables and caches.
    """

    @arrow_udf(result_type)
    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = make_transform()
        for texts in batches:
            for row_slice in chunk_by_size(
                pc.binary_length(texts).to_numpy(), SLICE_BYTES
            ):
                yield transform(texts[row_slice])
        # A cache and its owner form a reference cycle, which would hold memory in a reused worker.
        del transform
        gc.collect()

    return map_slices(sanitize_text(text))
