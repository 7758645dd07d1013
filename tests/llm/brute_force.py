"""Brute-force reference implementations used to verify the operators' results."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict
from math import log10

import numpy as np
import tiktoken
import xxhash
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def assign_fold(doc_id: int | None, n_folds: int) -> int | None:
    return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % n_folds


def lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lowercase_ascii(text))


def split_alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def find_match_end(
    words: list[str], start: int, phrase: tuple, slop: int
) -> int | None:
    """Return the exclusive end of a match at ``start`` with up to ``slop`` extra words, or None."""
    n_matched = 0
    for pos in range(start, min(len(words), start + len(phrase) + slop)):
        n_matched += words[pos] == phrase[n_matched]
        if n_matched == len(phrase):
            return pos + 1
    return None


def compute_contamination(
    docs: list[tuple], items: list[tuple], ngram_size: int = 10, slop: int = 2
) -> list:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``n_near`` and matched item ids per document."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = split_alphanumeric_words(text)
        for start in range(max(1, len(words) - ngram_size + 1) if words else 0):
            ngram_index[words[start]].add(
                (item_id, tuple(words[start : start + ngram_size]))
            )
    results = []
    for doc_id, text in docs:
        words = split_alphanumeric_words(text)
        hit_positions = set()
        near_positions = set()
        matched_ids = set()
        vocab = set(words)
        candidates = {
            w: [x for x in ngram_index.get(w, ()) if vocab.issuperset(x[1])]
            for w in vocab
        }
        for start, word in enumerate(words):
            for item_id, ngram in candidates[word]:
                end = find_match_end(words, start, ngram, slop)
                near_positions.update(range(start, end or 0))
                if end == start + len(ngram):
                    hit_positions.update(range(start, end))
                    matched_ids.add(item_id)
        results.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                len(near_positions),
                tuple(sorted(matched_ids - {None})),
            )
        )
    return results


def _passes_luhn(digits: str) -> bool:
    weighted = [
        int(digit) * (1 + pos % 2) for pos, digit in enumerate(reversed(digits))
    ]
    return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0


def seed_spans(text: str | None) -> list[tuple]:
    def extract_digits(match: str) -> str:
        return re.sub("[^0-9]", "", match)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 16 <= len(extract_digits(match)) <= 19
            and _passes_luhn(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def compute_unigram_scores(
    training_texts: list, texts: list
) -> tuple[int, list[tuple]]:
    """Return the training token count and (tokens, known tokens, add-one score) for each text."""
    counts = Counter(
        token for text in training_texts for token in [*split_on_whitespace(text), None]
    )
    denominator = counts.total() + len(counts) + 1
    counts_per_text = [
        [counts[token] for token in [*split_on_whitespace(text), None]]
        for text in texts
    ]
    return counts.total(), [
        (
            len(token_counts),
            sum(map(bool, token_counts)),
            sum(log10((count + 1) / denominator) for count in token_counts),
        )
        for token_counts in counts_per_text
    ]


def simhash(text: str | None, shingle_size: int = 3) -> int:
    words = split_on_whitespace(text)
    starts = range(max(1, len(words) - shingle_size + 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + shingle_size]), 42)
        for i in starts
    ]
    bits = np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    return sum(
        1 << bit
        for bit, votes in enumerate(bits.sum(axis=0))
        if 2 * votes > len(hashes)
    )


def find_hamming_components(
    fingerprints: list[int], max_distance: int = 3
) -> list[int]:
    """Label each unsigned fingerprint with the lowest index in its connected component."""
    hashes = np.array(fingerprints, np.uint64)
    labels = np.full(len(fingerprints), -1)
    for root in range(len(hashes)):
        stack = [root] if labels[root] < 0 else []
        while stack:
            is_neighbor = np.bitwise_count(hashes ^ hashes[stack.pop()]) <= max_distance
            new_neighbors = np.flatnonzero(is_neighbor & (labels < 0))
            labels[new_neighbors] = root
            stack.extend(new_neighbors)
    return labels.tolist()


def build_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def count_unigram_tokens(model_path: str, texts: list) -> list[int]:
    """Count tokens per text with the ``tokenizers`` library, using a model's pieces and scores."""
    processor = SentencePieceProcessor(model_file=model_path)
    normal_pieces = [
        (processor.id_to_piece(piece_id), processor.get_score(piece_id))
        for piece_id in range(3, processor.get_piece_size())
        if not processor.is_byte(piece_id)
    ]
    model = Unigram([("\0unknown\0", 0.0), *normal_pieces], 0, False)
    tokenized = [model.tokenize(processor.normalize(text or "")) for text in texts]
    return [
        sum(1 if token.id else len(token.value.encode()) for token in tokens)
        for tokens in tokenized
    ]
