import random
import struct
from itertools import product
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from navledger.llm import reports
from navledger.llm.token_counts import count_pieces, count_tokens
from tests.llm.brute_force import count_unigram_tokens
from tests.llm.support import documents, make_edge_case_documents, stored_rows


def collect_token_counts(spark, texts: list, column) -> list[int]:
    return [
        row[0]
        for row in documents(spark, list(enumerate(texts))).select(column).collect()
    ]


def test_tie_break_prefers_path_with_longer_last_piece(spark):
    scores = dict.fromkeys("abcd", -1.0) | {"abc": -2.0, "cd": -1.0}
    # "a b cd" ties with "abc d" and is selected even though it has more pieces.
    assert collect_token_counts(
        spark, ["abcd"], count_pieces(spark, "text", scores)
    ) == [3]


@pytest.mark.parametrize(
    "alphabet", ["ab", "ab▁"], ids=["within words", "across words"]
)
def test_counts_match_tokenizers_library_with_tied_scores(spark, alphabet):
    rng = random.Random(1)
    pieces = [
        "".join(letters)
        for size in (2, 3, 4)
        for letters in product(alphabet, repeat=size)
    ]
    pieces = [*"ab▁", "▁▁", "▁a", "▁ab", "xa", "ax", "xx", *rng.sample(pieces, 15)]
    scores = {piece: -float(rng.randrange(1, 4)) for piece in pieces}
    texts = [
        "".join(rng.choices("aaabbb▁xé", k=rng.randrange(30))) for _ in range(5000)
    ]
    reference_model = Unigram([("<unk>", 0.0), *scores.items()], 0, False)
    expected = [len(reference_model.tokenize(text)) for text in texts]
    assert (
        collect_token_counts(spark, texts, count_pieces(spark, "text", scores))
        == expected
    )


def test_counts_match_tokenizers_library_for_edge_case_and_long_texts(spark):
    path = reports.tokenizer_file(reports.PIECES_FILE)
    texts = [text for _, text in make_edge_case_documents()] + [
        "a" * 50_000,
        " " * 100,
        "<0x41> <unk>",
    ]
    assert collect_token_counts(
        spark, texts, count_tokens(spark, "text", path)
    ) == count_unigram_tokens(path, texts)
    assert collect_token_counts(spark, [], count_tokens(spark, "text", path)) == []


def test_counts_match_sentencepiece_for_unigram_model_file(spark, sample_dir, tmp_path):
    # Set the model type to unigram and replace the placeholder scores for spaces. They are so large
    # in magnitude that all other scores are lost to rounding in SentencePiece's float32 arithmetic.
    unigram_spec = b"\x12\x02\x18\x01"
    placeholder = struct.pack("<f", -1e9)
    model_bytes = Path(reports.tokenizer_file(reports.PIECES_FILE)).read_bytes()
    path = tmp_path / "unigram.model"
    path.write_bytes(
        model_bytes.replace(placeholder, struct.pack("<f", -30)) + unigram_spec
    )

    docs = make_edge_case_documents() + stored_rows(
        sample_dir, "documents", "doc_id, text"
    )
    texts = [text or "" for _, text in docs]
    expected = list(
        map(len, SentencePieceProcessor(model_file=str(path)).encode(texts))
    )
    assert (
        collect_token_counts(spark, texts, count_tokens(spark, "text", str(path)))
        == expected
    )


def test_sample_report_matches_tokenizers_library(spark, sample_dir):
    ids, texts = zip(*stored_rows(sample_dir, "documents", "doc_id, text"), strict=True)
    expected = count_unigram_tokens(reports.tokenizer_file(reports.PIECES_FILE), texts)
    counts_df = reports.unigram_token_counts(spark, sample_dir).select(
        "doc_id", "n_tokens"
    )
    assert sorted(counts_df.collect()) == list(zip(ids, expected, strict=True))
