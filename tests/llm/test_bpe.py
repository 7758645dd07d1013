import random
import sys
from itertools import product

import pytest

from navledger.llm import reports
from navledger.llm.bpe import BytePairCodec, read_ranks
from tests.llm.brute_force import sha256, build_tiktoken_encoding
from tests.llm.support import documents, make_edge_case_documents, stored_rows, table

SINGLE_BYTE_RANKS = {bytes([value]): value for value in range(256)}


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    return read_ranks(reports.tokenizer_file(reports.BPE_FILE))


def assert_matches_tiktoken(spark, ranks: dict[bytes, int], texts: list) -> None:
    round_trip_col = BytePairCodec(spark, ranks).round_trip("text")
    rows = (
        documents(spark, list(enumerate(texts)))
        .select(round_trip_col)
        .toArrow()[0]
        .to_pylist()
    )
    encoding = build_tiktoken_encoding(ranks)
    for text, row in zip(texts, rows, strict=True):
        expected = {
            "ids": encoding.encode_ordinary(text or ""),
            "decoded": (text or "").encode(),
        }
        is_match = row == expected
        assert is_match, f"{text[:100]!r} is coded differently"


def test_edge_case_and_long_texts_match_tiktoken(spark, ranks):
    long_runs = [
        "a" * 20_000,
        " " * 5000 + "x",
        "ab" * 10_000,
        "é" * 5001,
        "=" * 777,
        "9" * 3000,
    ]
    assert_matches_tiktoken(
        spark, ranks, [text for _, text in make_edge_case_documents()] + long_runs
    )


@pytest.mark.parametrize("file", [reports.BPE_FILE, "byte_bpe_50k.tiktoken"])
def test_random_whitespace_and_mixed_scripts_match_tiktoken(spark, file):
    rng = random.Random(1)
    fragments = [
        *"    \n\t\r\xa0\x1f\x85'sdtA1½é東😀.-_",
        "'ll",
        "the",
        "ing",
        "\N{EM SPACE}",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(20_000)
    ]
    assert_matches_tiktoken(spark, read_ranks(reports.tokenizer_file(file)), texts)


def test_pretokenization_matches_tiktoken_across_unicode(spark):
    # A character's first byte merges with the previous byte only if both are in the same pre-token.
    pairs = [
        prefix + bytes([value])
        for prefix in (b"a", b"1", b"\t")
        for value in range(256)
    ]
    ranks = SINGLE_BYTE_RANKS | {pair: rank for rank, pair in enumerate(pairs, 256)}
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, sys.maxunicode, 61),
    ]
    texts = [
        "".join(f" a{c} 1{c} \t{c}" for c in map(chr, code_points[n::50]))
        for n in range(50)
    ]
    assert_matches_tiktoken(spark, ranks, texts)


@pytest.mark.parametrize("seed", range(3))
def test_backtracking_matches_tiktoken_for_random_merge_orders(spark, seed):
    rng = random.Random(seed)
    tokens = [
        bytes(letters)
        for size in (2, 3, 4, 5)
        for letters in product(b"abc", repeat=size)
    ]
    tokens = tokens[:7] + rng.sample(tokens[9:], 120)
    rng.shuffle(tokens)
    texts = ["".join(rng.choices("aabc", k=rng.randrange(60))) for _ in range(2000)]
    assert_matches_tiktoken(
        spark, SINGLE_BYTE_RANKS | {t: n for n, t in enumerate(tokens, 256)}, texts
    )


def test_encode_and_decode_work_independently(spark, ranks):
    codec = BytePairCodec(spark, ranks)
    (ids,) = documents(spark, [(1, "Grüße 😀")]).select(codec.encode("text")).first()
    id_rows = [
        (ids,),
        ([],),
        (None,),
        ([None],),
        ([-1],),
        ([len(ranks)],),
        ([ranks[b"\xff"]],),
    ]
    decoded = (
        table(spark, id_rows, "ids ARRAY<INT>").select(codec.decode("ids")).collect()
    )
    assert [row[0] for row in decoded] == [
        "Grüße 😀".encode(),
        b"",
        None,
        None,
        None,
        None,
        b"\xff",
    ]


def test_invalid_utf8_is_read_as_replacement_characters(spark):
    invalid_df = spark.sql("SELECT string(X'61FF') AS text")
    (result,) = invalid_df.select(
        BytePairCodec(spark, SINGLE_BYTE_RANKS).round_trip("text")
    ).first()
    assert result.decoded == "a\N{REPLACEMENT CHARACTER}".encode()


def test_empty_input_returns_no_rows(spark, ranks):
    assert_matches_tiktoken(spark, ranks, [])


def test_rejects_vocabulary_with_missing_bytes(spark):
    with pytest.raises(ValueError, match="256 bytes"):
        BytePairCodec(spark, {b"a": 0})


def test_report_matches_tiktoken_on_sample_data(spark, sample_dir, ranks):
    docs = stored_rows(sample_dir, "documents", "doc_id, text")
    encode = build_tiktoken_encoding(ranks).encode_ordinary
    assert sorted(reports.byte_pair_round_trip(spark, sample_dir).collect()) == [
        (
            doc_id,
            len(encode(text)),
            sha256(",".join(map(str, encode(text)))),
            sha256(text),
        )
        for doc_id, text in docs
    ]
