"""All addresses, numbers and keys in these tests are synthetic."""

import random
import time
from collections import Counter

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import inline, lit

from navledger.llm import reports
from navledger.llm.pii import find_personal_data, redact_personal_data
from navledger.llm.pii_mentions import (
    SEED_KINDS,
    find_candidate_spans,
    extract_context_patterns,
    redact,
    get_seed_family,
    find_seed_spans,
)
from tests.llm import brute_force
from tests.llm.support import (
    LARGE_SCALE_CONF,
    documents,
    make_edge_case_documents,
    generate_text,
    stored_rows,
)
from tests.support import collect_rows

CARD_NUMBER = "4111 1111 1111 1111"
KEY = "0123456789abcdef"
FRAGMENTS = [
    *"a@.-+_ ()1é\n",
    "255",
    "256",
    "1.2.",
    "b.c",
    "0007",
    "٣",
    CARD_NUMBER,
    "+44 20 7946 0000",
]


@settings(max_examples=2000, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
@example("a@b.c_d@e.f @g.h@i.j k@l@m.n 1.2.3.4.5.6.7.8 300.1.2.3.4")
def test_seed_spans_match_reference_regexes(text):
    assert find_seed_spans(text) == brute_force.seed_spans(text)


@pytest.mark.parametrize(
    "unit", ["a", "7", "1.", "1 ", "a@", "@a.", "+1", "+1(", "a.b@c.d_", "-"]
)
def test_long_adversarial_input_runs_in_linear_time(unit):
    text = f"{unit * 200_000}.1.1.1"
    start_time = time.process_time()
    seeds = find_seed_spans(text)
    list(find_candidate_spans(text, seeds))
    assert find_seed_spans(redact(text, seeds)) == []
    assert time.process_time() - start_time < 10


def test_context_patterns_use_words_around_span():
    text = "Please CALL me at: 555-0100, after 5 today"
    assert extract_context_patterns(text, 19, 27) == [
        "at: _",
        "me at: _",
        "_ ,after today",
        "at: _ ,after",
    ]


def test_redaction_merges_overlaps_and_removes_newly_exposed_matches():
    text = f"1.2.3.4@mail.example and 10.0.0.7 {CARD_NUMBER}."
    assert redact(text, find_seed_spans(text)) == "[EMAIL] and [IP] [CARD]."


def make_bootstrap_corpus() -> list[str]:
    """Build a corpus where seeds yield ``me at _``, whose local-number matches yield ``dial _``."""
    rng = random.Random(3)
    texts = [f"call me at +1 202 555 {n:04d}" for n in range(300)]
    texts += [
        f"{context} 555-{n:04d}"
        for n in range(60)
        for context in ("call me at", "so dial")
    ]
    texts += ["so dial 777-0001", "then 777-0001 rang", "so dial 12"]
    texts += [f"part number X{n:06d}" for n in range(3000)]
    return [
        f"{generate_text(rng.random(), 5)} {text} {generate_text(rng.random(), 5)}"
        for text in texts
    ]


def discover_pii_values(spark, texts: list[str], **options) -> Counter:
    pii_df = find_personal_data(documents(spark, list(enumerate(texts))), **options)
    spans = (
        pii_df.select("doc_id", inline("spans")).filter("kind = 'identifier'").collect()
    )
    return Counter(texts[span.doc_id][span.start : span.end] for span in spans)


@pytest.mark.parametrize("plan", [{}, LARGE_SCALE_CONF], ids=["small", "large"])
def test_bootstrapping_learns_new_patterns_from_discovered_identifiers(
    spark, settings, plan
):
    settings(plan)
    local_numbers = {f"555-{n:04d}": 2 for n in range(60)}
    assert (
        discover_pii_values(spark, make_bootstrap_corpus(), iterations=1)
        == local_numbers
    )
    assert discover_pii_values(spark, make_bootstrap_corpus()) == {
        **local_numbers,
        "777-0001": 2,
        "12": 1,
    }


def test_pattern_is_learned_when_another_seed_family_dominates(spark):
    texts = [f"call me at +1 202 555 {n:04d}" for n in range(100)] + [
        "call me at 555-0199"
    ]
    texts += [
        f"{generate_text(n, 3)} user{n}@mail.example {generate_text(-n, 3)}"
        for n in range(3000)
    ]
    texts += [
        f"{generate_text(n, 3)} X{n:06d} {generate_text(-n, 3)}"
        for n in range(3000, 3030)
    ]
    assert discover_pii_values(spark, texts) == {"555-0199": 1}


def test_pattern_can_match_multiple_seed_families(spark):
    seeds = [
        (f"user{n}@mail.example", f"10.0.0.{n}", f"+1 202 555 {n:04d}")
        for n in range(40)
    ]
    texts = [f"reach me on {seed}" for seed_group in seeds for seed in seed_group] + [
        "reach me on 555-0199"
    ]
    texts += [f"item X{n:06d}" for n in range(900)]
    assert discover_pii_values(spark, texts) == {"555-0199": 1}


def test_detects_adjacent_numbers_missed_by_seed_regexes(spark):
    phone = "+1 (202) 555-0100"
    card = CARD_NUMBER.replace(" ", "")
    text = f"see {phone} {card} 1234567890123456 here"
    assert find_seed_spans(text) == []
    assert discover_pii_values(spark, [text]) == {phone: 1, card: 1}


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (f'token = "{KEY}"', True),
        (f"export SERVICE_API_KEY={KEY}", True),
        (f"{{'Password': '{KEY}'}}", True),
        ('password = "123456"', False),
        (f'checksum = "{KEY}"', False),
        (f"the token of commit {KEY}", False),
    ],
)
def test_credential_requires_long_value_assigned_to_sensitive_name(text, expected):
    ((_, start, end),) = find_candidate_spans(text, [])
    assert get_seed_family(text, start, end) == ("credential" if expected else None)


def test_detects_known_key_formats_without_context_or_digits(spark):
    keys = ["AKIA" + "X" * 16, "ASIA" + "X2" * 8, "ghp_" + "x" * 36]
    texts = [f"see {word}." for word in (*keys, "ASIA", "AKIA" + "X" * 17)]
    assert discover_pii_values(spark, texts) == dict.fromkeys(keys, 1)


def test_detects_all_credential_occurrences_and_learns_their_contexts(spark):
    keys = [f"{KEY}{n:03d}" for n in range(61)]
    assignments = [f'token = "{key}"' for key in keys[:-1]]
    auth_headers = [f"Authorization: Bearer {key}" for key in keys]
    commit_refs = [f"see commit {n:03d}{KEY}" for n in range(900)]
    actual = discover_pii_values(spark, assignments + auth_headers + commit_refs)
    assert actual == {**dict.fromkeys(keys, 2), keys[-1]: 1}


def test_duplicate_texts_do_not_create_a_pattern(spark):
    texts = ["write to a@mail.example now"] * 500 + ["write to room-101 now"]
    assert not discover_pii_values(spark, texts + [f"item X{n:06d}" for n in range(50)])


def test_known_values_are_used_as_seeds(spark):
    texts = [f"patient id P{n:06d}" for n in range(50)] + [
        f"item X{n:06d}" for n in range(900)
    ]
    known_df = spark.createDataFrame(
        [(f"P{n:06d}",) for n in range(45)] + [(None,)], "value STRING"
    )
    assert set(discover_pii_values(spark, texts, known=known_df)) == {
        f"P{n:06d}" for n in range(50)
    }


def test_high_confidence_pattern_matches_any_token_only_in_its_slot(spark):
    texts = [f"call me at +1 202 555 {n:04d}" for n in range(100)]
    texts += [
        "call me at 4711 today",
        "😀 Call me at jane.doe.",
        "call me at jo",
        "page 4711",
    ]
    texts += [f"look at {generate_text(n, 1)}" for n in range(600)]
    assert discover_pii_values(spark, texts) == {"4711": 1, "jane.doe": 1, "jo": 1}


def test_detects_known_values_of_any_format_and_learns_their_contexts(spark):
    names = [f"user{a}{b}" for a in "abcdefg" for b in "abcdefg"]
    texts = [f"signed in as {name}" for name in (*names, "newcomer")]
    texts += ["😀 Zoë Doe has 4711, not 47110 or useraaa", "ticket 4711-open"]
    texts += [f"item X{n:06d}" for n in range(900)]
    known_df = spark.createDataFrame(
        [(v,) for v in (*names, "Zoë Doe", "4711", "")], "value STRING"
    )
    expected = {**dict.fromkeys(names, 1), "newcomer": 1, "Zoë Doe": 1, "4711": 2}
    assert discover_pii_values(spark, texts, known=known_df) == expected


def test_returns_spans_for_each_edge_case_row(spark):
    docs = (
        make_edge_case_documents()
        + [(121, f"😀 {CARD_NUMBER}"), (None, "é a@b.example")] * 2
    )
    rows = find_personal_data(documents(spark, docs)).collect()
    assert Counter((row.doc_id, tuple(row.spans)) for row in rows) == Counter(
        (doc_id, tuple(brute_force.seed_spans(text))) for doc_id, text in docs
    )


def test_redaction_updates_text_and_length_only_for_rows_with_pii(spark):
    def make_docs_df(rows, length):
        return documents(spark, rows).withColumn("n_chars", lit(length).cast("bigint"))

    clean_df = make_docs_df(
        [(1, None), (2, ""), (3, "version 1.2.3 of 4111111111111112")], -1
    )
    pii_df = make_docs_df([(3, "😀 a@b.example!"), (None, "at 10.0.0.1 too")] * 2, -1)
    expected_df = make_docs_df([(3, "😀 [EMAIL]!")] * 2, 10).union(
        make_docs_df([(None, "at [IP] too")] * 2, 11)
    )
    assert collect_rows(redact_personal_data(clean_df.union(pii_df))) == collect_rows(
        clean_df.union(expected_df)
    )


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(documents(spark, [])).isEmpty()


def test_sample_report_includes_all_seed_spans(spark, sample_dir):
    rows = sorted(reports.personal_data_spans(spark, sample_dir).collect())
    docs = stored_rows(sample_dir, "documents", "doc_id, text")
    for row, (doc_id, text) in zip(rows, docs, strict=True):
        seeds = brute_force.seed_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in seeds]
        counts = [sum(span[0] == kind for span in seeds) for kind in SEED_KINDS]
        assert row[:6] == (
            doc_id,
            *counts,
            brute_force.sha256(",".join(serialized_spans)),
        )
        assert row.spans.startswith(",".join(serialized_spans))
    assert all(any(row[f"n_{kind}"] for row in rows) for kind in SEED_KINDS)
