"""All URLs in these tests are synthetic."""

import random
from collections import Counter
from itertools import combinations, pairwise
from math import log

import pytest
from pyspark.sql.functions import col, lit, repeat, when

from navledger.llm import reports, url_filter
from navledger.llm.reports_sql import VERDICTS_BY_RULE_SQL
from navledger.llm.segmentation import find_best_split, count_words
from navledger.llm.tables import TABLE_SCHEMAS
from navledger.llm.url_filter import UrlRule, classify_pages
from tests.llm.support import LARGE_SCALE_CONF, documents, run_sql, table
from tests.sql_comparison import assert_same_table
from tests.support import collect_rows


def pages(spark, urls: list, html: str | None = None):
    return table(
        spark, [(n, url, html) for n, url in enumerate(urls)], TABLE_SCHEMAS["pages"]
    )


def test_viterbi_finds_maximum_likelihood_split():
    rng = random.Random(1)

    def generate_word(max_length: int) -> str:
        return "".join(rng.choices("abc", k=rng.randint(1, max_length)))

    def log_likelihood(words: list[str]) -> float:
        return sum(log(counts.get(word, 0.1 ** len(word)) / 1000) for word in words)

    for _ in range(200):
        name, counts = generate_word(8), {
            generate_word(3): rng.randint(1, 90) for _ in range(10)
        }
        boundary_sets = (
            c for n in range(len(name)) for c in combinations(range(1, len(name)), n)
        )
        splits = [
            [name[a:b] for a, b in pairwise([0, *boundaries, len(name)])]
            for boundaries in boundary_sets
        ]
        actual = find_best_split(name, counts, 1000)
        assert actual in splits and log_likelihood(actual) == pytest.approx(
            max(map(log_likelihood, splits))
        )


def test_counts_words_across_documents(spark):
    counts_df = count_words(
        documents(spark, [(1, "Tea, tea 4 TWO"), (2, None), (3, "thé tea")])
    )
    assert dict(counts_df.collect()) == {"tea": 3, "two": 1, "thé": 1}


def test_naive_bayes_matches_hand_computed_probability(spark):
    empty_vocab_df = spark.createDataFrame([], "word STRING, count BIGINT")
    pages_df = pages(spark, ["x://a.a/b", "x://b", "x://c", "x://a.z"])
    urls_df = url_filter.tokenize_urls(pages_df, empty_vocab_df)
    model = url_filter.fit_url_model(
        urls_df, when(col("page_id") < 3, col("page_id") == 0)
    )
    # Four distinct tokens; "a" is 2 of 3 tokens in the block class and 0 of 2 in the allow class.
    odds = 1 / 2 * (3 / 7) / (1 / 6)
    prediction = url_filter.classify_urls(urls_df, model).filter("page_id = 3").first()
    assert prediction.block_probability == pytest.approx(odds / (1 + odds))


@pytest.mark.parametrize("plan", [{}, LARGE_SCALE_CONF], ids=["small", "large"])
def test_unseen_hosts_are_classified_by_segmented_words(spark, settings, plan):
    settings(plan)
    rng = random.Random(2)
    topics = {
        True: "win bonus lucky cash prize spin chips deal".split(),
        False: "garden library school weather recipe museum travel health".split(),
    }
    shared_words = "best online daily world".split()

    def generate_url(should_block: bool) -> str:
        words = rng.sample(
            [*rng.sample(topics[should_block], 2), rng.choice(shared_words)], 3
        )
        return f"https://www.{''.join(words)}.example/{rng.choice(shared_words)}{rng.randrange(99)}"

    url_labels = dict((generate_url(n % 3 == 0), n % 3 == 0) for n in range(400))
    corpus_df = documents(
        spark, [(1, " ".join([*topics[True], *topics[False], *shared_words] * 20))]
    )
    urls_df = url_filter.tokenize_urls(
        pages(spark, list(url_labels)), count_words(corpus_df)
    )
    is_blocked = lit(list(url_labels.values()))[col("page_id").cast("int")]
    model = url_filter.fit_url_model(urls_df, when(col("page_id") < 200, is_blocked))
    held_out = sorted(
        url_filter.classify_urls(urls_df, model).filter("page_id >= 200").collect()
    )
    assert [row.verdict == "block" for row in held_out] == list(url_labels.values())[
        200:
    ]
    assert {(len(row.host_words), len(row.path_words)) for row in held_out} == {(5, 1)}


def test_blocklist_matches_only_whole_words_in_hostnames(spark):
    urls = ["http://bestcasinodeals.example/"] * 5 + ["http://bestroads.example/"] * 20
    classified_df = classify_pages(
        pages(spark, urls, "<p class='x'>The best roads and deals</p>")
    )
    assert {(*row.host_words, row.verdict) for row in classified_df.collect()} == {
        ("best", "casino", "deals", "example", "block"),
        ("best", "roads", "example", "allow"),
    }


@pytest.mark.parametrize("copies", [1, 1_000_000])
def test_host_segmentation_is_independent_of_corpus_size(spark, copies):
    urls = [f"http://{name}.example/" for name in ("luckypoker", "luckybets", "nomads")]
    classified_df = classify_pages(
        pages(spark, urls).withColumn("html", repeat(lit("q w z j "), copies))
    )
    assert [row.host_words[:-1] for row in sorted(classified_df.collect())] == [
        ["lucky", "poker"],
        ["lucky", "bets"],
        ["nomads"],
    ]


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "X://WWW.Example.COM/en/A#y": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        "http://a.example.com/en/": (
            "a.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?next=/en/": ("example.com", "", None, "allow"),
        "://net/es/\n?u=http://com/": ("net", "/es/\n", "net/es/", "block"),
        "http://É.net:80/fr/": ("É.net:80", "/fr/", None, "allow"),
        "http://tie.org/": ("tie.org", "/", "tie.org/", "block"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rules = [
        *reports.URL_RULES,
        UrlRule("allow", "tie.org"),
        UrlRule("block", "tie.org"),
    ]
    classified_rows = sorted(
        classify_pages(pages(spark, list(expected)), rules).collect()
    )
    assert [row[1:5] for row in classified_rows] == list(expected.values())


def test_classifies_duplicate_rows_null_ids_and_long_urls(spark):
    long_name = "ab" * 50_000
    rows = [(1, "x://a.org/", "<" * 100_000)] * 2 + [
        (None, f"x://{long_name}/{long_name}", "")
    ]
    classified_rows = classify_pages(
        table(spark, rows, TABLE_SCHEMAS["pages"])
    ).collect()
    assert Counter(
        (row.page_id, "".join(row.host_words), row.verdict) for row in classified_rows
    ) == {
        (1, "aorg", "allow"): 2,
        (None, long_name, "allow"): 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert classify_pages(pages(spark, [])).isEmpty()


def test_sample_rule_verdicts_match_reference_sql(spark, sample_dir):
    classified_df = reports.url_verdicts(spark, sample_dir)
    rule_verdict = when(col("rule").isNotNull(), col("verdict")).alias("verdict")
    actual = classified_df.select(
        "page_id", "host", "path", "rule", rule_verdict
    ).toArrow()
    assert_same_table(actual, run_sql(VERDICTS_BY_RULE_SQL, sample_dir))
    assert set(collect_rows(classified_df, "verdict")) == {("allow",), ("block",)}
