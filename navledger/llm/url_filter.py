"""URL filtering that allows or blocks pages by longest matching rule, falling back to naive Bayes.

The classifier's features are the words segmented from the host and path, so training on
``casino-bonus.example`` generalizes to ``bestcasinobonus.example``.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import inf, log
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    exp,
    explode,
    flatten,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from navledger.llm.documents import lower_ascii, sanitize_text
from navledger.llm.segmentation import count_words, segment_names
from navledger.operators.joins import join_lookup
from navledger.session import materialize, ensure_parallelism

# Words that flag a host for gambling, adult content, drug sales, advertising or fraud.
BLOCKLIST_WORDS = (
    *("bets", "betting", "casino", "gambling", "jackpot", "poker", "roulette", "slots"),
    *("adult", "escort", "porn", "xxx"),
    *("cialis", "pills", "steroids", "viagra"),
    *("ads", "adserver", "clickbait", "popunder"),
    *("keygen", "malware", "phishing", "spam", "warez"),
)

# A name is a run of letters. Runs over the hostname label limit are split into several names.
_NAME_PATTERN = r"[^\x00-\x60\x7B-\x7F]{1,63}"
_HTML_TAG_PATTERN = r"<[^<>]*+>"
# Counts are scaled to this total, so segmentation depends on relative frequency, not corpus size.
_WORD_TOTAL = 1e6
# Minimum relative frequency of a blocklist word. High enough to split four letters off an unknown
# word, as in "luckybets", but not three, which would flag harmless words such as "nomads".
_LISTED_WORD_SHARE = 2e-4


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """Log odds of blocking: the ``prior`` and a materialized table of ``weight`` per ``token``."""

    prior: float
    weights: DataFrame


def extract_host_and_path(url: Column | str) -> list[Column]:
    """Extract the ``host`` after the first ``://``, with A-Z lowercased, and its ``path``.

    Both are empty for a null URL or one without ``://``.
    """
    host, path = (
        regexp_extract(sanitize_text(url), "://([^/?#]*)([^?#]*)", n) for n in (1, 2)
    )
    return [lower_ascii(host).alias("host"), path.alias("path")]


def match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the longest matching ``rule`` (host plus path) and its ``verdict``, or null if none.

    Ties go to the rule with the longer host, then to the blocking rule.
    """

    def get_precedence(rule: UrlRule) -> tuple:
        return len(rule.host + rule.path), len(rule.host), rule.verdict == "block"

    def match_rule(rule: UrlRule) -> Column:
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        name = lit(rule.host + rule.path)
        verdict = lit(rule.verdict)
        return when(is_match, struct(name.alias("rule"), verdict.alias("verdict")))

    matches = map(match_rule, sorted(rules, key=get_precedence, reverse=True))
    return coalesce(*matches, lit(None).cast("struct<rule:string,verdict:string>"))


def tokenize_urls(pages: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Return a materialized table with each page's generated ``row_id``, ``page_id``, ``host``
    and ``path``, plus the segmented ``host_words`` and ``path_words``."""
    urls = pages.select(monotonically_increasing_id().alias("row_id"), "page_id", "url")
    urls = materialize(
        urls.select("row_id", "page_id", *extract_host_and_path("url")), "urls"
    )
    host_names, path_names = (
        regexp_extract_all(lower_ascii(col(part)), lit(_NAME_PATTERN), 0)
        for part in ("host", "path")
    )
    names = urls.withColumn("n_in_host", size(host_names)).select(
        "row_id",
        "n_in_host",
        posexplode(concat(host_names, path_names)).alias("place", "name"),
    )

    def collect_words(condition: Column) -> Column:
        sorted_splits = sort_array(
            collect_list(when(condition, struct("place", "words")))
        )
        return flatten(sorted_splits.words)

    is_host = col("place") < col("n_in_host")
    words = (
        join_lookup(names, segment_names(names, word_counts), ["name"])
        .groupBy("row_id")
        .agg(
            collect_words(is_host).alias("host_words"),
            collect_words(~is_host).alias("path_words"),
        )
    )
    filled_columns = {
        name: coalesce(name, array()) for name in ("host_words", "path_words")
    }
    return materialize(
        urls.join(words, "row_id", "left").withColumns(filled_columns), "url-words"
    )


def _tokens() -> Column:
    """Return a URL's host and path words, prefixing path words with a slash to distinguish them."""
    return concat("host_words", transform("path_words", lambda w: concat(lit("/"), w)))


def fit_url_model(urls: DataFrame, block_label: Column) -> UrlModel:
    """Fit multinomial naive Bayes with add-one smoothing on all labelled, tokenized URLs.

    ``block_label`` is true for URLs to block and null for unlabelled ones. The model blocks
    everything if all examples are positive, and nothing if none are.
    """
    examples = urls.select(
        block_label.alias("unwanted"), _tokens().alias("tokens")
    ).dropna()
    class_counts = count_if("unwanted").alias("bad"), count_if(~col("unwanted")).alias(
        "good"
    )
    counts = (
        examples.withColumn("token", explode("tokens"))
        .groupBy("token")
        .agg(*class_counts)
    )
    counts = materialize(counts, "url-token-counts")
    vocab_size, n_pos_tokens, n_neg_tokens = (
        counts.agg(count("*"), F.sum("bad"), F.sum("good")).fillna(1).first()
    )
    weight = F.log((col("bad") + 1) / (n_pos_tokens + vocab_size)) - F.log(
        (col("good") + 1) / (n_neg_tokens + vocab_size)
    )
    n_pos_urls, n_neg_urls = examples.agg(*class_counts).first()
    prior = (
        log(n_pos_urls / n_neg_urls)
        if n_pos_urls and n_neg_urls
        else inf if n_pos_urls else -inf
    )
    return UrlModel(prior, counts.select("token", weight.alias("weight")))


def classify_urls(
    urls: DataFrame, model: UrlModel, rules: Sequence[UrlRule] = ()
) -> DataFrame:
    """Return tokenized URLs with their matching ``rule``, ``block_probability`` and ``verdict``.

    A matching rule sets the verdict; otherwise it is ``block`` if the probability exceeds 0.5.
    Out-of-vocabulary tokens are ignored, so a URL with no known tokens gets the prior.
    """
    tokens = urls.select("row_id", explode(_tokens()).alias("token"))
    log_likelihood_ratios = (
        join_lookup(tokens, model.weights, ["token"])
        .groupBy("row_id")
        .agg(F.sum("weight").alias("evidence"))
    )
    log_odds = model.prior + coalesce("evidence", lit(0.0))
    probability = F.round(1 / (1 + exp(-log_odds)), 9)
    prediction = when(probability > 0.5, "block").otherwise("allow")
    return (
        urls.join(log_likelihood_ratios, "row_id", "left")
        .withColumn("fitting", match_longest_rule(col("host"), col("path"), rules))
        .select(
            "page_id",
            "host",
            "path",
            "fitting.rule",
            coalesce("fitting.verdict", prediction).alias("verdict"),
            probability.alias("block_probability"),
            "host_words",
            "path_words",
        )
    )


def classify_pages(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    blocklist_words: Sequence[str] = BLOCKLIST_WORDS,
) -> DataFrame:
    """Run :func:`classify_urls` on unlabelled rows of ``page_id``, ``url`` and ``html``.

    Word counts come from the text of all pages. URLs with a blocklist word in the host are positive
    examples and the rest are negative, so the model learns which other words indicate such URLs.
    Null URLs and HTML are treated as empty. Duplicate rows and null ids are classified as usual.
    """
    texts = ensure_parallelism(pages.select("html")).select(
        regexp_replace("html", _HTML_TAG_PATTERN, " ").alias("text")
    )
    blocklist = lit(list(blocklist_words)).cast("array<string>")
    counts = materialize(count_words(texts), "page-words")
    total = counts.agg(F.sum("count")).first()[0] or 1
    scaled_counts = counts.withColumn("count", col("count") / total * _WORD_TOTAL)
    min_count = lit(_LISTED_WORD_SHARE * _WORD_TOTAL)
    blocklist_counts = pages.sparkSession.range(1).select(explode(blocklist), min_count)
    urls = tokenize_urls(pages, scaled_counts.union(blocklist_counts))
    return classify_urls(
        urls, fit_url_model(urls, arrays_overlap("host_words", blocklist)), rules
    )
