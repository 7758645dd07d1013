"""Report jobs that take ``(spark, data_dir)`` and run an operator on the directory's full tables.

When an operator's output is as large as the corpus, the report contains its SHA-256 instead.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from navledger.llm.bpe import BytePairCodec, read_ranks
from navledger.llm.chat import MAX_TURNS, format_conversations
from navledger.llm.decontamination import measure_contamination
from navledger.llm.documents import in_fold
from navledger.llm.language_model import score_documents, train_model
from navledger.llm.phrase_index import build_index
from navledger.llm.pii import DISCOVERED_KIND, find_personal_data
from navledger.llm.pii_mentions import SEED_KINDS
from navledger.llm.quality import THRESHOLD, QualityModel, train_quality_model
from navledger.llm.search import quantize, top_k
from navledger.llm.simhash import find_near_duplicates
from navledger.llm.tables import read_documents, read_table
from navledger.llm.token_counts import count_tokens
from navledger.llm.url_filter import UrlRule, classify_pages

# Each model's holdout set, as (fold, number of folds).
LANGUAGE_MODEL_HELD_OUT = (2, 7)
QUALITY_HELD_OUT = (2, 4)

BPE_FILE = "byte_bpe_multi_50k.tiktoken"
PIECES_FILE = "piece_bpe_32k.model"

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

URL_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary file's path. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _digest(values: Column) -> Column:
    return sha2(array_join(values.cast("array<string>"), ","), 256)


def chat_examples(
    spark: SparkSession, data_dir: str, max_turns: int = MAX_TURNS
) -> DataFrame:
    """Format each conversation as a training example with a loss mask."""
    return format_conversations(read_table(spark, data_dir, "conversations"), max_turns)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from a benchmark item.

    ``n_near`` also counts matches with up to two inserted words. ``items_sha256`` is the digest of
    the ids of exactly matched items, sorted as strings.
    """
    index = build_index(read_documents(spark, data_dir))
    return measure_contamination(
        index, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        _digest(sort_array(col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        (col("n_hit") > 0).alias("contaminated"),
        "n_near",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in each document, formatted as ``kind:start:end``.

    The per-kind counts and ``base_sha256`` cover rule matches only. ``spans`` also includes the
    ``n_discovered`` identifiers found by patterns.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )

    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in SEED_KINDS
        ],
        _digest(format_spans(filter_spans(*SEED_KINDS))).alias("base_sha256"),
        array_join(format_spans(col("spans")), ",").alias("spans"),
        size(filter_spans(DISCOVERED_KIND)).cast("bigint").alias("n_discovered"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a bigram model trained on six of seven folds.

    To leave worker memory for the model, this limits Arrow batches to 8 MB unless the session
    already sets a limit.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 8_000_000)
    docs = read_documents(spark, data_dir)
    is_held_out = in_fold(*LANGUAGE_MODEL_HELD_OUT)
    model = train_model(docs.filter(~is_held_out))
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.totals.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its connected component.

    Documents are connected if their fingerprints are within a Hamming distance of 3.
    """
    simhash_hex = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return find_near_duplicates(read_documents(spark, data_dir)).select(
        "doc_id", simhash_hex, "component_id"
    )


def nearest_embeddings(
    spark: SparkSession,
    data_dir: str,
    count: int = 20,
    query_every: int = 20,
    scale: int = 64,
) -> DataFrame:
    """Find the nearest neighbours by inner product for each id divisible by ``query_every``.

    Components are first rounded down to multiples of ``1 / scale``. Self-matches are excluded.
    """
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(col("embedding"), scale).alias("vector")
    )
    queries = vectors.filter(col("vec_id") % query_every == 0)
    return top_k(vectors, queries.withColumnRenamed("vec_id", "query_id"), count)


def learn_quality(spark: SparkSession, folder: str) -> QualityModel:
    """Train the quality model on a data directory, holding out a quarter of its labels."""
    labels = read_table(spark, folder, "labels").filter(~in_fold(*QUALITY_HELD_OUT))
    return train_quality_model(read_documents(spark, folder), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it is at least 0.7."""
    score = learn_quality(spark, data_dir).score("text")
    return (
        read_documents(spark, data_dir)
        .select(
            "doc_id", in_fold(*QUALITY_HELD_OUT).alias("held_out"), score.alias("score")
        )
        .withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded bytes."""
    codec = BytePairCodec(spark, read_ranks(tokenizer_file(BPE_FILE, tokenizer_dir)))
    tokenized_docs = read_documents(spark, data_dir).withColumn(
        "coded", codec.round_trip("text")
    )
    return tokenized_docs.select(
        "doc_id",
        size("coded.ids").cast("bigint").alias("n_tokens"),
        _digest(col("coded.ids")).alias("ids_sha256"),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's unigram token count, language and source for data mix budgeting."""
    n_tokens = count_tokens(spark, "text", tokenizer_file(PIECES_FILE, tokenizer_dir))
    return read_documents(spark, data_dir).select(
        "doc_id", n_tokens.alias("n_tokens"), "lang", "source"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by site rules, falling back to its URL's words."""
    classified_pages = classify_pages(read_table(spark, data_dir, "pages"), URL_RULES)
    joined_words = {
        name: array_join(name, " ") for name in ("host_words", "path_words")
    }
    return classified_pages.withColumns(joined_words)
