"""Detect benchmark contamination in training documents using a positional index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from navledger.llm.documents import ROW_KEY, join_on_row_key
from navledger.llm.phrase_index import (
    build_index,
    find_passages,
    get_indexed_documents,
    tokenize_text,
)

WINDOW_WORDS = 10
SLOP = 2


def build_item_windows(items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Return every sliding window of ``size`` ``words`` in the ``text`` of each ``item_id``.

    A shorter item produces a single window, and an item with no words produces none.
    """
    last_start = greatest(F.size("words") - size + 1, lit(1))
    return (
        items.select("item_id", tokenize_text("text").alias("words"))
        .withColumn("start", explode(sequence(lit(1), last_start)))
        .select("item_id", F.slice("words", "start", size).alias("words"))
        .filter(F.size("words") > 0)
    )


def measure_contamination(
    index: DataFrame,
    items: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = SLOP,
) -> DataFrame:
    """Measure the overlap between each indexed document and the benchmark ``items``.

    Of a document's ``n_words``, ``n_hit`` are covered by an exact window match, and ``n_near`` by
    a match with up to ``slop`` inserted words. ``item_ids`` is the sorted list of distinct items
    with an exact match. Items with a null id count toward the overlap but are not listed.
    """
    span = struct("start", "end")
    exact = col("exact")
    match_stats = (
        find_passages(index, build_item_windows(items, window_words), slop)
        .groupBy(struct(*ROW_KEY).alias("row"))
        .agg(
            _count_covered_words(collect_set(when(exact, span))).alias("n_hit"),
            _count_covered_words(collect_set(span)).alias("n_near"),
            sort_array(collect_set(when(exact, col("item_id")))).alias("item_ids"),
        )
    )
    return (
        get_indexed_documents(index)
        .join(match_stats, struct(*ROW_KEY) == col("row"), "left")
        .fillna(0, ["n_hit", "n_near"])
        .withColumn("item_ids", coalesce("item_ids", array()))
        .select("doc_id", "n_words", "n_hit", "n_near", "item_ids")
    )


def _count_covered_words(spans: Column) -> Column:
    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc.reach, span.end)
        new_words = max_end - greatest(acc.reach, span.start)
        return struct((acc.words + new_words).alias("words"), max_end.alias("reach"))

    zero = lit(0).cast("bigint")
    initial = struct(zero.alias("words"), zero.alias("reach"))
    return aggregate(sort_array(spans), initial, merge_span, lambda acc: acc.words)


def drop_contaminated(
    docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Drop the rows of ``docs`` that match any benchmark item window, preserving all columns."""
    passages = find_passages(
        build_index(docs), build_item_windows(items, window_words), slop
    )
    return join_on_row_key(docs, passages.select(*ROW_KEY).distinct(), "anti")
