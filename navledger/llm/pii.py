"""Detect and redact PII by bootstrapping from rule-based seeds.

The words around each seed and candidate define lexical patterns. Patterns and instances form a
bipartite graph that is scored iteratively, as in Snowball (Agichtein and Gravano, 2000): a pattern
is scored from the instances it matches, and a candidate gets the score of its best pattern. For
example, ``call me at +44 20 7946 0000`` yields ``me at _``, which matches a local number whose
other mentions yield further patterns.

Seeds are grouped into families, such as phone numbers or credentials. Patterns are scored per
family and overall, so a family-specific pattern is detected even when other families dominate.

Candidates look like identifiers: six or more characters with a digit or an at sign. Any other
token, such as a user name or a short number, is flagged only where it fills the slot of a
high-confidence pattern. It may be an ordinary word elsewhere, so its other mentions are neither
redacted nor used to learn patterns.
"""

import zlib
from collections.abc import Callable
from functools import partial
from itertools import starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    crc32,
    explode,
    expr,
    inline,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from navledger.llm.documents import (
    ROW_KEY,
    join_on_row_key,
    row_key,
    temp_column_name,
    sanitize_text,
)
from navledger.llm.pii_mentions import (
    PREFILTER_PATTERN,
    find_candidate_spans,
    extract_context_patterns,
    listed_spans,
    pattern_anchors,
    redact,
    get_seed_family,
    find_seed_spans,
    slot_sides,
    find_slot_tokens,
)
from navledger.llm.texts import BoundedCache, map_texts
from navledger.operators.joins import broadcast_if_small, join_lookup
from navledger.session import materialize

DISCOVERED_KIND = "identifier"
ITERATIONS = 4
MIN_CONFIDENCE = 0.5

# z-score for the Wilson lower bound on a pattern's proportion of trusted instances.
_CONFIDENCE_SMOOTHING = 3.0
_CONVERGENCE_TOLERANCE = 0.01
_ALL_FAMILIES = "all"
_KNOWN = "known"
_SPAN_KEY = ("row", "start", "end")
_PREFILTER_BITS = 1 << 23
_MAX_CACHED_CHARS = 1 << 20
_MENTION_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "value": pa.string(),
        "family": pa.string(),
        "patterns": pa.list_(pa.string()),
    }
)


class BootstrapGraph(NamedTuple):
    """Instance-pattern ``edges``, ``trusted`` instances, and the prior probability that an
    instance is a seed of each family (``chances``)."""

    edges: DataFrame
    trusted: DataFrame
    chances: dict[str, float]


def _build_prefilter(values: DataFrame) -> Callable[[str], bool]:
    """Build a bounded-size Bloom filter on ``value``. Remove its false positives with a join."""
    bits = values.select((crc32("value") % _PREFILTER_BITS).alias("bit"))
    bitmap = bits.groupBy(expr("bit div 64")).agg(
        expr("bit_or(shiftleft(1L, int(bit % 64)))")
    )
    bitmap = dict(bitmap.collect())

    def might_contain(value: str) -> bool:
        word_index, bit = divmod(zlib.crc32(value.encode()) % _PREFILTER_BITS, 64)
        return bool(bitmap.get(word_index, 0) >> bit & 1)

    return might_contain


def _scan_mentions(docs: DataFrame, make_extractor: Callable) -> DataFrame:
    """Materialize each document's ``mentions``, replacing each value with an ``instance`` hash."""
    hashed_mentions = transform(
        map_texts(
            "text",
            from_arrow_type(pa.list_(_MENTION_TYPE)).simpleString(),
            make_extractor,
        ),
        lambda m: m.withField("instance", xxhash64(m.value)).dropFields("value"),
    )
    return materialize(
        docs.select(*row_key(), hashed_mentions.alias("mentions")), "mentions"
    )


def _explode_mentions(doc_mentions: DataFrame) -> DataFrame:
    return doc_mentions.select(struct(*ROW_KEY).alias("row"), inline("mentions"))


def _extract_mentions(known_spans: Callable | None, texts: pa.Array) -> pa.Array:
    mentions = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(pc.match_substring_regex(texts, PREFILTER_PATTERN)):
        text = texts[row].as_py()
        seeds = find_seed_spans(text)
        for kind, start, end in (*seeds, *find_candidate_spans(text, seeds)):
            family = kind or get_seed_family(text, start, end)
            patterns = extract_context_patterns(text, start, end)
            mentions[row].append((kind, start, end, text[start:end], family, patterns))
    if known_spans:
        for text, row_mentions in zip(texts.to_pylist(), mentions, strict=True):
            for start, end in sorted(
                known_spans(text) - {m[1:3] for m in row_mentions}
            ):
                patterns = extract_context_patterns(text, start, end)
                row_mentions.append(
                    (None, start, end, text[start:end], _KNOWN, patterns)
                )
    return pa.array(mentions, pa.list_(_MENTION_TYPE))


def _make_slot_finder(
    is_wanted: Callable[[str], bool],
) -> Callable[[pa.Array], pa.Array]:
    sides_cache = BoundedCache(partial(slot_sides, is_wanted), _MAX_CACHED_CHARS)

    def find_mentions(text: str) -> list[tuple]:
        tokens = find_slot_tokens(text, sides_cache.__getitem__, is_wanted)
        return [
            (None, start, end, text[start:end], None, patterns)
            for start, end, patterns in tokens
        ]

    return lambda texts: pa.array(
        [*map(find_mentions, texts.to_pylist())], pa.list_(_MENTION_TYPE)
    )


def find_personal_data(
    docs: DataFrame,
    known: DataFrame | None = None,
    iterations: int = ITERATIONS,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return the PII ``spans`` of each document, with its ``doc_id`` and ``text_hash``.

    A span has a ``kind``, ``start`` and exclusive ``end``, with offsets in code points. Rule
    matches come first, ordered by kind and start. They are followed by ``identifier`` spans: every
    mention of a discovered value, and any other token in the slot of a high-confidence pattern.
    Credentials are always seeds. ``known`` can supply more seeds, in any format, in a ``value``
    column; these match wherever they do not split a word.

    The texts are scanned once, or twice if any pattern reaches ``min_confidence``. Values are
    written to the scratch directory only as hashes.
    """
    known_spans = None
    if known is not None:
        known = known.select(sanitize_text(col("value").cast("string")).alias("value"))
        known = known.where(col("value") != "")
        lengths = [
            length for (length,) in known.select(F.length("value")).distinct().collect()
        ]
        known_spans = partial(listed_spans, lengths, _build_prefilter(known))
    doc_mentions = _scan_mentions(docs, lambda: partial(_extract_mentions, known_spans))
    mentions = _explode_mentions(doc_mentions)
    is_unconfirmed = col("family").eqNullSafe(_KNOWN)
    seeds = mentions.where(~is_unconfirmed).select("instance", "family").dropna()
    if known is not None:
        known_hashes = known.select(xxhash64("value").alias("instance")).distinct()
        confirmed = join_lookup(
            mentions, materialize(known_hashes, "known"), ["instance"], "semi"
        )
        seeds = seeds.union(confirmed.select("instance", lit(_KNOWN)))
        mentions = mentions.where(~is_unconfirmed).unionByName(
            confirmed.where(is_unconfirmed)
        )

    graph = bootstrap(mentions, seeds, iterations, min_confidence)
    span = struct(lit(DISCOVERED_KIND).alias("kind"), "start", "end")
    matches = join_lookup(
        mentions.where(col("kind").isNull()), graph.trusted, ["instance"], "semi"
    )
    matches = matches.select(*_SPAN_KEY)
    if iterations and graph.chances:
        patterns = _select_confident_patterns(graph, min_confidence)
        if not patterns.isEmpty():
            matches = matches.union(
                _find_slot_mentions(docs, graph, patterns, min_confidence)
            )
    discovered = matches.groupBy("row").agg(
        sort_array(collect_set(span)).alias("discovered")
    )
    discovered = broadcast_if_small(materialize(discovered, "discovered-spans"))
    rule_spans = transform(
        F.filter("mentions", lambda mention: mention.kind.isNotNull()),
        lambda mention: mention.dropFields("instance", "family", "patterns"),
    )
    return doc_mentions.join(discovered, struct(*ROW_KEY) == col("row"), "left").select(
        *ROW_KEY, concat(rule_spans, coalesce("discovered", array())).alias("spans")
    )


def _find_slot_mentions(
    docs: DataFrame, graph: BootstrapGraph, patterns: DataFrame, min_confidence: float
) -> DataFrame:
    """Return the spans of non-candidate tokens that fill the slot of a high-confidence pattern.

    Each pattern is rescored with these tokens added to its instances. This lets ``at _``
    distinguish a phone number from a part number without flagging every word after ``at``.
    """

    @arrow_udf("array<string>")
    def with_anchors(batch: pa.Array) -> pa.Array:
        expanded = [
            [pattern, *pattern_anchors(pattern)] for pattern in batch.to_pylist()
        ]
        return pa.array(expanded, pa.list_(pa.string()))

    is_wanted = _build_prefilter(
        patterns.select(explode(with_anchors("pattern")).alias("value"))
    )
    tokens = _explode_mentions(
        _scan_mentions(docs, partial(_make_slot_finder, is_wanted))
    ).select(*_SPAN_KEY, "instance", explode("patterns").alias("pattern"))
    edges = graph.edges.unionByName(tokens.select("instance", "pattern"))
    edges = join_lookup(edges, patterns, ["pattern"], "semi").distinct()
    confirmed_patterns = _select_confident_patterns(
        graph._replace(edges=edges), min_confidence
    )
    return join_lookup(tokens, confirmed_patterns, ["pattern"], "semi").select(
        *_SPAN_KEY
    )


def bootstrap(
    mentions: DataFrame, seeds: DataFrame, iterations: int, min_confidence: float
) -> BootstrapGraph:
    """Build the graph, assigning ``trust`` and ``family`` to each seed and discovered ``instance``.

    ``mentions`` has ``instance`` and ``patterns`` columns; ``seeds`` has ``instance`` and a
    low-cardinality ``family``. Edges are deduplicated, so duplicate texts add no weight. Iteration
    stops early once the total trust converges.
    """
    trusted = seeds = materialize(
        _select_best_votes(seeds.withColumn("trust", lit(1.0))), "seeds"
    )
    seed_counts = dict(seeds.groupBy("family").count().collect())
    total_trust = seed_counts[_ALL_FAMILIES] = sum(seed_counts.values())
    n_instances = mentions.select("instance").distinct().count()
    edges = mentions.select("instance", explode("patterns").alias("pattern")).distinct()
    if not total_trust:
        return BootstrapGraph(edges, seeds, {})
    edges = materialize(edges, "pattern-graph")
    priors = {
        family: n / n_instances for family, n in seed_counts.items() if n < n_instances
    }
    if total_trust == n_instances:
        # If every instance is a seed of the same family, plain tokens are the only negatives.
        return BootstrapGraph(edges, seeds, priors or {_ALL_FAMILIES: 0.0})

    for _ in range(iterations):
        patterns = _select_confident_patterns(
            BootstrapGraph(edges, trusted, priors), min_confidence
        )
        matched_edges = join_lookup(edges, patterns, ["pattern"])
        votes = matched_edges.select(
            "instance", col("confidence").alias("trust"), "family"
        )
        trusted = materialize(_select_best_votes(votes.unionByName(seeds)), "trust")
        previous_trust = total_trust
        total_trust = trusted.agg(F.sum("trust")).first()[0]
        if total_trust - previous_trust < _CONVERGENCE_TOLERANCE:
            break
    return BootstrapGraph(edges, trusted, priors)


def _select_confident_patterns(
    graph: BootstrapGraph, min_confidence: float
) -> DataFrame:
    patterns = compute_pattern_confidence(*graph).where(
        col("confidence") >= min_confidence
    )
    return materialize(patterns, "patterns")


def _select_best_votes(votes: DataFrame) -> DataFrame:
    best_vote = F.max(struct("trust", "family")).alias("best")
    return votes.groupBy("instance").agg(best_vote).select("instance", "best.*")


def compute_pattern_confidence(
    edges: DataFrame, trusted: DataFrame, priors: dict[str, float]
) -> DataFrame:
    """Return each pattern's highest-scoring ``family`` and the corresponding ``confidence``.

    Confidence is 1 if the pattern is certain to match only trusted instances of the family, and 0
    if its precision equals the family's base rate in ``priors``. Precision is estimated with the
    Wilson lower bound, so a few chance matches cannot produce a high score.
    """

    def score_family(family: str, prior: float) -> Column:
        in_family = lit(True) if family == _ALL_FAMILIES else col("family") == family
        precision = avg(coalesce(when(in_family, col("trust")), lit(0.0)))
        n = count("*")
        z_squared = _CONFIDENCE_SMOOTHING**2
        margin = _CONFIDENCE_SMOOTHING * sqrt(
            n * precision * (1 - precision) + z_squared / 4
        )
        lower_bound = (n * precision + z_squared / 2 - margin) / (n + z_squared)
        confidence = F.round((lower_bound - prior) / (1 - prior), 9)
        return struct(confidence.alias("confidence"), lit(family).alias("family"))

    return (
        join_lookup(edges, trusted, ["instance"], "left")
        .groupBy("pattern")
        .agg(array_max(array(*starmap(score_family, priors.items()))).alias("best"))
        .select("pattern", "best.*")
    )


def redact_personal_data(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Return all rows of ``docs`` with PII replaced by placeholders.

    ``n_chars``, if present, is updated for redacted texts. All other values, including nulls, are
    preserved.
    """
    spans_col = temp_column_name()
    redacted_col = temp_column_name()
    pii_spans = find_personal_data(docs, known).where(size("spans") > 0).distinct()

    @arrow_udf("string")
    def replace_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), span_lists.to_pylist(), strict=True)
        return pa.array(
            [
                text and redact(text, [tuple(span.values()) for span in spans])
                for text, spans in rows
            ],
            pa.string(),
        )

    updates = {"text": coalesce(redacted_col, "text")}
    if "n_chars" in docs.columns:
        length = F.length(redacted_col).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = coalesce(length, "n_chars")
    return (
        join_on_row_key(docs, pii_spans.withColumnRenamed("spans", spans_col), "left")
        .withColumn(
            redacted_col,
            replace_spans(when(col(spans_col).isNotNull(), sanitize_text()), spans_col),
        )
        .withColumns(updates)
        .drop(spans_col, redacted_col)
    )
