"""Chat template formatting and parsing, using only native Spark expressions.

A formatted conversation looks like this, all on one line::

    <s>[SYSTEM]Be brief.[/SYSTEM][INST]Hello.[MORE]Anyone there?[/INST][REPLY]Yes.</s>
    [ROLE]tool[TEXT]42[/TEXT]

Adjacent turns with the same role are merged into one block, separated by ``[MORE]``. Control
strings in a text or role are escaped by inserting a backslash after their first character, in
addition to any already there. Content is thus never mistaken for a marker and parsing is lossless.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    floor,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_element_at,
    when,
)

from navledger.llm.documents import sanitize_text
from navledger.operators.joins import join_lookup
from navledger.operators.ranks import with_positions
from navledger.session import materialize

BEGIN, MORE = "<s>", "[MORE]"
# Opening and closing block markers for the standard roles.
ROLE_MARKERS = {
    "system": ("[SYSTEM]", "[/SYSTEM]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
# Markers for custom roles: before the role name, before the text and after the text.
ROLE = "[ROLE]"
TEXT = "[TEXT]"
END_TEXT = "[/TEXT]"
TRAINED_ROLE = "assistant"
MAX_TURNS = 1024

_OPENING_MARKERS = [opener for opener, _ in ROLE_MARKERS.values()] + [ROLE]
_CLOSING_MARKERS = [closer for _, closer in ROLE_MARKERS.values()] + [END_TEXT]
CONTROL_STRINGS = [BEGIN, MORE, TEXT, *_OPENING_MARKERS, *_CLOSING_MARKERS]


def _control_pattern(suffix: str) -> str:
    """Build a regex for a control string's first character (escaped or not) plus ``suffix``."""
    marker_tails = "|".join(
        rf"(?<={re.escape(marker[0])})\\*+{re.escape(marker[1:])}"
        for marker in CONTROL_STRINGS
    )
    return rf"([<\[])(?={marker_tails}){suffix}"


def escape(text: Column) -> Column:
    """Escape all control strings in ``text``."""
    return regexp_replace(text, _control_pattern(""), r"$1\\")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return regexp_replace(text, _control_pattern(r"\\"), "$1")


def format_conversations(turns: DataFrame, max_turns: int = MAX_TURNS) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training examples.

    Returns ``conv_id``, ``segment``, ``n_segments``, the ``formatted`` text and its ``loss_mask``:
    the ``start`` and exclusive ``end`` offsets of each assistant text, in code points.
    Each conversation produces one example (segment 0) unless it exceeds ``max_turns`` turns, in
    which case it is split into segments of that size so no task has to hold all of it.
    Concatenating the segments in order reproduces the full text; mask offsets are relative to
    their segment. If a split falls within a block, the later segment has that block's role as
    ``open_role``.

    Turns are ordered by number (nulls last), then by role and text. A null role or text is treated
    as empty, duplicate rows are kept as separate turns, and null ids form one conversation.
    """
    sort_key = struct(
        col("turn").isNull().alias("unnumbered"),
        col("turn").alias("number"),
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    # Wrap the id in a struct to make the join key null-safe.
    keyed_df = turns.select(
        struct("conv_id").alias("conversation"), sort_key.alias("turn")
    )
    side, blocks = col("side"), col("blocks")
    prev_role = col("role_before")
    next_role = col("role_after")
    prefix = when(col("segment") == 0, BEGIN).otherwise("")

    def render_pieces(block: Column, index: Column) -> Column:
        is_open = (index == 0) & (block.role == prev_role)
        stays_open = (index == size(blocks) - 1) & (block.role == next_role)
        return _render_block(block, is_open, stays_open)

    return (
        _split_into_segments(keyed_df, max_turns)
        .groupBy("conversation", "segment", "n_segments")
        .agg(
            sort_array(collect_list(when(side == 0, col("turn")))).alias("turns"),
            F.max(when(side < 0, col("turn.role"))).alias("role_before"),
            F.max(when(side > 0, col("turn.role"))).alias("role_after"),
        )
        .withColumn("blocks", _merge_adjacent_turns(col("turns")))
        .withColumn("pieces", flatten(transform(blocks, render_pieces)))
        .select(
            "conversation.conv_id",
            "segment",
            "n_segments",
            concat(prefix, array_join("pieces.text", "")).alias("formatted"),
            _build_loss_mask(col("pieces"), length(prefix)).alias("loss_mask"),
            when(blocks[0].role == prev_role, prev_role).alias("open_role"),
        )
    )


def _split_into_segments(df: DataFrame, max_turns: int) -> DataFrame:
    """Assign turns to segments of at most ``max_turns`` turns.

    ``side`` is 0 for a segment's own turns, -1 for the preceding turn and 1 for the following turn.
    """
    turn_counts = df.groupBy("conversation").count().filter(col("count") > max_turns)
    long_convs = materialize(turn_counts, "long-conversations")
    max_group_size = long_convs.agg(F.max("count")).first()[0]
    single_segment_cols = {
        "segment": lit(0).cast("bigint"),
        "n_segments": lit(1).cast("bigint"),
        "side": lit(0),
    }
    if max_group_size is None:
        return df.withColumns(single_segment_cols)
    short_df, long_df = (
        join_lookup(df, long_convs, ["conversation"], how) for how in ("anti", "semi")
    )
    neighbour_pos = col("position") - col("side")
    segment = floor(neighbour_pos / max_turns)
    own_segment = floor(col("position") / max_turns)
    crosses_boundary = (segment != own_segment) & neighbour_pos.between(
        0, col("group_size") - 1
    )
    segmented_df = (
        with_positions(long_df, ["conversation"], ["turn"], max_group_size)
        .withColumn("side", explode(lit([-1, 0, 1])))
        .filter((col("side") == 0) | crosses_boundary)
        .select(
            *df.columns,
            segment.alias("segment"),
            ceil(col("group_size") / max_turns).alias("n_segments"),
            "side",
        )
    )
    return short_df.withColumns(single_segment_cols).unionByName(segmented_df)


def _merge_adjacent_turns(turns: Column) -> Column:
    """Merge sorted, adjacent same-role turns into blocks of ``role`` and escaped ``texts``."""

    def add_turn(blocks: Column, turn: Column) -> Column:
        last_block = try_element_at(blocks, lit(-1))
        text = escape(turn.text)
        new_block = struct(turn.role.alias("role"), array(text).alias("texts"))
        merged = last_block.withField("texts", array_append(last_block.texts, text))
        prev_blocks = F.slice(blocks, 1, size(blocks) - 1)
        return when(
            last_block.role == turn.role, array_append(prev_blocks, merged)
        ).otherwise(array_append(blocks, new_block))

    return aggregate(
        turns, array().cast("array<struct<role:string,texts:array<string>>>"), add_turn
    )


def _role_marker(role: Column, marker_index: int, default: Column) -> Column:
    cases = [
        when(role == name, markers[marker_index])
        for name, markers in ROLE_MARKERS.items()
    ]
    return coalesce(*cases, default)


def _opening_marker(role: Column) -> Column:
    return _role_marker(role, 0, concat(lit(ROLE), escape(role), lit(TEXT)))


def _closing_marker(role: Column) -> Column:
    return _role_marker(role, 1, lit(END_TEXT))


def _render_block(block: Column, is_open: Column, stays_open: Column) -> Column:
    """Render a block as ordered markers and texts, each with a ``trained`` flag for the loss mask.

    ``is_open`` means the block began in an earlier segment; ``stays_open`` means it continues
    into the next one.
    """

    def make_piece(text: Column, trained: Column | bool = False) -> Column:
        return struct(text.alias("text"), lit(trained).alias("trained"))

    def render_turn(text: Column, index: Column) -> Column:
        marker = when((index > 0) | is_open, MORE).otherwise(
            _opening_marker(block.role)
        )
        return array(make_piece(marker), make_piece(text, block.role == TRAINED_ROLE))

    closer = when(stays_open, "").otherwise(_closing_marker(block.role))
    return array_append(
        flatten(transform(block.texts, render_turn)), make_piece(closer)
    )


def _build_loss_mask(pieces: Column, start: Column) -> Column:
    def update_state(state: Column, piece: Column) -> Column:
        end = state.at + length(piece.text)
        span = struct(state.at.alias("start"), end.alias("end"))
        spans = when(piece.trained, array_append(state.spans, span)).otherwise(
            state.spans
        )
        return struct(end.alias("at"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start:int,end:int>>")
    initial_state = struct(start.alias("at"), empty_spans.alias("spans"))
    return aggregate(pieces, initial_state, update_state, lambda state: state.spans)


def parse_turns(formatted: Column, open_role: Column | None = None) -> Column:
    """Parse a formatted example back into the ``role`` and ``text`` of each turn.

    Turns that continue a block from an earlier segment are assigned ``open_role``.
    """

    def parse_role(block: Column) -> Column:
        cases = [
            when(block.startswith(opener), name)
            for name, (opener, _) in ROLE_MARKERS.items()
        ]
        custom_role = substring_index(substring_index(block, TEXT, 1), ROLE, -1)
        explicit_role = coalesce(*cases, unescape(custom_role))
        return when(block.startswith(MORE), open_role).otherwise(explicit_role)

    def parse_block(block: Column, role: Column) -> Column:
        prefix_len = when(block.startswith(MORE), len(MORE)).otherwise(
            length(_opening_marker(role))
        )
        suffix_len = coalesce(
            *[when(block.endswith(closer), len(closer)) for closer in _CLOSING_MARKERS],
            lit(0),
        )
        texts = split(
            block.substr(prefix_len + 1, length(block) - prefix_len - suffix_len),
            re.escape(MORE),
        )
        return transform(
            texts, lambda text: struct(role.alias("role"), unescape(text).alias("text"))
        )

    parts = split(formatted, f"(?={'|'.join(map(re.escape, _OPENING_MARKERS))})")
    blocks = F.filter(parts, lambda part: part != BEGIN)
    return flatten(
        transform(blocks, lambda block: parse_block(block, parse_role(block)))
    )


def extract_trained_text(formatted: Column, loss_mask: Column) -> Column:
    """Unescape the text spans selected by a loss mask and concatenate them without a separator."""
    spans = transform(
        loss_mask,
        lambda span: unescape(formatted.substr(span.start + 1, span.end - span.start)),
    )
    return array_join(spans, "")
