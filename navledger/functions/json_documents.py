"""Strict, schema-based parsing of the price service's JSON, entirely in the JVM.

Leaf values are read as strings and cast afterwards, so quoted and unquoted numbers parse the same
way. Keys are matched by name, extra keys are ignored, and duplicate keys use the last value.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    concat,
    create_map,
    flatten,
    from_json,
    get,
    json_object_keys,
    lit,
    map_keys,
    regexp_replace,
    struct,
    to_json,
    transform,
    when,
    zip_with,
)

from navledger.functions.evaluation import bind_once
from navledger.functions.values import parse_code, parse_day_first_date, parse_price

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Sentinel value that is not expected to appear in any document.
_END_SENTINEL = "navledger_end_of_document"

_META_SCHEMA = (
    "STRUCT<fund_house: STRING, scheme_type: STRING, scheme_category: STRING, "
    "scheme_code: STRING, scheme_name: STRING>"
)
_PRICE_POINT_SCHEMA = "STRUCT<date: STRING, nav: STRING>"
_LIST_ENTRY_SCHEMA = "STRUCT<schemeCode: STRING, schemeName: STRING>"
_GENERIC_OBJECT_SCHEMA = "MAP<STRING, STRING>"


def is_json(body: Column) -> Column:
    """Check whether ``body`` is exactly one well-formed JSON document. Never returns null.

    ``from_json`` stops after the first value and ignores trailing content. Wrapping the body in
    an array, followed by a sentinel element, forces the parser to consume all of it.
    """
    pair = from_json(
        concat(lit("["), body, lit(f',"{_END_SENTINEL}"]')),
        "ARRAY<STRING>",
        _STRICT_JSON_OPTIONS,
    )
    return get(pair, 1).eqNullSafe(_END_SENTINEL)


def is_json_object(body: Column) -> Column:
    """Check whether ``body`` is exactly one well-formed JSON object. Never returns null."""
    return body.rlike(r"\A\s*\{") & is_json(body)


def is_json_array(body: Column) -> Column:
    """Check whether ``body`` is exactly one well-formed JSON array. Never returns null."""
    return body.rlike(r"\A\s*\[") & is_json(body)


def _parse_strict_object(body: Column, fields: str) -> Column:
    """Validate and parse ``body`` into a struct with the given fields in a single pass.

    Returns null unless it is exactly one well-formed object whose values all match the schema.
    As in :func:`is_json`, a sentinel element is appended to detect trailing content.
    """
    prefix = f'{{"{_END_SENTINEL}":['
    suffix = f',{{"{_END_SENTINEL}":true}}]}}'
    parsed = from_json(
        concat(lit(prefix), body, lit(suffix)),
        f"{_END_SENTINEL} ARRAY<STRUCT<{fields}, {_END_SENTINEL}: BOOLEAN>>, misfit STRING",
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "misfit"},
    )

    def unwrap_if_valid(wrapper: Column) -> Column:
        pair = wrapper[_END_SENTINEL]
        is_valid = wrapper["misfit"].isNull() & get(pair, 1)[_END_SENTINEL]
        return when(is_valid, pair[0].dropFields(_END_SENTINEL))

    return bind_once(parsed, unwrap_if_valid)


def _parse_array_elements(array_text: Column, element_type: str) -> Column:
    """Parse each element of a well-formed JSON array separately. Non-objects become null."""
    # When read as a string, an object is indistinguishable from a string containing its JSON.
    # After masking escape sequences, only the actual object still contains quotes.
    without_escapes = regexp_replace(array_text, r"\\.", "_")
    return zip_with(
        from_json(array_text, "ARRAY<STRING>", _STRICT_JSON_OPTIONS),
        from_json(without_escapes, "ARRAY<STRING>", _STRICT_JSON_OPTIONS),
        lambda text, masked: when(
            masked.contains('"'), from_json(text, element_type, _STRICT_JSON_OPTIONS)
        ),
    )


def _extract_member(
    body: Column, key: str, container_type: str, open_bracket: str
) -> Column:
    """Extract a well-formed object's member as JSON if its last value is a ``container_type``."""
    text = from_json(body, f"{key} STRING", _STRICT_JSON_OPTIONS)[key]
    is_container = from_json(body, f"{key} {container_type}", _STRICT_JSON_OPTIONS)[
        key
    ].isNotNull()
    return when(text.startswith(open_bracket) & is_container, text)


def _parse_document(body: Column, meta_type: str, element_type: str) -> Column:
    """Parse ``body`` into ``STRUCT<meta, data>`` with the given types; null if not a JSON object.

    Nearly all documents match the schema. The rest fall back to parsing each value separately,
    so one invalid value does not discard the others.
    """
    fallback = struct(
        from_json(
            _extract_member(body, "meta", _GENERIC_OBJECT_SCHEMA, "{"),
            meta_type,
            _STRICT_JSON_OPTIONS,
        ).alias("meta"),
        _parse_array_elements(
            _extract_member(body, "data", "ARRAY<STRING>", "["), element_type
        ).alias("data"),
    )
    parsed = _parse_strict_object(
        body, f"meta: {meta_type}, data: ARRAY<{element_type}>"
    )
    return coalesce(parsed, when(is_json_object(body), fallback))


def parse_price_document(body: Column) -> Column:
    """Parse a price document into ``STRUCT<meta, data>``; null unless ``body`` is a JSON object.

    ``meta`` is null unless it is an object, and ``data`` is null unless it is an array.
    Non-object elements have a null date and price.
    """
    return _parse_document(body, _META_SCHEMA, _PRICE_POINT_SCHEMA)


def typed_point(point: Column) -> Column:
    """Convert an element of ``data`` to ``STRUCT<nav_date, nav>``. Invalid values become null."""
    return struct(
        parse_day_first_date(point["date"]).alias("nav_date"),
        parse_price(point["nav"]).alias("nav"),
    )


def extract_document_keys(body: Column) -> Column:
    """Map each document section (``top``, ``meta`` and ``data``) to its distinct keys.

    Returns null unless ``body`` is a JSON object.
    """

    def collect_section_keys(document: Column) -> Column:
        element_keys = transform(array_compact(document["data"]), lambda e: map_keys(e))
        keys = create_map(
            lit("top"),
            array_distinct(json_object_keys(body)),
            lit("meta"),
            array_distinct(map_keys(document["meta"])),
            lit("data"),
            array_distinct(flatten(element_keys)),
        )
        return when(document.isNotNull(), keys)

    return bind_once(
        _parse_document(body, _GENERIC_OBJECT_SCHEMA, _GENERIC_OBJECT_SCHEMA),
        collect_section_keys,
    )


def parse_scheme_list(body: Column) -> Column:
    """A page of the scheme list as ``ARRAY<STRUCT<scheme_code, scheme_name>>``.

    Null unless ``body`` is a JSON array. A faulty element keeps its place, with null fields.
    """

    def parse_entry(entry: Column) -> Column:
        return struct(
            parse_code(entry["schemeCode"]).alias("scheme_code"),
            entry["schemeName"].alias("scheme_name"),
        )

    wrapped = concat(lit('{"entries":'), body, lit("}"))
    parsed = _parse_strict_object(wrapped, f"entries: ARRAY<{_LIST_ENTRY_SCHEMA}>")[
        "entries"
    ]
    entries = coalesce(parsed, _parse_array_elements(body, _LIST_ENTRY_SCHEMA))
    return when(is_json_array(body), transform(entries, parse_entry))


def encode_task(scheme_code: Column, crawl_historical: Column) -> Column:
    """Encode a crawl task as a JSON queue message, with the scheme code as a string."""
    return to_json(
        struct(
            scheme_code.cast("string").alias("scheme_code"),
            crawl_historical.alias("crawl_historical"),
        )
    )


def decode_task(body: Column) -> Column:
    """Decode a queue message into ``STRUCT<scheme_code, crawl_historical>``.

    The code is null if the message cannot be parsed. Only JSON ``true`` requests the full history;
    the string ``"true"``, any other value or a missing value requests the latest price.
    """
    raw_task = _parse_strict_object(
        body, "scheme_code: STRING, crawl_historical: STRING"
    )
    parsed_flag = from_json(body, "crawl_historical BOOLEAN", _STRICT_JSON_OPTIONS)[
        "crawl_historical"
    ]

    def parse_fields(task: Column) -> Column:
        is_true = task["crawl_historical"].eqNullSafe("true") & parsed_flag.eqNullSafe(
            True
        )
        return struct(
            parse_code(task["scheme_code"]).alias("scheme_code"),
            is_true.alias("crawl_historical"),
        )

    return bind_once(raw_task, parse_fields)
