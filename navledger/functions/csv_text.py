"""Parse records and fields from a string column containing whole CSV files."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    instr,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

# Quoting only applies at the start of a field; quoted fields may contain commas, line breaks and
# doubled quotes. Possessive quantifiers keep matching linear and avoid stack overflows on long
# fields.
_QUOTED_PATTERN = '(?:"(?:[^"]++|"")*+")?+'
_FIELD_PATTERN = _QUOTED_PATTERN + r"(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = rf"(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def split_csv_records(content: Column) -> Column:
    """Split CSV content into records, skipping the header and empty lines. Accepts LF or CRLF."""
    header_end = instr(content, "\n")
    after_header = when(header_end > 0, substr(content, header_end + 1))
    return regexp_extract_all(after_header, lit(_RECORD_PATTERN), 0)


def _unquote_field(field: Column) -> Column:
    inner = substr(field, lit(2), length(field) - 2)
    is_quoted = field.rlike(r'(?s)\A".*"\z')
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)


def split_csv_fields(record: Column) -> Column:
    """Split a record into an array of fields. Whitespace is preserved; backslashes are literal."""
    fields = regexp_extract_all(
        concat(lit(","), record), lit(f",({_FIELD_PATTERN})"), 1
    )
    has_quotes = record.contains('"')
    return when(has_quotes, transform(fields, _unquote_field)).otherwise(
        split(record, ",")
    )
