"""Expressions for parsing CSV text stored in a column.

`from_csv` requires a fixed schema and tolerates invalid quoting, but delivered files have varying
columns and must be rejected when malformed, so the text is parsed with regular expressions.
All quantifiers are possessive: matching takes linear time and constant stack at any file size.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    when,
)

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_ANY_FIELD = rf'(?:"{_INSIDE_QUOTES}"|[^",\n]*+)'
_WELL_QUOTED_FILE = rf"\A{_ANY_FIELD}(?:(?:,|\r?\n){_ANY_FIELD})*+\z"
_RECORD = r'(?:"[^"]*+"|[^"\r\n]++|\r(?!\n))++'
_FIELD_AND_COMMA = rf'"?+((?<="){_INSIDE_QUOTES}|[^,]*+)"?+,'


def strip_byte_order_mark(text: Column) -> Column:
    """Remove the leading byte-order mark, if present."""
    return when(text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def is_well_quoted(text: Column) -> Column:
    """Check whether every quote opens a field, closes one or is escaped inside one (RFC 4180)."""
    return ~text.contains('"') | text.rlike(_WELL_QUOTED_FILE)


def split_records(text: Column) -> Column:
    """Split correctly quoted text into non-empty records, preserving line breaks inside quotes."""
    return regexp_extract_all(text, lit(_RECORD), 0)


def split_fields(record: Column) -> Column:
    """Split a correctly quoted record into fields and strip their enclosing quotes."""
    extracted_fields = regexp_extract_all(
        concat(record, lit(",")), lit(_FIELD_AND_COMMA), 1
    )
    return when(record.contains('"'), extracted_fields).otherwise(split(record, ","))


def unescape(field: Column) -> Column:
    """Unescape doubled quotes in a field returned by `split_fields`."""
    return replace(field, lit('""'), lit('"'))


def header_names(record: Column) -> Column:
    """Parse the column names from a header record."""
    return transform(split_fields(record), unescape)


def is_boolean(value: Column) -> Column:
    """Check whether the value is 'true' or 'false', ignoring ASCII case."""
    return value.rlike(r"\A(?i:true|false)\z")


def is_integer(value: Column) -> Column:
    """Check for 1 to 18 ASCII digits with an optional leading '-', which always fits a bigint."""
    return value.rlike(r"\A-?[0-9]{1,18}\z")


def is_number(value: Column) -> Column:
    """Check whether the value is a plain decimal number, without exponent or padding."""
    return value.rlike(r"\A-?[0-9]++(?:\.[0-9]++)?\z")


def parse_tinyint(value: Column) -> Column:
    """Parse a plain integer from -128 to 127 as a tinyint; return null otherwise."""
    return when(value.rlike(r"\A-?[0-9]++\z"), value.try_cast("tinyint"))


def parse_bigint(value: Column) -> Column:
    """Parse a value that satisfies `is_integer` as a bigint; return null otherwise."""
    return when(is_integer(value), value.try_cast("bigint"))


def parse_flag(value: Column) -> Column:
    """Parse a boolean literal or a number (nonzero is true) as a boolean; return null otherwise."""
    parsed_literal = when(is_boolean(value), octet_length(value) == len("true"))
    return parsed_literal.when(is_number(value), value.rlike("[1-9]"))


def parse_count(value: Column) -> Column:
    """Parse one to nine ASCII digits as an int; return null otherwise."""
    return when(value.rlike(r"\A[0-9]{1,9}\z"), value.try_cast("int"))


def parse_instant(value: Column) -> Column:
    """Parse an ISO 8601 date or datetime as a timestamp (UTC by default); return null otherwise."""
    with_time = regexp_replace(value, r"\A(\d{4}-\d\d-\d\d)\z", "$1 00:00:00")
    with_zone = regexp_replace(with_time, r"([ T]\d\d:\d\d:[\d.]+)\z", "$1Z")
    return when(
        with_time.rlike(r"\A\d{4}-\d\d-\d\d[ T]\d\d:\d\d:"),
        with_zone.try_cast("timestamp"),
    )
