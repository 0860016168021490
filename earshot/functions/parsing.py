"""Parsers from raw strings to typed values. Malformed input yields null, never an error."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from earshot.functions.clock import from_epoch_seconds

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_TSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^\t]*+)\t'
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]{1,3})?\z"
_DATETIME_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
)
_TIMEZONE_PATTERN = r"(Z|[+-][0-9]{2}:[0-9]{2})"
_TIMEZONE_FORMAT_CHARS = frozenset("OVXZxz")
_SUB_MICROSECOND_PATTERN = r"(?<=\.[0-9]{6})[0-9]+"

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def split_fields(line: Column) -> Column:
    """Split a TSV line into fields. Fields may be double-quoted, with inner quotes doubled."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.like('"%"'), unescaped).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit("\t")), F.lit(_TSV_FIELD_PATTERN)
    )
    return F.when(line.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(line, "\t")
    )


def parse_integer(text: Column) -> Column:
    """Parse a base-10 integer as a bigint."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_flag(text: Column) -> Column:
    """Parse `true` or `false` as a boolean, ignoring case."""
    return F.when(text.rlike(r"\A(?i:true|false)\z"), text.try_cast("boolean"))


def parse_timestamp(text: Column, patterns: Sequence[str] = ()) -> Column:
    """Parse an ISO timestamp with optional fractional seconds. The time zone defaults to UTC.

    Other formats fall back to `patterns`, which are Spark datetime patterns tried in order.
    """
    iso_with_zone = F.when(
        text.rlike(rf"{_DATETIME_PATTERN}{_TIMEZONE_PATTERN}\z"), text
    ).when(text.rlike(rf"{_DATETIME_PATTERN}\z"), F.concat(text, F.lit("Z")))
    truncated_to_micros = F.regexp_replace(text, _SUB_MICROSECOND_PATTERN, "")
    fallbacks = [
        _parse_by_pattern(truncated_to_micros, pattern) for pattern in patterns
    ]
    return F.coalesce(iso_with_zone.try_cast("timestamp"), *fallbacks)


def _parse_by_pattern(text: Column, pattern: str) -> Column:
    format_chars = "".join(pattern.split("'")[::2])
    if _TIMEZONE_FORMAT_CHARS.isdisjoint(format_chars):
        # Force UTC, as Spark would otherwise assume the session time zone.
        text = F.concat(text, F.lit(" Z"))
        pattern = f"{pattern} X"
    return F.try_to_timestamp(text, F.lit(pattern))


def parse_epoch_seconds(text: Column) -> Column:
    """Parse decimal epoch seconds as a timestamp."""
    return from_epoch_seconds(
        F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("decimal(18, 6)"))
    )


def is_json_object(text: Column | str) -> Column:
    """Check whether the text is exactly one valid JSON object.

    Spark's JSON parsers stop after the first value and ignore trailing content, so the text is
    parsed inside two wrappers, once as an array element and once as an object field. Trailing
    content can be a valid continuation of one but never both, so at least one check fails.
    """

    def parses_in_wrapper(template: str, value_type: str) -> Column:
        prefix, suffix = f'[{{"value":{template},"closed":true}}]'.split("{}")
        schema = f"array<struct<value: {value_type}, closed: boolean>>"
        parsed = F.from_json(
            F.concat(F.lit(prefix), text, F.lit(suffix)), schema, STRICT_JSON_OPTIONS
        )
        return F.equal_null(F.to_json(parsed), F.lit(prefix + "{}" + suffix))

    return parses_in_wrapper("[{}]", "array<struct<>>") & parses_in_wrapper(
        "{}", "struct<>"
    )
