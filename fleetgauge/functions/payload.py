"""Expressions for parsing a message's key and JSON body. They never raise on invalid input.

``parse_typed_fields`` is the fast path. When a value's JSON type matters, fields are parsed as *tokens*: a string
becomes its text prefixed with a space, null stays null, and any other value becomes its JSON text.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fleetgauge import schemas

NUMERIC_FIELDS = ("timestamp", "temperature", "event_duration")

# Prefix that distinguishes string tokens from all other tokens.
STRING_MARKER = " "

# Maps a token's first character to its JSON type. Any other token is a number.
_JSON_TYPES_BY_FIRST_CHAR = {
    STRING_MARKER: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}

# Matches number tokens and the string forms of non-finite numbers, which have no JSON literal.
_NUMERIC_TOKEN_PATTERN = r"\A(?:[^ {\[tf]| (?:NaN|-?Infinity)\z)"

_JSON_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "mismatch"}


def decode_key(key: Column) -> Column:
    """Decode a binary key as UTF-8, returning null if it is null or empty."""
    return F.when(F.length(key) > 0, F.make_valid_utf8(key.cast("string")))


def fingerprint(body: Column) -> Column:
    """Return the SHA-256 digest of a body, used in place of the full body in shuffles and streaming state."""
    return F.unhex(F.sha2(body, 256))


def parse_typed_fields(body: Column) -> Column:
    """Parse the body into a struct of ``schemas.BODY_SCHEMA`` plus the corrupt record field ``mismatch``.

    A type mismatch nulls only the affected field. All fields are null if the body is not a complete JSON object.
    """
    return F.from_json(
        body.cast("string"), f"{schemas.BODY_SCHEMA}, mismatch string", _JSON_OPTIONS
    )


def needs_reparse(parsed: Column) -> Column:
    """Return whether a ``parse_typed_fields`` result requires reparsing the body as tokens (about 2% of bodies).

    Spark keeps a duplicate field's earlier value if the last one has the wrong type, returns partial results
    for some syntax errors, and parses strings such as "+INF" as infinity.
    """
    return parsed["mismatch"].isNotNull() | (
        F.greatest(*[F.abs(parsed[name]) for name in NUMERIC_FIELDS]) >= math.inf
    )


def parse_field_tokens(
    body: Column, names: Sequence[str], aliases: Sequence[str] | None = None
) -> Column:
    """Parse the named top-level fields into tokens for ``get_token``, keeping the last value of a duplicate field.

    JSON keys are case-sensitive and Spark field names are not, so names derived from data need ``aliases``.
    """
    tokens = F.from_json(
        _mark_strings(body),
        _build_string_schema([*[STRING_MARKER + name for name in names], "mismatch"]),
        _JSON_OPTIONS,
    )
    return tokens.cast(_build_string_schema([*(aliases or names), "mismatch"]))


def parse_field_strings(
    body: Column, names: Sequence[str], aliases: Sequence[str]
) -> Column:
    """Extract the named top-level fields of a valid body as ``aliases``. Non-string values become compact JSON."""
    fields = F.from_json(
        body.cast("string"),
        _build_string_schema(names),
        {"columnNameOfCorruptRecord": "\0"},
    )
    return fields.cast(_build_string_schema(aliases))


def is_malformed(tokens: Column) -> Column:
    """Return whether ``parse_field_tokens`` hit a syntax error. Every value has a token, so types cannot mismatch."""
    return tokens["mismatch"].isNotNull()


def get_token(tokens: Column, name: str) -> Column:
    """Return a token from ``parse_field_tokens``, or null if the field is missing or null or the body is malformed."""
    return F.when(~is_malformed(tokens), tokens[name])


def parse_token_map(body: Column) -> Column:
    """Parse all top-level fields, including duplicates, into a token map; null if the body is not a JSON object."""
    return F.from_json(_mark_strings(body), "map<string, string>", _JSON_OPTIONS)


def is_string(token: Column) -> Column:
    """Return whether a token is a JSON string."""
    return token.startswith(STRING_MARKER)


def is_number(token: Column) -> Column:
    """Return whether a token is a JSON number."""
    return ~F.ascii(token).isin(*map(ord, _JSON_TYPES_BY_FIRST_CHAR))


def is_numeric_token(token: Column) -> Column:
    """Return whether a token is a JSON number or one of the strings "NaN", "Infinity" and "-Infinity"."""
    return token.rlike(_NUMERIC_TOKEN_PATTERN)


def as_float(token: Column) -> Column:
    """Cast a token to a 32-bit float, or null if it is not numeric. Numbers that overflow a double arrive quoted."""
    return F.when(
        is_numeric_token(token),
        F.btrim(token, F.lit(f'{STRING_MARKER}"')).try_cast("float"),
    )


def string_content(token: Column) -> Column:
    """Return the text of a string token, or null for any other token."""
    return F.when(is_string(token), F.substr(token, F.lit(2)))


def json_type(token: Column) -> Column:
    """Return a token's JSON type: number, string, boolean, null, array or object."""
    type_expr = F.when(token.isNull(), "null")
    for first_char, type_name in _JSON_TYPES_BY_FIRST_CHAR.items():
        type_expr = type_expr.when(token.startswith(first_char), type_name)
    return type_expr.otherwise("number")


def _mark_strings(body: Column) -> Column:
    """Prefix every string in the body with ``STRING_MARKER`` so that 25.3 and "25.3" parse differently."""
    text = body.cast("string")
    # Rewrite escapes first so they contain no quotes. After a closing quote, the marker is harmless whitespace.
    for old, new in (
        ("\\\\", "\\u005c"),
        ('\\"', "\\u0022"),
        ('"', '"' + STRING_MARKER),
    ):
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def _build_string_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])
