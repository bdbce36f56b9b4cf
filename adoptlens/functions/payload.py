"""Reading counters out of landed JSON responses.

A counter is valid only when the body is a JSON object whose *top-level*
field is a JSON integer within BIGINT range.  ``from_json`` with a BIGINT
field gives exactly that: quoted, fractional, exponent, boolean, NULL,
out-of-range and nested-only values, truncated and non-JSON bodies all come
back NULL.  Single-quoted keys and NaN-style tokens are not JSON, so the
lenient parser options that would accept them are switched off.  The parser
stops at the end of the first value; so that text after it does not pass, the
body is read as the first element of an array that must end right after it.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_STRICT_JSON = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}


def is_json_object_text(body: str | Column) -> Column:
    """True when the text starts with '{' and ends with '}', ignoring the
    whitespace JSON allows around a value (space, tab, LF, CR)."""
    b = F.col(body) if isinstance(body, str) else body
    t = F.btrim(b, F.lit(" \t\n\r"))
    return t.startswith("{") & t.endswith("}")


def json_integer_field(body: str | Column, field: str) -> Column:
    """The top-level integer ``field`` of a JSON object, or NULL if invalid."""
    b = F.col(body) if isinstance(body, str) else body
    parsed = F.from_json(F.concat(F.lit("["), b, F.lit(',{"_end_of_body":1}]')),
                         f"array<struct<`{field}`:bigint,_end_of_body:int>>", _STRICT_JSON)
    whole = (F.size(parsed) == 2) & (F.get(parsed, F.lit(1))["_end_of_body"] == 1)
    return F.when(is_json_object_text(b) & whole, F.get(parsed, F.lit(0))[field])
