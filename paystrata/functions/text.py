"""SQL expressions for cleaning and parsing raw strings. Invalid values become null and never fail a job."""

from __future__ import annotations

import re
from collections.abc import Collection

from paystrata.functions.sql import finite_or_null, literal, is_in

# The code points with the Unicode White_Space property.
_WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _WHITESPACE_CODE_POINTS))

SPACE_PATTERN = r"\p{IsWhite_Space}"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

_DATE_FIELDS = {"year": "(?!0000)[0-9]{4}", "month": "[0-9]{1,2}", "day": "[0-9]{1,2}"}


def trimmed(text: str, usual: Collection[str] = ()) -> str:
    """Strip leading and trailing Unicode whitespace from ``text``.

    Trimming is slow and rarely needed, so it is skipped when the string exactly matches a ``usual``
    value or, if none are given, is empty or starts and ends with a visible ASCII character. The check
    uses the last byte, because Spark scans the whole string to find its last character.
    """
    last_byte = f"substr(binary({text}), -1)"
    is_trimmed = f"{text} = '' OR {text} >= '!' AND {text} < '~' AND {last_byte} >= X'21' AND {last_byte} < X'7E'"
    return f"if({is_in(text, usual) if usual else is_trimmed}, {text}, btrim({text}, {literal(WHITE_SPACE)}))"


def is_token(text: str, tokens: Collection[str]) -> str:
    """Check whether already trimmed ``text`` is in ``tokens``, ignoring case. Longer strings skip lowercasing."""
    max_length = max(map(len, tokens), default=0)
    return f"(length({text}) <= {max_length} AND {is_in(f'lower({text})', [token.lower() for token in tokens])})"


def null_if_token(text: str, tokens: Collection[str]) -> str:
    """Replace already trimmed ``text`` with null if it matches one of ``tokens``."""
    return f"if({is_token(text, tokens)}, NULL, {text})"


def is_blank(text: str) -> str:
    """Check whether raw ``text`` is null or empty. Whitespace and tokens such as N/A do not count as blank."""
    return f"(coalesce({text}, '') = '')"


def extract_decimal(text: str, before: str = "", after: str = r"\z") -> str:
    """Extract the optionally padded ASCII decimal between two patterns, or an empty string if there is no match.

    A plain cast would also accept ``5d``, ``inf`` and hexadecimal floats.
    """
    pattern = rf"\A{before}{SPACE_PATTERN}*({DECIMAL_PATTERN}){SPACE_PATTERN}*{after}"
    return f"regexp_extract({text}, {literal(pattern)}, 1)"


def to_number(decimal: str) -> str:
    """Cast the output of ``extract_decimal`` to double, returning null if it is empty or overflows.

    Adding zero normalizes -0.0 to 0.0, so that equal numbers hash and print identically.
    """
    return f"CASE WHEN {decimal} != '' THEN {finite_or_null(decimal)} + 0D END"


def to_date(text: str, date_format: str) -> str:
    """Strictly parse a date in ``date_format``, such as ``day/month/year`` or ``year-month-day``; null if invalid."""
    match = re.fullmatch(r"(\w+)(\W)(\w+)\2(\w+)", date_format)
    if not match or set(match.group(1, 3, 4)) != set(_DATE_FIELDS):
        raise ValueError(
            f"A date layout joins day, month and year with one separator, got {date_format!r}"
        )
    field_order = match.group(1, 3, 4)
    separator = match.group(2)
    pattern = (
        r"\A"
        + re.escape(separator).join(_DATE_FIELDS[name] for name in field_order)
        + r"\z"
    )
    separator_sql = literal(separator)
    field_exprs = (
        f"substring_index({text}, {separator_sql}, 1)",
        f"substring_index(substring_index({text}, {separator_sql}, 2), {separator_sql}, -1)",
        f"substring_index({text}, {separator_sql}, -1)",
    )
    iso_fields = ", ".join(
        field_exprs[field_order.index(name)] for name in _DATE_FIELDS
    )
    return f"CASE WHEN {text} RLIKE {literal(pattern)} THEN try_cast(concat_ws('-', {iso_fields}) AS date) END"


def to_boolean(text: str) -> str:
    """Parse ``yes`` as true and ``no`` as false, ignoring case."""
    return f"try_element_at(map('no', false, 'yes', true), lower({text}))"
