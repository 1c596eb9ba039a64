"""Parsers for manually entered values. Unparseable text becomes null instead of failing the job.

Spark re-evaluates an expression wherever it is referenced, and each failed cast incurs exception overhead. Each
parser therefore validates the raw text first, uses a fast path for well-formed values, and references each
expensive expression only once.
"""

import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    when,
)

from servicebay.functions.numeric import finite
from servicebay.functions.text import (
    MISSING_MARKERS,
    NOT_SPACE,
    SPACE,
    is_missing_marker,
    lower_case,
    normalize_whitespace,
)

# Accepted boolean strings, in lowercase.
TRUE_VALUES = ("yes", "y", "true", "1")
FALSE_VALUES = ("no", "n", "false", "0")

# Thousands separator and currency symbols to strip from amounts, and the multiplier for each suffix.
MONEY_FORMAT_CHARS = ",₦$"
MONEY_SUFFIXES = {"k": 1e3, "m": 1e6}

# Matches years 1678 to 2261. Other years are treated as typos and are out of range for many downstream tools.
_YEAR = r"(2[01]\d\d|1[7-9]\d\d|22[0-5]\d|226[01]|16[89]\d|167[89])"
_DAY_FIRST = rf"(\d\d?)([/-])(\d\d?)\2{_YEAR}"
_YEAR_FIRST = rf"{_YEAR}-(\d\d?)-(\d\d?)"
_TIME_OF_DAY = r"(?: (?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d)?)?"

_WELL_FORMED_DATE = rf"\A\d\d(?:/\d\d/|-\d\d-){_YEAR}\z"
_WELL_FORMED_NUMBER = r"\A\d++\.?+\d*+\z"
_WELL_FORMED_AMOUNT = rf"\A[{MONEY_FORMAT_CHARS}]?+\d[\d,]*+\.?+\d*+\z"
_NUMBER = r"[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_WELL_FORMED_WORDS = rf"\A{NOT_SPACE}++(?: {NOT_SPACE}++)*+\z"


def _full_match_pattern(pattern: str) -> str:
    """Anchor a pattern to match the entire text, allowing surrounding whitespace."""
    return rf"\A{SPACE}*+(?:{pattern}){SPACE}*+\z"


def _matches_any_word(text: Column, words: Iterable[str]) -> Column:
    """Check whether the text equals one of ``words``, ignoring case and surrounding whitespace."""
    return text.rlike("(?i)" + _full_match_pattern("|".join(map(re.escape, words))))


def _extract_trimmed_match(text: Column, pattern: str) -> Column:
    anchored_pattern = _full_match_pattern(f"({pattern})")
    return when(text.rlike(anchored_pattern), regexp_extract(text, anchored_pattern, 1))


def parse_date(text: Column) -> Column:
    """Parse day/month/year, day-month-year or year-month-day, discarding any time component.

    Each value is parsed independently and day and month are never swapped, so results do not depend on row order.
    """
    day_first = _full_match_pattern(_DAY_FIRST + _TIME_OF_DAY)
    year_first = _full_match_pattern(_YEAR_FIRST + _TIME_OF_DAY)
    return (
        when(
            text.rlike(_WELL_FORMED_DATE),
            concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2)),
        )
        .when(text.rlike(day_first), regexp_replace(text, day_first, "$4-$3-$1"))
        .when(text.rlike(year_first), regexp_replace(text, year_first, "$1-$2-$3"))
        .try_cast("date")
    )


def parse_money(text: Column) -> Column:
    """Parse the leading monetary amount: ``₦30,000``, ``30k`` and ``30k-40k`` all return 30000."""
    leading_amount = (
        rf"\A{SPACE}*+[{MONEY_FORMAT_CHARS}]*+[\d.][\d.{MONEY_FORMAT_CHARS}]*+"
    )
    digits = regexp_replace(
        text, rf"\A{SPACE}+|[{MONEY_FORMAT_CHARS}]|[^\d.](?s:.*)", ""
    )
    scale = lit(1.0)
    for suffix, factor in MONEY_SUFFIXES.items():
        has_suffix = text.rlike(
            f"{leading_amount}[{SPACE}{MONEY_FORMAT_CHARS}]*+(?iu:{suffix})"
        )
        scale = when(has_suffix, factor).otherwise(scale)
    fast_path = when(
        text.rlike(_WELL_FORMED_AMOUNT),
        reduce(replace, map(lit, MONEY_FORMAT_CHARS), text).try_cast("double"),
    )
    return finite(
        fast_path.when(
            text.rlike(leading_amount) & ~is_missing_marker(text),
            digits.try_cast("double") * scale,
        )
    )


def parse_number(text: Column) -> Column:
    """Parse a decimal number. A plain cast would also accept ``5d``, ``inf`` and ``NaN``."""
    return finite(
        when(text.rlike(_WELL_FORMED_NUMBER), text)
        .otherwise(_extract_trimmed_match(text, _NUMBER))
        .try_cast("double")
    )


def parse_integer(text: Column) -> Column:
    """Parse a signed 64-bit integer."""
    return _extract_trimmed_match(text, r"[+-]?\d++").try_cast("bigint")


def parse_category(text: Column) -> Column:
    """Normalize case and whitespace so that equivalent values group together. Misspellings are not corrected.

    Return null if the text is a missing-value marker before or after normalization.
    """
    normalizes_to_marker = _matches_any_word(
        text, (marker for marker in MISSING_MARKERS if marker == marker.lower())
    )
    normalized = when(text.rlike(_WELL_FORMED_WORDS), text).otherwise(
        normalize_whitespace(text)
    )
    return when(
        ~(is_missing_marker(text) | normalizes_to_marker), lower_case(normalized)
    )


def parse_flag(text: Column) -> Column:
    """Parse a boolean string as 1 (true) or 0 (false), ignoring case and surrounding whitespace."""
    return when(_matches_any_word(text, FALSE_VALUES), 0).when(
        _matches_any_word(text, TRUE_VALUES), 1
    )
