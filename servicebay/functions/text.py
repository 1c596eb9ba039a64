"""Text helpers shared by all readers: missing-value markers, whitespace, column names and labels."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    collate,
    concat,
    left,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    substr,
    transform,
    translate,
    trim,
    upper,
    when,
)

# Missing-value markers used by spreadsheets and exports. Only exact matches count.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Unicode whitespace, as characters and as regex patterns. Spark's built-in trim only removes ASCII spaces.
WHITESPACE_CHARS = " \t\n\v\f\r" + "".join(
    map(
        chr,
        (
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ),
    )
)
SPACE = r"\p{IsWhite_Space}"
NOT_SPACE = r"\P{IsWhite_Space}"


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def is_missing_marker(text: Column) -> Column:
    """Check whether the text exactly matches a missing-value marker."""
    return text.isin(*MISSING_MARKERS)


def is_missing(text: Column) -> Column:
    """Check whether the text is null or a missing-value marker. The result is never null."""
    return text.isNull() | is_missing_marker(text)


def null_if_missing(text: Column) -> Column:
    """Replace missing-value markers with null."""
    return when(~is_missing_marker(text), text)


def trim_whitespace(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITESPACE_CHARS))


def normalize_whitespace(text: Column) -> Column:
    """Trim the text and collapse consecutive whitespace into a single space."""
    return trim(regexp_replace(text, f"{SPACE}+", " "))


def lower_case(text: Column) -> Column:
    """Convert to lowercase using Unicode rules. Plain ``lower`` depends on the executor's JVM locale."""
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")


def upper_case(text: Column) -> Column:
    """Convert to uppercase using Unicode rules, regardless of locale."""
    return collate(upper(collate(text, "UNICODE")), "UTF8_BINARY")


def clean_name(name: str) -> str:
    """Normalize a column name: trim it, replace spaces with underscores and remove question marks."""
    return name.strip(WHITESPACE_CHARS).translate(str.maketrans(" ", "_", "?"))


def clean_header(name: Column) -> Column:
    """Apply the ``clean_name`` rules to header names stored in a column."""
    return translate(trim_whitespace(name), " ?", "_")


def title_case(text: Column) -> Column:
    """Capitalize each run of letters, so that ``a/c check-up`` becomes ``A/C Check-Up``."""

    def capitalize(token: Column) -> Column:
        capitalized = concat(
            upper_case(left(token, lit(1))), lower_case(substr(token, lit(2)))
        )
        return when(token.rlike(r"\A\p{L}"), capitalized).otherwise(token)

    tokens = regexp_extract_all(text, lit(r"\p{L}+|\P{L}+"), 0)
    return array_join(transform(tokens, capitalize), "")
