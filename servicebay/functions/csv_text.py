"""Parse CSV text stored in a column, where each row can have its own header.

Spark's CSV reader applies one schema to all files and cannot count a record's fields, so uploads are split
with regular expressions instead. A quote is special only at the start of a field, backslashes are literal, and
lines end in LF or CRLF. Every quantifier is possessive, which keeps matching time linear and stack depth
constant regardless of field length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    when,
)

_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_INSIDE_QUOTES}"|(?!"))(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_LINE_ENDS = r"(?:\r?\n)*+"
_BYTE_ORDER_MARK = r"(?:\A\x{FEFF})?+"
_NEXT_RECORD = rf"\G{_BYTE_ORDER_MARK}{_LINE_ENDS}(?!\z)({_RECORD})(?=\r?\n|\z)"


def is_complete(text: Column) -> Column:
    """Return false if the text ends inside a quoted field, as in a truncated upload."""
    return text.rlike(rf"\A{_BYTE_ORDER_MARK}{_RECORD}(?:\r?\n{_RECORD})*+\z")


def first_record(text: Column) -> Column:
    """Return the first non-empty record, or null if there is no complete record."""
    return nullif(regexp_extract(text, _NEXT_RECORD, 1), lit(""))


def split_records(text: Column) -> Column:
    """Return an array of all complete, non-empty records, including the header."""
    return regexp_extract_all(text, lit(_NEXT_RECORD), 1)


def split_blocks(text: Column, max_records: int) -> Column:
    """Split complete CSV text into an array of blocks of up to ``max_records`` records each, skipping the header."""
    header = rf"(?:\A{_BYTE_ORDER_MARK}{_LINE_ENDS}{_RECORD})?+"
    return regexp_extract_all(
        text, lit(rf"\G{header}((?:(?:\r?\n)++(?!\z){_RECORD}){{1,{max_records}}}+)"), 1
    )


def split_fields(record: Column) -> Column:
    """Split a record into an array of fields, preserving their quotes."""
    return regexp_extract_all(concat(record, lit(",")), lit(rf"\G({_FIELD}),"), 1)


def swallows_lines(field: Column) -> Column:
    """Check for a multiline field with text after its closing quote, meaning that quote belongs to a later value."""
    return field.contains("\n") & ~field.rlike(rf'\A"{_INSIDE_QUOTES}"\z')


def unquote(field: Column) -> Column:
    """Remove a field's enclosing quotes and unescape doubled quotes. Text after the closing quote is kept as is."""
    pattern = rf'(?s)\A"({_INSIDE_QUOTES})"(.*)'
    unescaped = replace(regexp_extract(field, pattern, 1), lit('""'), lit('"'))
    return when(
        field.startswith('"'), concat(unescaped, regexp_extract(field, pattern, 2))
    ).otherwise(field)
