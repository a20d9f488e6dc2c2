"""Parsing and formatting of CSV text stored in a column.

Spark's CSV reader requires all files to share a header. Each uploaded spreadsheet has its own, so
files are split into records and fields here instead. All quantifiers are possessive, so matching
never backtracks and runs in linear time regardless of field length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    when,
)

# Placeholders that spreadsheet tools write for missing values, matched against the entire field.
MISSING_VALUES = (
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

_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"?+'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD_UP_TO_CR_PATTERN = rf"(?:{_QUOTED_PATTERN})?+[^,\r\n]*+"
_UNCLOSED_QUOTE_PATTERN = (
    r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'
)

_INTEGER_PATTERN = r"^ *+[+-]?+\d++ *+\z"
_DECIMAL_PATTERN = r"^ *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"


def split_records(content: Column, bare_cr: bool = False) -> Column:
    """Split file content into records, header first, skipping any byte order mark and empty lines.

    Outside quotes, a record ends at LF or CRLF. If ``bare_cr`` is set, a lone CR also ends a record.
    """
    field_pattern, newline_pattern = (
        (_FIELD_UP_TO_CR_PATTERN, r"[\r\n]") if bare_cr else (_FIELD_PATTERN, r"\r?\n")
    )
    record_pattern = rf"\G(?:\A\x{{FEFF}})?+(?:{newline_pattern})*+(?!\z)({field_pattern}(?:,{field_pattern})*+)"
    return regexp_extract_all(content, lit(record_pattern), 1)


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    return regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD_PATTERN})"), 1)


def has_unclosed_quote(line: Column) -> Column:
    """Return whether ``line``, read as the start of a record, ends inside a quoted field."""
    return line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN)


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    return when(
        field.startswith('"'), regexp_replace(field, r'\A"|"(")?', "$1")
    ).otherwise(field)


def quote(text: Column) -> Column:
    """Format ``text`` as a CSV field, quoting only when needed. Null becomes an empty string."""
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike(r'[",\r\n]'), quoted).otherwise(coalesce(text, lit("")))


def null_if_missing(text: Column) -> Column:
    """Replace missing-value placeholders in ``text`` with null."""
    return when(~text.isin(*MISSING_VALUES), text)


def parse_value(text: Column, data_type: str) -> Column:
    """Parse ``text`` as ``data_type``, returning null if it is invalid."""
    pattern = {"bigint": _INTEGER_PATTERN, "double": _DECIMAL_PATTERN}.get(data_type)
    value = (when(text.rlike(pattern), text) if pattern else text).try_cast(data_type)
    # Reject numbers that overflow a double, such as 1e999, which the cast turns into infinity.
    return when(F.abs(value) < float("inf"), value) if data_type == "double" else value
