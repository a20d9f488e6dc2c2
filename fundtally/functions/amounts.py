"""Parsing of an idea's requested funding amount, which authors enter in a free-form field."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    from_json,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    to_json,
    when,
    zeroifnull,
)

from fundtally.functions.json_text import is_json_object

REQUESTED_FUNDS_FIELD = "requested_funds"

# Captures a JSON number, or an integer in a JSON string with an optional sign and surrounding spaces.
_AMOUNT_PATTERN = r'^(?:" *(?=[+-]?\d+ *"\z))?([+-]?\d[\d.E-]*)'

# Fast path: matches a flat object of unescaped strings with a single digits-only amount, and captures the digits.
# Nearly all values have this shape, and the regex is several times faster than JSON parsing.
_SIMPLE_STRING_PATTERN = r'"[^"\\\x00-\x1f]*+"'
_OTHER_FIELD_PATTERN = (
    rf'(?!"{REQUESTED_FUNDS_FIELD}"){_SIMPLE_STRING_PATTERN}:{_SIMPLE_STRING_PATTERN}'
)
_SIMPLE_REQUESTED_FUNDS_PATTERN = rf'\A\{{(?:{_OTHER_FIELD_PATTERN},)*+"{REQUESTED_FUNDS_FIELD}":("?)([1-9]\d{{0,17}})\1(?:,{_OTHER_FIELD_PATTERN})*+\}}\z'


def extract_raw_requested_funds(custom_fields: Column) -> Column:
    """Extract the requested amount as raw JSON text, or null if it is missing."""
    fields = from_json(
        when(is_json_object(custom_fields), custom_fields),
        f"{REQUESTED_FUNDS_FIELD} variant",
    )
    return to_json(fields[REQUESTED_FUNDS_FIELD])


def ask(custom_fields: Column) -> Column:
    """Parse the requested amount as a bigint, or return null if it is missing or unparseable.

    JSON numbers are truncated. Strings must be digits with an optional sign and surrounding spaces, so
    ``12.9`` and ``" +12 "`` both parse to 12, while ``"12.5"`` and ``"1,000"`` return null.
    """
    fast_path_amount = _regexp_extract_or_null(
        custom_fields, _SIMPLE_REQUESTED_FUNDS_PATTERN, 2
    )
    # Strip the fractional part before casting, because the cast would round up a long run of nines.
    truncated = regexp_replace(
        _regexp_extract_or_null(
            extract_raw_requested_funds(custom_fields), _AMOUNT_PATTERN, 1
        ),
        r"\.\d+\z",
        "",
    )
    parsed_amount = truncated.try_cast("decimal(38,18)")
    return coalesce(
        fast_path_amount.try_cast("bigint"), parsed_amount.try_cast("bigint")
    )


def ask_problem(custom_fields: Column) -> Column:
    """Return the reason :func:`ask` is null for these fields: ``missing`` or ``unreadable``."""
    raw_amount = coalesce(extract_raw_requested_funds(custom_fields), lit("null"))
    return when(raw_amount == "null", "missing").otherwise("unreadable")


def sum_valid_amounts(amount: Column) -> Column:
    """Aggregate function: sum the non-null amounts, returning 0 if all are null and null on bigint overflow."""
    return F.sum(zeroifnull(amount).cast("decimal(38,0)")).try_cast("bigint")


def _regexp_extract_or_null(text: Column, pattern: str, group: int) -> Column:
    # regexp_extract returns an empty string on no match, which would trigger a costly exception inside try_cast.
    return get(regexp_extract_all(text, lit(pattern), group), 0)
