"""Strict JSON parsing.

On its own, ``from_json`` accepts single quotes, partially parses truncated documents and ignores
anything after the first value. These functions wrap the text in an array that ends with a sentinel,
which the parser only reaches after exactly one well-formed value.
"""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, concat, from_json, get, lit

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Randomly generated so that it cannot collide with input data.
_END_SENTINEL = uuid.uuid4().hex


def is_json_object(text: Column) -> Column:
    """Whether ``text`` is exactly one well-formed JSON object. Never null."""
    values = from_json(
        concat(lit("["), text, lit(f',"{_END_SENTINEL}"]')),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return coalesce(
        text.rlike(r"^\s*\{") & (get(values, 1) == _END_SENTINEL), lit(False)
    )


def json_elements(text: Column) -> Column:
    """Parse a JSON array into an array of strings, or return null unless ``text`` is exactly one JSON array."""
    values = from_json(
        concat(lit("["), text, lit(f',["{_END_SENTINEL}"]]')),
        "array<array<string>>",
        _STRICT_JSON_OPTIONS,
    )
    # Check the sentinel inside a lambda to avoid parsing the text twice.
    validated = F.filter(
        array(values), lambda parsed: get(parsed, 1) == array(lit(_END_SENTINEL))
    )
    return get(get(validated, 0), 0)
