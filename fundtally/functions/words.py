"""Word tokenization for titles and notes."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, regexp_extract_all


def words(text: Column | str) -> Column:
    """Tokenize ``text`` into lowercase runs of letters and digits, preserving order."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
