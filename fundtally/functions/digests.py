"""Hashing for comparing long text without shuffling it."""

from pyspark.sql import Column
from pyspark.sql.functions import sha2, unhex


def sha256_digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of ``text``, for use as a compact key in shuffles and streaming state."""
    return unhex(sha2(text, 256))
