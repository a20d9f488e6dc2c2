"""Operators that prepare a text corpus for training language models.

Text operators take a DataFrame with ``doc_id`` and ``text`` columns and handle edge cases consistently:

- Null text is treated as an empty string. Text is never truncated, regardless of length.
- Rows with a null ``doc_id`` are dropped.
- Rows are deduplicated by ``doc_id``. If their texts differ, the lexicographically greatest is kept.
- Other columns are ignored regardless of name, and empty input produces an empty result.

The manifest, which covers every row, and the embedding operators document their own rules.
The rest of the library does not depend on this package.
"""
