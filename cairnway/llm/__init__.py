"""Text corpus preparation for language-model training: filtering, deduplication, tokenization and sharding.

All operators except those in `chat` take a DataFrame with an integer `doc_id` and a `text` column,
and handle edge cases the same way:

- Null text is treated as empty. Long texts are processed whole, using dozens of times their size in memory.
- Rows with a null `doc_id` cannot be identified in the output and are dropped.
- Rows are deduplicated by `doc_id`, keeping the maximum `text`.
- Other columns are ignored, regardless of their names.
- Empty input produces an empty result with the usual schema.

Deduplication keeps the occurrence with the smallest `doc_id`, and the first occurrence within a
document. Positions are zero-based and a span's `end` is exclusive.
"""
