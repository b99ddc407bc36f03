"""Text corpus preprocessing for language model training.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless stated otherwise:

- Null text is treated as an empty string, and text is never truncated.
- Each input row produces one output row, even if its id is null or duplicated.
- Other columns pass through. An output column replaces an input column of the same name.
- Empty input produces an empty DataFrame with the usual output schema.

Nothing else in the library depends on this package.
"""
