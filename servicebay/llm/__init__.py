"""Text corpus preparation for language-model training: filtering, deduplication, search, packing and export.

All operators follow these conventions and document any additional behavior in their own docstrings:

- Null text is treated as an empty string, and invalid UTF-8 bytes as replacement characters.
- Texts are never truncated, regardless of length.
- Operators whose output is keyed by id exclude rows with a null id.
- Only the specified input columns are read, so extra columns cannot collide with an operator's internal columns.
- Empty input produces an empty result with the usual schema.
"""
