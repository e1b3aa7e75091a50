"""Text corpus preprocessing for language model training: filtering, deduplication and packing.

Operators take a DataFrame with an integer `doc_id` and a `text` column, and follow these rules:

- Null text is treated as empty, and text is never truncated.
- Rows with a null `doc_id` are kept and sort last.
- Extra columns never affect the result. If they are passed through, an output column with the same
  name overwrites them.
- Empty input produces an empty result with the usual schema.

Each operator documents how it handles ties and duplicate rows.
"""
