"""Text corpus preprocessing for language model training.

Documents are rows with an integer `doc_id` and a `text`. Unless an operator documents otherwise:

- Text is never truncated. Null text is treated as empty.
- A null `doc_id` sorts after all other IDs.
- Duplicate rows get identical results. Rows with the same ID but different text are each
  evaluated on their own text.
- Extra columns are ignored. Operators that return documents pass them through, overwriting any
  that share a name with an output column.
- Empty input returns an empty DataFrame with the usual output schema.
"""
