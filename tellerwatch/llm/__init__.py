"""Operators that prepare text for training language models.

A *document* has a `doc_id` (integer) and a `text`; some operators also read its `lang` or `source`. Unless an
operator documents otherwise:

- Null text is treated as empty, and text of any length is processed without truncation.
- `doc_id` may be null or duplicated. Each row is a separate document and gets its own row in a report.
- Empty input produces an empty result with the usual schema.
- Other columns are never read, regardless of their names. Functions that return documents return them unchanged.

Operators run their initial stages eagerly. They store intermediate tables under `spark.checkpoint.dir`, so losing an
executor only requires recomputing the current stage. Call them inside a `scratch_scope` to free those tables early.
"""
