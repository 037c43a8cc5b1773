"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. All operators handle edge cases in
the same way:

- Null text is treated as empty, and an empty table produces an empty result.
- IDs may be duplicated or null. Each row is evaluated on its own text, rows with the same ID
  and text get the same result, and null IDs sort last.
- Other columns are passed through, unless overwritten by an output column of the same name.
"""
