"""Prepare text corpora for language-model training: filter, deduplicate, redact and pack.

Unless documented otherwise, operators read the ``doc_id`` and ``text`` columns. Common rules:

- Null text is treated as an empty string. Empty input returns an empty result with the usual schema.
- Other columns are ignored, regardless of name. Functions that filter or rewrite documents pass
  them through unchanged.
- ``doc_id`` may be null or duplicated. Rows are identified by id and text together, and null ids
  sort last.

Nothing else in the library imports this package.
"""
