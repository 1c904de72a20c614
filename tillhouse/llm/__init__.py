"""Text preprocessing for LLM training: filtering, deduplication, tokenization and sharding.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. These
rules apply to all operators, in addition to those in each operator's docstring:

- Null text is treated as empty, and text is never truncated.
- A document is identified by ``doc_id`` and ``text`` together. Rows that match on both are
  duplicates of one document; a shared or null id alone does not make rows the same document.
- Other columns are ignored, regardless of name. The ``drop_...`` and ``strip_...`` functions pass
  them through unchanged.
- Empty input produces an empty result with the usual schema.
"""
