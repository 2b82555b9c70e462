"""Prepare a text corpus for training language models: filter, deduplicate, encode, pack, shard.

Text operators take any DataFrame with ``doc_id`` and ``text``; vector operators take one with
``vec_id`` and ``embedding``. Unless an operator documents otherwise:

- Null text is treated as empty, and text is never truncated.
- Rows with the same id and text count as one document. A null id is treated like any other id.
- Other columns are passed through or ignored, regardless of their contents. A result column
  replaces an input column of the same name.
- Empty input produces an empty result with the usual schema.
"""
