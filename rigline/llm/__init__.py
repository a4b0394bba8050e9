"""Operators that prepare a text corpus for language model training.

Each operator takes a DataFrame of documents with ``doc_id`` and ``text``; a few also read ``lang``
or ``source``. Unless documented otherwise, all operators follow these conventions:

- A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
  carriage return. Texts are never truncated, and null is treated as an empty string.
- There is one output row per input row, including duplicate rows and rows with a null id. Empty
  input produces an empty result with the usual schema.
- Extra input columns are ignored regardless of their names. Where ``keep`` lists passthrough
  columns, an output column replaces a passthrough column of the same name.
"""
