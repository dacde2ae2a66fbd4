"""Operators for preparing language model training data from a raw text corpus.

The text operators read the columns ``doc_id`` and ``text`` and share these conventions:

* Null text is treated as an empty string, and texts are never truncated.
* Ids may be duplicated or null: every input row is a document and gets its own result.
* Other columns never affect the result, regardless of their names. Reports omit them; filters and
  text transformations pass them through unchanged.
* Empty input produces an empty result with the usual schema.
"""
