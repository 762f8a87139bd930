"""Operators that turn a raw corpus into training data for language models.

Operators take a DataFrame with ``doc_id`` and ``text`` columns and follow these conventions, unless
documented otherwise:

* Null text is treated as empty, and text is never truncated.
* Every input row gets its own result. Duplicate rows get identical results, and a null or duplicate
  ``doc_id`` is passed through unchanged.
* Extra columns are never read by accident, regardless of their names.
* Empty input produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""
