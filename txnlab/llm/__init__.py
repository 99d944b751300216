"""Operators that prepare text corpora for training language models.

A document table has an integer ``doc_id`` column and a string ``text`` column. Unless documented
otherwise, all operators follow these rules:

* Every row is a document, even if its id is null or duplicated. Identical rows get the same result.
* Null text is treated as an empty string, and text is always processed in full, never truncated.
* Empty input produces an empty result with the usual schema.
* Other columns pass through, but an output column replaces an input column of the same name.
"""
