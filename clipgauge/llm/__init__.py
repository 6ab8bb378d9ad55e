"""Text corpus preparation for language model training. Nothing else in the library depends on this package.

Operators read a table of documents with an integer ``doc_id`` and a ``text`` column. They select the columns they
need before adding their own, so extra input columns cannot cause name collisions. Null text is treated as an empty
string throughout, and an empty input produces an empty result.
"""
