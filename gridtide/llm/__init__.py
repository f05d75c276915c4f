"""Preparation of text corpora for language-model training.

The operators take a DataFrame of documents with ``doc_id`` and ``text`` columns; some also read
``lang`` and ``source``. A *word* is a sequence of characters delimited by ASCII whitespace (space,
and tab through carriage return). Nothing else in the library depends on this package.
"""
