"""Operators that prepare text for training language models.

Documents are rows with ``doc_id`` and ``text``; pages are rows with ``page_id``, ``url`` and ``html``.
Scoring and rewriting operators read only those columns, and filters pass all other columns through,
so extra columns may have any name. Empty input produces an empty result with the usual schema.
"""
