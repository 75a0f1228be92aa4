"""Operators that prepare text corpora for training language models.

Each module holds one operator on a ``documents`` table (``doc_id``, ``text``)
or an ``embeddings`` table, and the query that runs it over a folder of tables.
Operators read the columns they name and ignore all others.
"""
