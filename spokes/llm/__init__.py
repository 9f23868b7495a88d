"""Preparing text corpora for language-model training.

Each module is one operator over a table of documents (``doc_id``, ``text``)
or of pages (``page_id``, ``url``); ``queries.py`` applies them to a folder of
tables. Nothing outside this package imports it.
"""
