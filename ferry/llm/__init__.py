"""Preparing text corpora for language-model training.

Each module is one operator over a table of documents (``doc_id``, ``text``, ``lang``, ``source``); ``queries``
applies them to stored tables. Rows may hold NULLs, repeated ids and further columns of any name.
"""
