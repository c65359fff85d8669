"""Operators that prepare a text corpus for training language models.

They work on a table of documents (``doc_id``, ``text``, ``lang``, ``source``)
or web pages (``page_id``, ``url``, ``html``) and take any further columns
along.  Each module holds one operator and, at its end, the job that applies
the operator to a whole table folder.
"""
