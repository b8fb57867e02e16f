"""Operators that prepare a text corpus for training language models.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Nothing else in the library imports
this subpackage. Its jobs are defined in ``queries``, with the signature ``job(spark, data_dir) -> DataFrame``.
"""
