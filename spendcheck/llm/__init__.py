"""Operators for preparing text corpora: encoding, filtering, deduplication, packing and sharding.

Every module holds one operator with its own interface and one job of ``(spark, tables_dir)`` that
applies it to a table of a corpus folder. Texts, ids and pages stay distributed throughout: what
reaches the driver or every task is bounded by a parameter, never by the corpus.
"""
