"""Operators for preparing language-model training data, and their end-to-end jobs.

Deduplication, decontamination, quality scoring, mixing, sharding, secret scans, token
counts, language-model scores and exact vector search over document tables.  ``jobs``
holds one function ``job(spark, data_dir) -> DataFrame`` per operator.
"""
