"""Operators for preparing training text at scale: scoring, deduplication,
personal data, tokenization, packing and vector search.

Nothing outside this package imports it.  Operators that run Python do so in
Arrow batches on the executors, and send them this package's code themselves
(``workers.ship_code``); numpy and pyarrow must be installed there.
"""
