"""Structured Streaming versions of the loads: staging ingest, fact, revenue and dimension.

No stream uses a watermark: transaction dates lag load times by months, so no
row may ever be dropped as late.  State that must cover the whole history
(ids already seen, dimension tuples) lives in the state store; configure the
RocksDB provider on clusters so that it spills to local disk.
"""
