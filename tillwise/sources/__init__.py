"""Readers for catalogs, exchange-rate documents and raw JSON-lines batches."""
