"""tillwise: retail ELT and analytics on Spark.

The package turns raw purchase documents, product catalogs and daily
exchange-rate documents into a customer dimension and a line-item fact table,
and runs audits, analytics and incremental loads over them.  Every operator is
a plain ``DataFrame -> DataFrame`` (or ``Column -> Column``) function built from
native Spark expressions, so Catalyst can prune, push down and fuse the work.
"""

__version__ = "0.1.0"
