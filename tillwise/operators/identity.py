"""Connected components of customer ids linked by shared card numbers or e-mails.

Every key links the ids that hold it, and chains of links make a cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.components import connected_components
from tillwise.session import reuse

MIN_CARD_DIGITS = 15


def identity_links(rows: DataFrame) -> DataFrame:
    """``(customer_id, key)`` pairs from ``customer_id, card_number, email`` rows."""
    card = F.regexp_replace("card_number", "[^0-9]", "")
    cards = rows.select("customer_id", F.when(F.length(card) >= MIN_CARD_DIGITS, F.concat(F.lit("card:"), card)).alias("key"))
    mails = rows.select("customer_id", F.when(F.col("email").isNotNull(), F.concat(F.lit("mail:"), F.lower("email"))).alias("key"))
    return cards.unionByName(mails).where(F.col("key").isNotNull()).distinct()


def identity_clusters(rows: DataFrame) -> DataFrame:
    """One row per customer id with its cluster id and cluster size."""
    ids = rows.where(F.col("customer_id").isNotNull())
    links = reuse(identity_links(ids))
    # Linking every id of a key to the key's smallest id connects them as well as all pairs would.
    smallest = links.groupBy("key").agg(F.min("customer_id").alias("smallest"))
    found = connected_components(links.join(smallest, "key").select("customer_id", "smallest"))
    nodes = ids.select("customer_id").distinct()
    comps = (nodes.join(found, nodes["customer_id"] == found["node"], "left")
             .select("customer_id", F.coalesce("component", "customer_id").alias("cluster_id")))
    sizes = comps.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comps.join(sizes, "cluster_id").select("customer_id", "cluster_id", "cluster_size")
