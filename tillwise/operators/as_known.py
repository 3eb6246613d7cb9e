"""What was known of a customer's other purchases at the moment each purchase was loaded.

A purchase knows those of its customer that were loaded before it and made no
later than it: two orders at once, so one running sum can't count them.  The
moments at which a customer's purchases were loaded are numbered.  For a lower
number and a higher one there is exactly one bit where they part: all bits above
are the same, and there the lower has 0 and the higher 1.  So for each bit, the
purchases that agree above it are a group, in which those with 1 know the ones
with 0 up to their own day.  A group is summed by day before its running sum, so
no task holds more than the calendar of one group, however many purchases a
customer has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.dates import parse_date_key
from tillwise.functions.money import basket_total
from tillwise.schemas import TOTAL_PRICE
from tillwise.session import reuse


def dated_purchases(docs: DataFrame) -> DataFrame:
    """``transaction_id, customer_id, day, loaded_at, spend`` of the documents with a customer and a real day."""
    return docs.select(F.col("id").alias("transaction_id"), F.col("customer.id").alias("customer_id"),
                       parse_date_key("date").alias("day"), "loaded_at",
                       F.coalesce(basket_total("items"), F.lit(0)).cast(TOTAL_PRICE).alias("spend")
                       ).where("customer_id IS NOT NULL AND day IS NOT NULL")


def numbered_moments(purchases: DataFrame) -> DataFrame:
    """``customer_id, loaded_at, nth, moments``: each customer's load times numbered from 0, and how many there are.

    They are numbered within each load day, then shifted by the number on earlier days.
    """
    moments = reuse(purchases.select("customer_id", "loaded_at", F.to_date("loaded_at").alias("load_day")).distinct())
    of_customer, on_day = Window.partitionBy("customer_id"), Window.partitionBy("customer_id", "load_day").orderBy("loaded_at")
    days = (moments.groupBy("customer_id", "load_day").agg(F.count(F.lit(1)).alias("n"))
            .select("customer_id", "load_day", (F.sum("n").over(of_customer.orderBy("load_day")) - F.col("n")).alias("before"),
                    F.sum("n").over(of_customer).alias("moments")))
    return (moments.withColumn("in_day", F.row_number().over(on_day)).join(days, ["customer_id", "load_day"])
            .select("customer_id", "loaded_at", (F.col("before") + F.col("in_day") - 1).alias("nth"), "moments"))


def known_at_load(purchases: DataFrame) -> DataFrame:
    """Add ``known_purchases, known_spend, last_known_day`` to rows of ``dated_purchases``.

    They cover the customer's purchases loaded before the row and made on its
    day or earlier.  Rows loaded at the same moment don't know each other.
    """
    purchases = reuse(purchases)
    at = ["customer_id", "loaded_at", "day"]
    cells = purchases.groupBy(*at).agg(F.count(F.lit(1)).alias("n"), F.sum("spend").alias("spend"))
    numbered = reuse(cells.join(numbered_moments(purchases), ["customer_id", "loaded_at"]).where("moments > 1"))
    by_bit = (numbered.withColumn("bit", F.explode(F.expr("sequence(0, length(bin(moments - 1)) - 1)")))
              .withColumn("above", F.expr("shiftright(nth, bit + 1)")).withColumn("later", F.expr("getbit(nth, bit) = 1")))
    group = ["customer_id", "bit", "above"]
    earlier = lambda c: F.when(~F.col("later"), F.col(c))
    running = Window.partitionBy(*group).orderBy("day")
    known = (by_bit.groupBy(*group, "day").agg(F.sum(earlier("n")).alias("n"), F.sum(earlier("spend")).alias("spend"))
             .select(*group, "day", F.sum("n").over(running).alias("known_n"), F.sum("spend").over(running).alias("known_sum"),
                     F.max(F.when(F.col("n") > 0, F.col("day"))).over(running).alias("known_day"))
             .where("known_n > 0"))
    answers = (by_bit.where("later").select(*group, "day", "loaded_at").join(known, [*group, "day"])
               .groupBy(*at).agg(F.sum("known_n").alias("known_n"), F.sum("known_sum").alias("known_sum"),
                                 F.max("known_day").alias("last_known_day")))
    return purchases.join(answers, at, "left").select(
        *purchases.columns, F.coalesce("known_n", F.lit(0)).cast("bigint").alias("known_purchases"),
        F.coalesce("known_sum", F.lit(0)).cast(TOTAL_PRICE).alias("known_spend"), "last_known_day")
