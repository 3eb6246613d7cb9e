"""Erasing the personal details of customers who haven't been seen for long, while their sales stay."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import marts
from tillwise.plans import sinks
from tillwise.plans.commits import CommitLog
from tillwise.schemas import DIM_ATTRIBUTES, DIM_COLUMNS
from tillwise.session import new_work_dir
from tillwise.tables import read_table

#: Fields of a document's customer that tell who it is.
PERSONAL_FIELDS = ("name", "email", "address", "phone", "card_number")


class CustomerTables:
    """A stored customer dimension and the purchase documents, kept by the month they were loaded in.

    A commit names the folders that hold both, so readers never see one table
    erased and the other not.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location.rstrip("/")
        self.log = CommitLog(spark, f"{self.location}/commits")
        self._made: set[str] = set()

    def _write(self, rows: DataFrame, *folder_per: str) -> str:
        folder = uuid.uuid4().hex
        self._made.add(folder)
        rows.write.partitionBy(*folder_per).parquet(f"{self.location}/{folder}")
        return folder

    def _write_months(self, docs: DataFrame) -> dict[str, str]:
        by_month = docs.withColumn("month", F.date_format("loaded_at", "yyyy-MM"))
        folder = self._write(by_month.hint("rebalance", "month"), "month")
        return {row.month: f"{folder}/month={row.month}" for row in by_month.select("month").distinct().collect()}

    def store(self, dimension: DataFrame, docs: DataFrame) -> None:
        """Make these the tables' rows.  There must be a document."""
        state = {"dimension": self._write(dimension.select(*DIM_COLUMNS)), "months": self._write_months(docs)}
        self.log.update(lambda _: state)

    def dimension(self) -> DataFrame:
        """The stored customer dimension."""
        return self.spark.read.parquet(f"{self.location}/{self.log.latest()[1]['dimension']}")

    def documents(self) -> DataFrame:
        """The stored purchase documents."""
        return self._months(self.log.latest()[1]["months"].values())

    def _months(self, folders) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.location}/{folder}" for folder in folders])

    def erase_expired(self, days: int) -> list[str]:
        """Erase the details of all customers without a document from the last ``days`` times 24 hours.

        The time counts back from the newest document.  Ids and sales stay, and
        so do rows of customers seen since.  Documents of the months after the
        limit belong to such customers, so only older months are written anew.

        Folders with erased details are deleted if this object wrote them.  Those
        of earlier runs are returned, for whoever runs the job to delete.
        """
        replaced: set[str] = set()

        def erase(state: dict) -> dict:
            docs = self._months(state["months"].values())
            last = F.max("loaded_at") - F.make_dt_interval(F.lit(days))
            limit, last_month = docs.agg(last, F.date_format(last, "yyyy-MM")).first()
            seen = (docs.where(F.col("loaded_at") >= F.lit(limit)).select(F.col("customer.id").alias("seen_id")).distinct()
                    .where("seen_id IS NOT NULL"))
            old = {month: folder for month, folder in state["months"].items() if month <= last_month}
            dimension = self.spark.read.parquet(f"{self.location}/{state['dimension']}").join(seen, F.col("customer_id") == F.col("seen_id"), "left")
            months = self._months(old.values()).join(seen, F.col("customer.id") == F.col("seen_id"), "left")
            customer = F.col("customer")
            for field in PERSONAL_FIELDS:
                customer = customer.withField(field, _if_seen(F.col(f"customer.{field}")))
            replaced.clear()
            replaced.update({state["dimension"], *old.values()})
            return {"dimension": self._write(dimension.select("customer_id", *[_if_seen(F.col(c)).alias(c) for c in DIM_ATTRIBUTES])),
                    "months": state["months"] | self._write_months(months.withColumn("customer", customer).drop("seen_id"))}

        committed = self.log.update(erase)
        current = {committed["dimension"], *committed["months"].values()}
        return self._delete(replaced, current)

    def _delete(self, replaced: set[str], current: set[str]) -> list[str]:
        """Delete the folders that this object wrote and no table names any more; returns the other replaced ones."""
        in_use = {folder.partition("/")[0] for folder in current}
        for folder in {f for f in replaced if f.partition("/")[0] in self._made} | (self._made - in_use):
            fs, path = sinks._fs(self.spark, f"{self.location}/{folder}")
            fs.delete(path, True)
        self._made &= in_use
        return sorted(f"{self.location}/{f}" for f in replaced if sinks.table_exists_path(self.spark, f"{self.location}/{f}"))


def _if_seen(value: Column) -> Column:
    return F.when(F.col("seen_id").isNotNull(), value)


def customer_data_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """The customer dimension after erasing the details of customers not seen for a year, in it and in the documents."""
    docs = read_table(spark, base_dir, "purchase_docs")
    tables = CustomerTables(spark, new_work_dir(spark, "customer-details"))
    tables.store(read_table(spark, base_dir, "loaded_customers_dim").select(*DIM_COLUMNS).unionByName(marts.customers_dim(docs)), docs)
    tables.erase_expired(days=365)
    return tables.dimension()
