"""Jobs that keep the daily revenue table in step with late and corrected documents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import restatements
from tillwise.plans.loads import Warehouse
from tillwise.session import new_work_dir, reuse
from tillwise.tables import read_table


class RevenueTables(Warehouse):
    """The stored daily revenue and the contributions of the documents it came from.

    A load appends rows for the days that it changes and the documents that it
    brings, both in one commit.  Loading the same delivery again appends none.
    """

    TABLES = {"contributions": restatements.CONTRIBUTIONS, "daily_revenue": restatements.DAILY_REVENUE}

    def create(self, spark: SparkSession) -> None:
        """Start with no documents and no days."""
        self.load(spark, lambda _: {name: spark.createDataFrame([], schema) for name, schema in self.TABLES.items()})

    def add(self, docs: DataFrame) -> None:
        """Carry newly delivered documents, of one or many load days, into the daily revenue."""
        def build(table: Callable[[str], DataFrame]) -> dict[str, DataFrame]:
            days = table("daily_revenue")
            last_no, last_day = days.agg(F.coalesce(F.max("load_no"), F.lit(0)), F.max("load_day")).first()
            versions = reuse(restatements.new_versions(docs, table("contributions"), last_day))
            return {"contributions": versions.select("id", "version"),
                    "daily_revenue": restatements.daily_changes(versions, days, last_no + 1)}

        self.load(docs.sparkSession, build)


def revenue_restatements(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each day's load changed in the revenue of which transaction date.

    The newest day's documents are added by themselves to the revenue that all earlier ones left.
    """
    docs, tables = read_table(spark, base_dir, "purchase_docs"), RevenueTables(new_work_dir(spark, "revenue"))
    newest, load_day = F.lit(docs.agg(F.to_date(F.max("loaded_at"))).first()[0]).cast("date"), F.to_date("loaded_at")
    tables.create(spark)
    tables.add(docs.where(load_day < newest))
    tables.add(docs.where(load_day == newest))
    return restatements.restatements(tables.rows(spark, "daily_revenue"))
