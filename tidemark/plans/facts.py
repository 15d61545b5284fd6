"""The daily offers: every listing seen in an extract, tied to its version in the dimension.

The facts are a table that takes one day at a time.  A day is loaded right
after its history run or any time later, with the same result, because a
version valid at a run's clock keeps its key when a later run closes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.plans import listing
from tidemark.plans.replay import HistoryReplay

FACTS = "extract_id long, list_id long, listing_key string, total_price long, quantity int"


def day_of_offers(history: HistoryReplay, k: int) -> DataFrame:
    """The clean listings of extract ``k``, each with the key of its latest version valid at the run's clock.

    A listing without such a version stays, with a NULL key.
    """
    latest = Window.partitionBy("list_id").orderBy(F.desc("valid_from"), F.asc_nulls_last("listing_key"))
    valid = (history.as_of(history.clocks[k], upto=k).where("list_id is not null")
             .select("list_id", "listing_key", F.row_number().over(latest).alias("place")).where("place = 1"))
    return history.extracts.clean(k).join(valid, "list_id", "left").select(
        F.lit(k).cast("long").alias("extract_id"), "list_id", "listing_key", "total_price", "quantity")


class OfferFacts:
    """The stored facts of one listing history."""

    def __init__(self, history: HistoryReplay):
        self.history = history

    def _name(self, k: int) -> str:
        """A day is named after its run, so a repeated run gets new facts and a loaded day is not loaded again."""
        return f"offers-{k:05d}-{self.history.run_ident(k)}"

    def load(self, k: int) -> None:
        """Add the facts of extract ``k``; does nothing if they are there."""
        if not self.history.store.is_committed(self._name(k)):
            self.history.store.write(day_of_offers(self.history, k), self._name(k))

    def table(self) -> DataFrame:
        """The facts of all days loaded so far."""
        store = self.history.store
        names = [self._name(k) for k in self.history.runs]
        paths = [store.run_path(n) for n in names if store.is_committed(n)]
        spark = self.history.spark
        return spark.read.schema(FACTS).parquet(*paths) if paths else spark.createDataFrame([], FACTS)


def listing_offer_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price and quantity of every listing in every extract, with its version's key in the dimension."""
    facts = OfferFacts(listing.replay(spark, base_dir))
    for k in facts.history.runs:
        facts.load(k)
    return facts.table()
