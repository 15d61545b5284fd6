"""How many keys a group holds over time, and the lowest value among them.

Both come from versions with validity intervals.  Counts are running sums of
arrivals and departures.  A minimum has no such sum, so every interval is cut
into few blocks of instants (of length 1, 2, 4, ...), each block keeps its
minimum, and an instant takes the least of the blocks around it.  The rows in
between therefore grow with the versions times the logarithm of a group's
instants, however many versions are valid at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.intervals import far_future


def _levels(n: Column) -> Column:
    """Exponents of the block lengths up to ``n`` instants."""
    return F.sequence(F.lit(0), F.length(F.bin(n)) - 1)


def _blocks_around(i: Column, n: Column) -> Column:
    """The block of every length that holds instant ``i`` of ``n``."""
    return F.transform(_levels(n), lambda k: F.struct(k.alias("level"), F.call_function("shiftright", i, k).alias("at")))


def _blocks_within(i: Column, j: Column) -> Column:
    """The fewest blocks that together make up the instants from ``i`` up to, but not at, ``j``."""
    def ends(k: Column) -> Column:
        first = -F.call_function("shiftright", -i, k)  # rounded up
        last = F.call_function("shiftright", j, k)
        odd = [F.when((first < last) & (at % 2 == 1), F.struct(k.alias("level"), block.alias("at")))
               for at, block in ((first, first), (last, last - 1))]
        return F.filter(F.array(*odd), lambda block: block.isNotNull())

    return F.flatten(F.transform(_levels(j), ends))


def supply_periods(history: DataFrame, group: str, key: str, value: str) -> DataFrame:
    """Per ``group``: the longest periods in which ``keys`` and ``lowest`` stay the same, while there are keys.

    ``keys`` counts the distinct ``key`` values with a valid version, and
    ``lowest`` is their smallest ``value`` (NULL if none has one).  A NULL
    ``valid_to`` never ends; a NULL group is a group.  Versions of a key may
    overlap or repeat.  A group's instants meet in one task: in a history
    maintained by runs these are the runs' clocks, not its versions.
    """
    versions = history.select(
        F.struct(group).alias("group"), F.col(key).alias("key"), F.col(value).alias("value"), "valid_from",
        F.coalesce("valid_to", far_future()).alias("end")).where(F.col("valid_from") < F.col("end"))

    # A version counts from where the earlier ones of its key end, if it outlasts them.
    earlier = Window.partitionBy("group", "key").orderBy("valid_from", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.max("end").over(earlier)
    new = F.when(covered.isNull() | (covered < F.col("end")), 1).otherwise(0)
    marks = versions.select("group", "valid_from", "end", F.greatest("valid_from", covered).alias("start"), new.alias("new"))
    def change(at: str, by: Column) -> Column:
        return F.struct(F.col(at).alias("at"), by.alias("change"))

    changes = marks.select("group", F.inline(F.array(
        change("start", F.col("new")), change("end", -F.col("new")), change("valid_from", F.lit(0))))).groupBy(
        "group", "at").agg(F.sum("change").alias("change"))
    by_time = Window.partitionBy("group").orderBy("at")
    instants = changes.select("group", "at", F.sum("change").over(by_time).alias("keys"),
                              (F.row_number().over(by_time) - 1).alias("i"),
                              F.count("*").over(Window.partitionBy("group")).alias("n"))

    valued = versions.where("value is not null").groupBy("group", "valid_from", "end").agg(F.min("value").alias("value"))
    spans = (valued.join(instants.select("group", F.col("at").alias("valid_from"), "i"), ["group", "valid_from"])
             .join(instants.select("group", F.col("at").alias("end"), F.col("i").alias("j")), ["group", "end"]))
    blocks = (spans.select("group", "value", F.explode(_blocks_within(F.col("i"), F.col("j"))).alias("block"))
              .groupBy("group", "block").agg(F.min("value").alias("value")))
    lowest = (instants.select("group", "at", F.explode(_blocks_around(F.col("i"), F.col("n"))).alias("block"))
              .join(blocks, ["group", "block"]).groupBy("group", "at").agg(F.min("value").alias("lowest")))

    state = F.struct("keys", "lowest")
    return (instants.join(lowest, ["group", "at"], "left")
            .withColumn("changed", ~state.eqNullSafe(F.lag(state).over(by_time))).where("changed")
            .withColumn("until", F.lead("at").over(by_time)).where("keys > 0")
            .select(f"group.{group}", "keys", "lowest", F.col("at").alias("valid_from"),
                    F.when(F.col("until") < far_future(), F.col("until")).alias("valid_to")))
