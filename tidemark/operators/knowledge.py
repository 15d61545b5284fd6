"""Histories with two times: when a state held, and when that was known.

Extracts land late and get corrected, so what a table said about the past
changes.  Here every version of a history also has the period in which it
was believed, and any past report can be reproduced.

An extract holds at most one usable row per key, so a key never has more
entries than there are extracts, however many rows repeat it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_landings(extract: DataFrame, batch: str, key: list[str], payload: list[str], landed: str) -> DataFrame:
    """Each different row of every batch once, with the time ``landed`` when it first arrived.

    Rows without a batch, a key or a landing time are left out.
    """
    for c in (batch, *key, landed):
        extract = extract.where(F.col(c).isNotNull())
    return extract.groupBy(batch, *key, *payload).agg(F.min(landed).alias("landed"))


def usable_spans(landings: DataFrame, batch: str, key: list[str], payload: list[str]) -> DataFrame:
    """The row of each (batch, key), usable from ``known_from`` until a different row arrived at ``known_to``.

    A key whose first rows arrived together and differ was never usable.
    """
    by_arrival = Window.partitionBy(batch, *key).orderBy("landed")
    two = landings.withColumn("nth", F.row_number().over(by_arrival)).where("nth <= 2")
    spans = two.groupBy(batch, *key).agg(
        F.min_by(F.struct(*payload), "nth").alias("row"), F.min("landed").alias("known_from"),
        F.max(F.when(F.col("nth") == 2, F.col("landed"))).alias("known_to"))
    return spans.where("known_to is null or known_from < known_to").select(
        batch, *key, "row.*", "known_from", "known_to")


def known_versions(spans: DataFrame, batch: str, key: list[str], tracked: list[str], at: str) -> DataFrame:
    """Every version that the usable rows ever amounted to, with the period in which they did.

    At any instant the rows known then form a change log ordered by ``at``;
    where a key has several for one time, the latest batch counts, and
    neighbours with equal ``tracked`` values form one version (NULL equals
    NULL).  A version with another end is another version.  ``valid_to`` is
    NULL for the last version, ``known_to`` for what is still believed.
    """
    entry = F.struct(F.col(at).alias("at"), F.col(batch).alias("batch"), F.struct(*tracked).alias("state"),
                     "known_from", "known_to")
    logs = spans.where(F.col(at).isNotNull()).groupBy(*key).agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    ends = F.filter(F.transform("entries", lambda e: e["known_to"]), lambda t: t.isNotNull())
    instants = F.array_distinct(F.concat(F.transform("entries", lambda e: e["known_from"]), ends))

    now = F.col("known_at")
    states = (
        logs.select(*key, "entries", F.explode(instants).alias("known_at"))
        .withColumn("log", F.filter("entries", lambda e: (e["known_from"] <= now) & (
            e["known_to"].isNull() | (now < e["known_to"]))))
        .withColumn("log", F.filter("log", lambda e, i: ~e["at"].eqNullSafe(F.get("log", i + 1)["at"])))
        .withColumn("log", F.filter("log", lambda e, i: (i == 0) | ~e["state"].eqNullSafe(F.get("log", i - 1)["state"])))
        .select(*key, "known_at", F.transform("log", lambda e, i: F.struct(
            e["state"].alias("state"), e["at"].alias("valid_from"),
            F.get("log", i + 1)["at"].alias("valid_to"))).alias("versions")))

    by_time = Window.partitionBy(*key).orderBy("known_at")
    before = F.coalesce(F.lag("versions").over(by_time), F.filter("versions", lambda v: F.lit(False)))
    changes = states.withColumn("before", before).select(*key, "known_at", F.explode(F.concat(
        F.transform(F.array_except("versions", "before"), lambda v: F.struct(v.alias("version"), F.lit(True).alias("begins"))),
        F.transform(F.array_except("before", "versions"), lambda v: F.struct(v.alias("version"), F.lit(False).alias("begins"))),
    )).alias("change")).select(*key, "known_at", "change.*")
    of_version = Window.partitionBy(*key, "version").orderBy("known_at")
    return (changes.withColumn("known_to", F.lead("known_at").over(of_version)).where("begins")
            .select(*key, "version.state.*", "version.valid_from", "version.valid_to",
                    F.col("known_at").alias("known_from"), "known_to"))
