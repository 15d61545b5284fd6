"""Removal of boilerplate lines that spread over many distinct sites.

Each distinct line keeps a HyperLogLog sketch of the sites it occurs on;
sketches merge in the aggregation, before and after the shuffle.  The
estimate decides for lines clearly above or below the limit.  Lines near it
get an exact distinct count.  Short lines recur by chance, so they must be on
many sites; a long passage on two sites is a copy.  A line over the limit
stays where it occurs first and goes everywhere else, so its content is never
lost.

Near copies of a document share its lines without making them boilerplate.
A caller that removes such copies later can name them: they count for
nothing here, and lose exactly what the document they copy loses, so they
stay as similar to it as they were.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.store import row_key, stored

MIN_SITES = 10
#: A line of more than ``LONG_WORDS`` words counts as a copied passage from ``MIN_SITES_LONG`` sites on.
LONG_WORDS, MIN_SITES_LONG = 50, 2
#: Sketches have 2**12 registers, a standard error of 1.6 %; within five of these a line counts as near.
SKETCH_LOG2, NEAR = 12, 0.08


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _occurrences(documents: DataFrame, id_col: str, text_col: str, site_col: str) -> DataFrame:
    """One row per line that is not blank: its two hashes and whether it is long, its site, and its document and place."""
    text = F.col(text_col)
    return (
        documents.select(F.col(id_col).alias("doc"), F.col(site_col).cast("string").alias("site"),
                         *row_key(F.col(id_col), text), F.posexplode(_lines(text)).alias("place", "line"))
        .withColumn("line", F.trim("line")).where("line != ''")
        .select("doc", "site", "key_a", "key_b", "place",
                (F.regexp_count("line", F.lit(r"\S+")) > LONG_WORDS).alias("long"),
                F.xxhash64("line").alias("line_a"), F.xxhash64(F.lit("line"), "line").alias("line_b")))


def spread_lines(documents: DataFrame, min_sites: int = MIN_SITES, id_col: str = "doc_id", text_col: str = "text",
                 site_col: str = "source", min_sites_long: int = MIN_SITES_LONG,
                 copies: DataFrame | None = None) -> DataFrame:
    """Lines on ``min_sites`` distinct sites or more: hashes, ``n_sites`` and ``first`` occurrence.

    For lines of more than ``LONG_WORDS`` words the limit is ``min_sites_long``.
    ``n_sites`` is exact near the limit and an estimate beyond it.  A null
    site is not counted, nor are ``copies`` (``key_a``, ``key_b``).
    """
    line = ["line_a", "line_b"]
    found = _occurrences(documents, id_col, text_col, site_col)
    if copies is not None:
        found = found.join(copies, ["key_a", "key_b"], "left_anti")
    limit = F.when(F.col("long"), min_sites_long).otherwise(min_sites)
    # Most long lines are on one site; the least and the greatest site tell so without a count.
    several = F.coalesce(F.col("least_site") < F.col("greatest_site"), F.lit(False))
    sketched = stored(
        found.groupBy(*line).agg(
            F.hll_sketch_agg("site", F.lit(SKETCH_LOG2)).alias("sketch"),
            F.min(F.struct("doc", "key_a", "key_b", "place")).alias("first"),
            F.max("long").alias("long"), F.min("site").alias("least_site"), F.max("site").alias("greatest_site"))
        .where(several | (limit < 2))
        .select(*line, F.hll_sketch_estimate("sketch").alias("n_sites"), "first", limit.alias("limit"))
        .where(F.col("n_sites") >= F.col("limit") * (1 - NEAR) - 1), "spread")
    near = F.col("n_sites") <= F.col("limit") * (1 + NEAR) + 1
    counted = (
        found.select("site", *line).join(sketched.where(near).select(*line), line, "left_semi")
        .distinct().groupBy(*line).agg(F.count("site").alias("n_sites"))
        .join(sketched.select(*line, "first", "limit"), line).where(F.col("n_sites") >= F.col("limit"))
        .select(*line, "n_sites", "first"))
    return sketched.where(~near).drop("limit").union(counted)


def without_spread_lines(documents: DataFrame, min_sites: int = MIN_SITES, id_col: str = "doc_id",
                         text_col: str = "text", site_col: str = "source",
                         min_sites_long: int = MIN_SITES_LONG, copies: DataFrame | None = None) -> DataFrame:
    """``documents`` with boilerplate lines and copied passages cut out of ``text_col``.

    Lines compare without surrounding blanks; blank lines always stay.  A
    document that consists of boilerplate only goes altogether.  All other
    rows stay, with null and empty texts as they are, and so do all columns.
    Copies of one row are treated alike, so a first occurrence stays in each.
    ``copies`` names near copies by their row keys and those of their original
    (``original_a``, ``original_b``).
    """
    boilerplate = stored(
        spread_lines(documents, min_sites, id_col, text_col, site_col, min_sites_long, copies), "boilerplate")
    found = _occurrences(documents, id_col, text_col, site_col).join(boilerplate, ["line_a", "line_b"])
    is_first = F.struct("key_a", "key_b", "place").eqNullSafe(F.struct("first.key_a", "first.key_b", "first.place"))
    if copies is not None:
        found = found.join(copies, ["key_a", "key_b"], "left").withColumn(
            "own_first", F.min("place").over(Window.partitionBy("key_a", "key_b", "line_a", "line_b")))
        is_first = (F.col("place") == F.col("own_first")) & F.coalesce("original_a", "key_a").eqNullSafe(
            F.col("first.key_a")) & F.coalesce("original_b", "key_b").eqNullSafe(F.col("first.key_b"))
    cut = (
        found.where(~is_first)
        .groupBy("key_a", "key_b").agg(F.collect_set("place").alias("places")))
    rows = documents.select(F.struct("*").alias("row"), *row_key(F.col(id_col), F.col(text_col)))
    lines = _lines(F.col("row").getField(text_col))
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "places")
    shorter = F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")
    return (
        rows.join(cut, ["key_a", "key_b"], "left")
        .withColumn("text", F.when(F.col("places").isNull(), F.col("row").getField(text_col)).otherwise(shorter))
        .where("places is null or trim(translate(text, '\\n', ' ')) != ''")
        .select(*[(F.col("text") if c == text_col else F.col("row").getField(c)).alias(c) for c in documents.columns]))
