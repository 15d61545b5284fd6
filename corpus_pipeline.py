"""From raw documents to tokens: the stages that prepare a training corpus.

Each stage takes the session, the documents that the one before it left, and
the folder of tables.  All but the last return documents with the same
columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import decontamination, jobs, language, line_spread, near_duplicates
from tidemark.llm.store import stored
from tidemark.sources.tables import read_table

#: Documents count as near copies from this similarity on, in percent.
NEAR_PERCENT = 80


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents in a language that can be told; texts without a letter go.

    The languages are learned from the documents themselves.
    """
    return language.without_unknown_languages(docs, language.learn_languages(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts lines that many sites share, but for their first occurrence.

    Near copies don't count as sites of their own, and lose the same lines as
    their original.  Otherwise they would shrink to fragments here that the
    next stage no longer recognises.
    """
    copies = stored(near_duplicates.copies(docs, percent=NEAR_PERCENT), "copies")
    return line_spread.without_spread_lines(docs, copies=copies)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates, linked from a similarity of 0.8 on."""
    return near_duplicates.without_near_duplicates(docs, percent=NEAR_PERCENT)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that quote benchmark items at length."""
    return decontamination.without_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encodes what is left: token counts and digests per document."""
    return jobs.token_digests(docs)


STAGES = [
    ("language", known_language),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontaminate", decontaminate),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tokens of ``documents`` after all stages.  Every stage's result is stored before the next begins."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
