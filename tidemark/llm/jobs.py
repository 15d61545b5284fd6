"""The corpus operators applied to the tables of a folder.

Each job takes the session and the folder that holds the tables as Parquet.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    bpe,
    decontamination,
    language,
    licenses,
    line_spread,
    near_duplicates,
    quality,
    resampling,
    secret_ledger,
    toxicity,
    url_reputation,
    vector_codes,
    vector_search,
)
from tidemark.llm.store import new_path
from tidemark.sources.tables import read_table

#: A document passes the quality filter from this score on.
GOOD_QUALITY = 0.3
#: A document counts as toxic from this score on.
TOXIC = 0.5
#: Curated url rules.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def tokenizer_file() -> str:
    """The word-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _fold(id_col: str, folds: int, held_out: int) -> Column:
    """Whether a row belongs to the fold that models never learn from."""
    return F.crc32(F.col(id_col).cast("string")) % folds == held_out


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones outside the held-out fifth."""
    documents = read_table(spark, tables, "documents")
    held_out = _fold("doc_id", 5, 0)
    labels = (
        read_table(spark, tables, "labels").where(~held_out).where("quality in (0, 1)")
        .groupBy("doc_id").agg(F.max("quality").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(quality.SAMPLE_ROWS))
    labelled = documents.select("doc_id", "text", "n_chars").join(F.broadcast(labels), "doc_id")
    machine = quality.learn_quality(labelled, metadata=("n_chars",))
    return quality.score_quality(documents, machine, metadata=("n_chars",)).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document is quoted from benchmark items."""
    found = decontamination.contamination(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in every document, with a new ledger."""
    found = secret_ledger.find_secrets(read_table(spark, tables, "documents"), new_path(spark, "ledger"))

    def of(*kinds: str) -> Column:
        return F.filter("findings", lambda f: f["kind"].isin(*kinds))

    return found.select(
        "doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")],
        F.sha2(secret_ledger.spans(of("assign", "access", "hex")), 256).alias("base_sha256"),
        secret_ledger.spans(F.col("findings")).alias("spans"))


def documents_without_boilerplate(spark: SparkSession, tables: str) -> DataFrame:
    """Documents without the lines that many sites share."""
    return line_spread.without_spread_lines(read_table(spark, tables, "documents"))


def similar_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = read_table(spark, tables, "embeddings")
    return vector_search.nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learned from the documents outside the held-out quarter."""
    documents = read_table(spark, tables, "documents")
    held_out = _fold("doc_id", 4, 2)
    model = language.learn_languages(documents.where(~held_out))
    return language.identify_languages(documents, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")


def token_digests(documents: DataFrame) -> DataFrame:
    """Token count of every document, and digests of its token ids and of the text they decode to."""
    return bpe.encode(documents, tokenizer_file(), decoded=True).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Every document encoded and decoded."""
    return token_digests(read_table(spark, tables, "documents"))


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of near-duplicate documents, linked from a similarity of 0.85 on."""
    return near_duplicates.near_duplicates(read_table(spark, tables, "documents"), percent=85)


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licences that the documents state."""
    return licenses.find_licenses(read_table(spark, tables, "documents"))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones outside the held-out fifth."""
    documents = read_table(spark, tables, "documents")
    held_out = _fold("doc_id", 5, 0)
    labels = (
        read_table(spark, tables, "labels").where(~held_out).where("toxic in (0, 1)")
        .groupBy("doc_id").agg(F.max("toxic").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(toxicity.SAMPLE_ROWS))
    detector = toxicity.learn_toxicity(documents.select("doc_id", "text").join(F.broadcast(labels), "doc_id"))
    return toxicity.score_toxicity(documents, detector).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= TOXIC).cast("int").alias("predicted"),
        F.size("offending").cast("long").alias("n_offending"))


def resampled_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Which quarter of the documents is drawn to resemble the benchmark, and in which order."""
    drawn = resampling.resample(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def vector_code_table(spark: SparkSession, tables: str) -> DataFrame:
    """Every usable vector as eight one-byte codes, with its error and that of its label."""
    codes, books = vector_codes.compress(read_table(spark, tables, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return vector_codes.with_label_error(codes).select(
        F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(digest).alias("codebooks_sha256"))


def judged_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page allowed or blocked by the curated rules, else by what the pages of its host look like."""
    pages = read_table(spark, sf_dir, "pages")
    return url_reputation.judge_urls(pages, url_reputation.page_outcomes(pages), URL_RULES)
