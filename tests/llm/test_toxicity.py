"""Toxicity: held-out accuracy, the noisy-or against its definition, and odd texts."""

import math

import numpy as np
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.llm import jobs, toxicity


def test_held_out_documents(spark):
    tables = data_dir("sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "toxic")
    rows = jobs.document_toxicity(spark, tables).where("held_out").join(labels, "doc_id").toPandas()
    assert rows[rows.toxic == 1].predicted.mean() > 0.8
    assert rows[rows.toxic == 0].predicted.mean() < 0.01
    assert ((rows.score >= 0.5) == (rows.predicted == 1)).all()


def test_one_bad_sentence_is_enough_and_is_found(spark):
    """Sentences made up for the test; "gribble" stands for an insult."""
    calm = ["The sky is blue.", "We walked home", "Tea was served at four!", "Nobody was late."]
    rows = [(i, " ".join([calm[i % 4], calm[(i + 1) % 4] + ("" if i % 3 else " You gribble."), calm[(i + 2) % 4]]),
             int(i % 3 == 0)) for i in range(90)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, label int")
    detector = toxicity.learn_toxicity(labelled)
    long_text = "Tea was served at four! " * 20_000
    texts = [(1, long_text), (2, long_text + "You GRIBBLE. The sky"), (3, None), (4, ""), (5, "?!."), (5, "?!.")]
    documents = spark.createDataFrame(texts, "doc_id long, text string").withColumn("score", F.lit("clash"))
    found = sorted(toxicity.score_toxicity(documents, detector).collect())
    assert [r.doc_id for r in found] == [1, 2, 3, 4, 5, 5]
    assert found[0].score < 0.5 <= found[1].score
    assert [s.sentence for s in found[1].offending] == ["You GRIBBLE"]
    assert [r.score for r in found[2:]] == [0.0] * 4
    assert toxicity.score_toxicity(documents.limit(0), detector).count() == 0
    assert {r.score for r in toxicity.score_toxicity(documents, None).collect()} == {0.5}
    assert toxicity.learn_toxicity(labelled.limit(0)) is None
    assert toxicity.learn_toxicity(labelled.withColumn("label", F.lit(2))) is None


def test_chance_of_a_text_is_the_noisy_or_of_its_sentences():
    texts = ["Ab cdefghij. ab!\nCd".encode(), None, ("x " * 100).encode()]
    detector = toxicity.Detector(-1.0, np.random.default_rng(1).normal(size=toxicity.BUCKETS))
    found = next(toxicity.sentences(texts))
    assert found.owner.tolist() == [0, 0, 0, 2, 2, 2]
    assert [texts[o][a:b].decode()[:11] for o, a, b in zip(found.owner, found.start, found.end, strict=True)] == [
        "Ab cdefghij", "ab", "Cd", "x x x x x x", "x x x x x x", "x x x x x x"]
    clean = toxicity._log_clean(*detector, found.at, found.bucket, len(found.owner))
    for s in range(len(found.owner)):
        raw = -1.0 + sum(detector.weights[b] for a, b in zip(found.at, found.bucket, strict=True) if a == s)
        assert math.isclose(math.exp(clean[s]), 1 - 1 / (1 + math.exp(-raw)))
