"""The stages in sequence: near copies that share long passages across sites leave nothing behind."""

import random

import corpus_pipeline
from tests.conftest import data_dir


def test_near_copies_leave_no_fragments(spark, tmp_path):
    """Made-up documents: originals of several long lines, near copies of them on other sites, and one shared passage."""
    chances = random.Random(4)

    def line(words):
        return " ".join("".join(chances.choices("abcdefghij", k=6)) for _ in range(words))

    passage, rows = line(60), []
    for i in range(12):
        lines = [line(70) for _ in range(5)]
        if i % 3 == 0:
            lines.insert(2, passage)
        rows.append((i, "\n".join(lines), f"site{i}"))
        for copy in range(1, 4):
            changed = [" ".join([*part.split()[:-1], "changed"]) if part != passage and n % 2 == copy % 2 else part
                       for n, part in enumerate(lines)]
            rows.append((100 * copy + i, "\n".join(changed), f"site{i + copy}"))
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr(
        "doc_id", "text", "'en' as lang", "source", "length(text) as n_chars")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{data_dir('sf0.001')}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert sorted(r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()) == list(range(12))
    left = {r.doc_id: r.text for r in corpus_pipeline.line_dedup(spark, documents, "").collect()}
    assert len(left) == len(rows)
    assert {i for i, text in left.items() if passage in text} == {0, 100, 200, 300}
