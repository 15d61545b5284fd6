"""Learned operators: accuracy on held-out rows, recall against brute force, and odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.llm import jobs, language, quality, url_reputation, vector_search


def test_quality_on_held_out_documents(spark):
    tables = data_dir("sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "quality")
    rows = jobs.document_quality(spark, tables).where("held_out").join(labels, "doc_id").toPandas()
    assert (rows.predicted == rows.quality).mean() > 0.95
    assert rows[rows.quality == 1].predicted.mean() > 0.98


def test_pair_sum_equals_all_pairs():
    chances = np.random.default_rng(0)
    machine = quality.Machine(np.zeros((0, 0)), 0.3, chances.normal(size=6), chances.normal(size=(6, quality.RANK)))
    x = chances.normal(size=5)
    raw, _ = quality._raw_scores(machine, 2, np.array([0, 0, 0, 1, 1]), np.array([0, 2, 5, 1, 3]), x)
    v, w = machine.vectors, machine.weights
    assert np.isclose(raw[1], 0.3 + w[1] * x[3] + w[3] * x[4] + v[1] @ v[3] * x[3] * x[4])


def test_scores_of_odd_texts(spark):
    rows = spark.createDataFrame([(1, None, None), (2, "", "en"), (None, "a", "en"), (4, "1234 !!", None)],
                                 "doc_id long, text string, lang string")
    assert [r.score for r in quality.score_quality(rows, None).collect()] == [0.5] * 4
    machine = quality.learn_quality(rows.withColumn("label", F.lit(1)))
    assert all(0 <= r.score <= 1 for r in quality.score_quality(rows, machine).collect())
    assert quality.learn_quality(rows.limit(0).withColumn("label", F.lit(1))) is None
    assert language.learn_languages(rows.limit(0)) is None
    for model in (None, language.learn_languages(rows)):
        found = [r.lang_pred for r in language.identify_languages(rows, model).collect()]
        assert found == ["und", "und", "en" if model else "und", "und"]


def test_languages_of_held_out_documents(spark):
    tables = data_dir("sf0.01")
    known = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    rows = jobs.document_languages(spark, tables).where("held_out").join(known, "doc_id").toPandas()
    assert (rows.lang == rows.lang_pred).mean() > 0.97
    assert rows.score.between(0, 1).all()


def test_every_one_of_very_many_languages_is_learned(spark):
    # Made-up languages: each has three words of its own, and most have few rows.
    chances = np.random.default_rng(3)
    vocabulary = {f"l{i:04}": ["".join(chances.choice(list("abcdefghijklmnoprstuvz"), 7)) for _ in range(3)] for i in range(1200)}
    rows = [(name, " ".join(chances.permutation(words))) for i, (name, words) in enumerate(vocabulary.items())
            for _ in range(40 if i < 5 else 1 + i % 3)]
    documents = spark.createDataFrame(rows, "lang string, text string")
    model = language.learn_languages(documents)
    assert model.languages == sorted(vocabulary)
    assert len(model.weights) < 120 * len(vocabulary)
    found = language.identify_languages(documents.distinct(), model, "lang").collect()
    assert {r.lang for r in found if r.lang == r.lang_pred} == set(vocabulary)


def test_language_scores_against_a_dense_model(spark):
    chances = np.random.default_rng(4)
    dense = chances.normal(size=(language.BUCKETS + 1, 3)) * (chances.random((language.BUCKETS + 1, 3)) < 0.3)
    features, labels = np.nonzero(dense)
    cells = language.Cells(np.searchsorted(features, np.arange(language.BUCKETS + 2)), labels)
    model = language.LanguageModel(["a", "b", "c"], cells, dense[features, labels], 0.7)
    texts = ["Zwei Wörter", "x", "один два " * 300_000, "Zwei Wörter"]
    found = language.identify_languages(spark.createDataFrame(enumerate(texts), "doc_id long, text string"), model)
    for row in found.collect():
        _, grams, _, _ = next(language._buckets([texts[row.doc_id].encode()]))
        chance = language._softmax((dense[np.concatenate(grams)].mean(axis=0) + dense[-1]) / 0.7)
        assert row.lang_pred == model.languages[chance.argmax()]
        assert np.isclose(row.score, chance.max())


def test_nearest_vectors_against_all_distances(spark):
    vectors = spark.read.parquet(f"{data_dir('sf0.1')}/embeddings.parquet")
    found = vector_search.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0")).toPandas()
    table = vectors.toPandas()
    points, ids = np.stack(table.embedding).astype(float), table.vec_id.to_numpy()
    hits = []
    for query, rows in found.groupby("query_id"):
        distance = np.sqrt(((points - points[ids == query][0])**2).sum(axis=1))
        distance[ids == query] = np.inf
        best = ids[np.lexsort((ids, distance))[:10]]
        hits.append(len(set(best) & set(rows.vec_id)) / 10)
        exact = dict(zip(ids, distance, strict=True))
        assert np.allclose(rows.score, [exact[i] for i in rows.vec_id], rtol=1e-12)
        assert list(rows.sort_values("rank").vec_id) == sorted(rows.vec_id, key=lambda i: (exact[i], i))
    assert np.mean(hits) >= 0.95


def test_odd_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [0.0, 1.0]), (2, [0.0, 1.0]), (3, None), (4, [0.0, 0.0]),
            (5, [1.0, None]), (6, [float("nan"), 1.0]), (7, [1.0]), (None, [1.0, 1.0]), (100, [float("inf"), 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.nearest_vectors(vectors, vectors.where("vec_id % 100 = 0")).collect()
    assert [(r.query_id, r["rank"], r.vec_id) for r in found] == [(0, 1, 1), (0, 2, 2)]
    assert vector_search.nearest_vectors(vectors.limit(0), vectors).count() == 0


def test_urls_are_judged_by_rule_then_by_host(spark):
    urls = ["https://A.Example.com/de/x?q#f", "http://example.net/en/", "http://x.net", "http://x.net/", None, "no scheme",
            "ftp://bad.shop.org/fr", "http://good.org/fr/1", "http://notexample.com/de/", "http://bad.shop.org/a",
            "http://new.org/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = spark.createDataFrame(
        [("http://bad.shop.org/", True)] * 40 + [(f"http://site{i}.org/", False) for i in range(40)] * 3 + [(None, None)],
        "url string, bad boolean")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict)
             for r in url_reputation.judge_urls(pages, outcomes, jobs.URL_RULES).collect()}
    assert found == {
        0: ("a.example.com", "/de/x", "example.com/de/", "block"), 1: ("example.net", "/en/", "example.net/en/", "allow"),
        2: ("x.net", "", None, "allow"), 3: ("x.net", "/", "net/", "block"), 4: ("", "", None, "allow"),
        5: ("", "", None, "allow"), 6: ("bad.shop.org", "/fr", None, "block"), 7: ("good.org", "/fr/1", "org/fr/", "allow"),
        8: ("notexample.com", "/de/", None, "allow"), 9: ("bad.shop.org", "/a", None, "block"),
        10: ("new.org", "/", None, "allow")}


def test_outcomes_follow_the_page(spark):
    """Made-up pages: long, thin, full of symbols, advertising in its footer, and without html."""
    long = "Plain words of a long article. " * 40
    pages = [long, "Short.", "".join(w + "### " for w in long.split()), long + "</article><footer>cheap-pills.example.com", None]
    rows = [(f"http://a.org/{i}", t and f"<html><nav>{long}</nav><article><p>{t}</article><footer>a.org</footer>"
             if i != 3 else f"<article>{t}") for i, t in enumerate(pages)]
    found = url_reputation.page_outcomes(spark.createDataFrame(rows, "url string, html string")).collect()
    assert [r.bad for r in found] == [False, True, True, True, None]


def test_reputation_follows_its_formula(spark):
    """Shares computed again with plain numbers, from the widest group down."""
    outcomes = {"a.x.org": (1, 1), "b.x.org": (0, 9), "y.org": (2, 10), "z.com": (18, 20), "w.z.com": (0, 0), "v.co.uk": (3, 6)}
    domains = {"a.x.org": "x.org", "b.x.org": "x.org", "y.org": "y.org", "z.com": "z.com", "w.z.com": "z.com", "v.co.uk": "v.co.uk"}
    suffixes = {"x.org": "org", "y.org": "org", "z.com": "com", "v.co.uk": "co.uk"}

    def grouped(counts, parents):
        out = {}
        for name, (bad, n) in counts.items():
            b, m = out.get(parents[name], (0, 0))
            out[parents[name]] = (b + bad, m + n)
        return out

    def strength(counts):
        groups = [(b, n) for b, n in counts.values() if n]
        bad, n, k = sum(b for b, _ in groups), sum(n for _, n in groups), len(groups)
        p = bad / n
        between = sum(m * (b / m - p) ** 2 for b, m in groups)
        alike = (between - p * (1 - p) * (k - 1)) / (p * (1 - p) * (n - sum(m * m for _, m in groups) / n - (k - 1)))
        alike = min(max(alike, 0.001), 0.999)
        return (1 - alike) / alike

    by_domain = grouped(outcomes, domains)
    by_suffix = grouped(by_domain, suffixes)
    first, second, s = strength(by_suffix), strength(by_domain), strength(outcomes)
    overall = sum(b for b, _ in by_suffix.values()) / sum(n for _, n in by_suffix.values())
    share = {}
    for host, (bad, n) in outcomes.items():
        others = [outcomes[h] for h in outcomes if domains[h] == domains[host] and h != host]
        further = [c for d, c in by_domain.items() if suffixes[d] == suffixes[domains[host]] and d != domains[host]]
        p = overall
        for weight, groups in ((first, further), (second, others), (s, [(bad, n)])):
            p = (weight * p + sum(b for b, _ in groups)) / (weight + sum(m for _, m in groups))
        share[host] = p
    rows = [(h, i < bad) for h, (bad, n) in outcomes.items() for i in range(n)]
    found = {r.host: r for r in url_reputation.host_reputation(
        spark.createDataFrame(rows, "host string, bad boolean"), spark.createDataFrame([(h,) for h in outcomes], "host string"),
    ).collect()}
    assert found.keys() == outcomes.keys()
    for host, (_, n) in outcomes.items():
        assert found[host].bad_share == pytest.approx(share[host])
        p = share[host]
        assert found[host].bad_share_bound == pytest.approx(p - 1.645 * (p * (1 - p) / (s + n + 1)) ** 0.5)


def test_one_bad_page_does_not_block_a_host(spark):
    """The prior changes the verdict: by its own share alone, the host with one bad page would be blocked."""
    rows = [(f"http://h{i}.org/{j}", j < 2) for i in range(1, 20) for j in range(10)]
    rows += [(f"http://h0.org/{j}", j < 90) for j in range(100)] + [("http://new.org/", True)]
    outcomes = spark.createDataFrame(rows, "url string, bad boolean")
    pages = spark.createDataFrame([(1, "http://new.org/", "x"), (1, "http://new.org/", "x"), (2, "http://h0.org/", "y")],
                                  "page_id long, url string, host string")
    found = sorted((r.page_id, r.verdict) for r in url_reputation.judge_urls(pages, outcomes, {}).collect())
    assert found == [(1, "allow"), (1, "allow"), (2, "block")]
    assert url_reputation.judge_urls(pages.limit(0), outcomes, {}).count() == 0
    assert {r.verdict for r in url_reputation.judge_urls(pages, outcomes.limit(0), {}).collect()} == {"allow"}
