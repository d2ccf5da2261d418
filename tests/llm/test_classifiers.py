"""Toxicity and site quality on small made-up corpora, measured on documents that gave no labels."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from orderlake.llm.site_quality import site_quality
from orderlake.llm.toxicity import toxicity_scores


def prose(rng, n):
    return " ".join("".join(rng.choice("aeioulnrst") for _ in range(rng.randint(3, 9))) for _ in range(n))


def test_toxic_words_are_learnt_and_clean_texts_left_alone(spark, documents):
    rng = random.Random(5)
    rows, labels = [], []
    for i in range(900):
        toxic = i % 6 == 0
        words = prose(rng, rng.randint(5, 120)).split()
        if toxic:  # made-up insults that share their beginning
            words += ["zorgu" + rng.choice(["k", "mat", "lin", "pa"]) for _ in range(3)]
        rng.shuffle(words)
        rows.append((i, " ".join(words)))
        labels += [(i, int(toxic))] * (i < 600)
    rows += [(2000, None), (2001, ""), (2002, "You idiot, stupid moron")]
    labels += [(0, None), (None, 1), (5000, 1)]
    out = toxicity_scores(documents(rows), spark.createDataFrame(labels, "doc_id long, toxic int")).collect()
    got = {r.doc_id: r.predicted for r in out}
    assert len(out) == len(rows) and all(0 <= r.score <= 1 for r in out)
    assert sum(got[i] == (i % 6 == 0) for i in range(600, 900)) >= 295
    assert got[2000] == got[2001] == 0


def test_toxicity_without_labels_or_documents(spark, documents):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity_scores(documents([(1, "a b"), (2, None)]), none).count() == 2
    assert toxicity_scores(documents([]), none).count() == 0


def test_sites_pull_uncertain_documents(spark, documents):
    rng = random.Random(8)
    rows, labels = [], []
    for i in range(800):
        site = ["good", "bad", None][i % 3]
        junk = site == "bad" and i % 30 != 1
        rows.append((i, ("### " if junk else " ").join(prose(rng, 40).split()), "en", site))
        labels += [(i, int(not junk))] * (i < 400)
    out = site_quality(documents(rows), spark.createDataFrame(labels, "doc_id long, quality int"), F.col("source"), F.col("lang"))
    got = {r.doc_id: r for r in out.collect()}
    assert len(got) == len(rows)
    assert all(r.kept == ("#" not in rows[i][1]) for i, r in got.items() if i % 3 != 1)
    assert got[1].site_rate < 0.3 < 0.8 < got[0].site_rate
    empty = spark.createDataFrame([], "doc_id long, quality int")
    assert site_quality(documents([]), empty, F.col("source"), F.col("lang")).count() == 0
    assert site_quality(documents([(1, None, None, None)]), empty, F.col("source"), F.col("lang")).count() == 1


def test_documents_with_a_label_column_of_their_own(spark, documents):
    docs = documents([(i, f"some text {i}") for i in range(20)]).selectExpr("*", "'x' as toxic", "0.5 as score")
    labels = spark.createDataFrame([(i, int(i < 5)) for i in range(10)], "doc_id long, toxic int")
    assert toxicity_scores(docs, labels).count() == 20
