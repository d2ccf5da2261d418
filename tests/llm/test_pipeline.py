"""The whole pipeline over a small corpus: junk and copies go, the rest is packed."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_follow_each_other(spark, documents, tmp_path):
    rng = random.Random(4)
    texts = [" ".join("".join(rng.choice("aeioulnrst") for _ in range(6)) for _ in range(rng.randint(30, 300))) for _ in range(80)]
    texts += [texts[0], texts[1] + " more", "too short", None, "a b c d e " * 30]
    texts[5] += " write to made.up@example.com"
    rows = [(i, t, "en", "ab"[i % 2]) for i, t in enumerate(texts)] + [(7, texts[7], "en", "b")]
    # Rows without an id are judged one by one, like all others.
    nameless = [" ".join("".join(rng.choice("aeioulnrst") for _ in range(6)) for _ in range(90)) for _ in range(3)]
    rows += [(None, t, "en", "a") for t in [*nameless, "short", nameless[0]]]
    documents(rows).write.parquet(str(tmp_path / "documents.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
    left = {r.doc_id: r.text for r in docs.where("doc_id is not null").collect()}
    assert set(left) == set(range(80)) and "made.up@example.com" not in left[5]
    assert sorted(r.text for r in docs.where("doc_id is null").collect()) == sorted(nameless) and docs.count() == 83
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.where("length > 2048 or offset + length > 2048").count() == 0
    assert {r.doc_id for r in packed.select("doc_id").collect()} <= {None, *left}


def test_empty_table(spark, documents, tmp_path):
    documents([]).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
