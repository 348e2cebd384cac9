"""The five stages on small made-up documents."""

from __future__ import annotations

import corpus_pipeline


def test_stages(spark, words, tmp_path):
    import random
    rng = random.Random(8)
    item = " ".join("".join(rng.choices("klmnopqrst", k=7)) for _ in range(30))
    texts = [" ".join(rng.choices(words, k=80)) for _ in range(40)]
    rows = [(i, t, "xa" if i % 9 else None, f"s{i % 3}", len(t)) for i, t in enumerate(texts)]
    rows += [(50, texts[0], "xa", "s0", 1), (51, texts[1] + " " + item, "xa", "s1", 1), (52, None, "xa", "s1", None), (53, "12 34 !", None, None, 7)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = corpus_pipeline.documents(spark, str(tmp_path))
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, str(tmp_path)), "test-stage")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append(sorted(r.doc_id for r in docs.collect()))
    assert kept[0] == [*range(40), 50, 51] and docs.where("lang is null").isEmpty()
    assert kept[1] == [*range(40), 51] and kept[2] == list(range(40))
    assert set(kept[3]) <= set(range(40))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(r.doc_id for r in result.collect()) == kept[3]


def test_stages_keep_the_values_of_further_columns(spark, words):
    """Columns with names that the stages use themselves."""
    import random
    rng = random.Random(10)
    names = ["print", "score", "_size", "_place", "whole", "row", "_key", "_row"]
    rows = [(i, " ".join(rng.choices(words, k=60)), "xa", f"s{i % 2}", *[f"{n}{i}" for n in names]) for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, " + ", ".join(f"{n} string" for n in names))
    for stage in (corpus_pipeline.keep_known_languages, corpus_pipeline.drop_near_copies, corpus_pipeline.mix_by_weight):
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns
        found = set(map(tuple, kept.collect()))
        assert found and found <= set(rows)
