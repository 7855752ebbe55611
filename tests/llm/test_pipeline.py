"""The pipeline removes what it should from a small made-up corpus and keeps the rest."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_take_effect(spark, scratch):
    r = random.Random(8)
    vocabulary = [a + b + c for a in "bdfglmnprst" for b in "aeiou" for c in ("n", "r", "st", "lo")]
    prose = lambda n=80: " ".join(r.choice(vocabulary) for _ in range(n))
    item = prose(20)
    rows = [(i, prose() + (" grubling" if i % 10 == 0 else ""), "en", f"s{i % 3}", 1) for i in range(400)]
    rows += [(1000 + i, rows[1][1], "en", "s1", 1) for i in range(5)]
    rows += [(2000, f"{prose()} {item}", "en", "s0", 1), (2001, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 10 == 0)) for i in range(300)], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == columns
        docs = docs.cache()
        kept[name] = {row.doc_id for row in docs.collect()}
    ids = {i for i, *_ in rows}
    toxic = {i for i in range(400) if i % 10 == 0}
    assert kept["toxicity"] == ids - toxic
    assert kept["near duplicates"] == ids - toxic - {1000 + i for i in range(5)}
    assert kept["decontamination"] == kept["near duplicates"] - {2000}
    assert kept["mixing"] <= kept["decontamination"]
    result = corpus_pipeline.run(spark, scratch)
    assert result.count() == docs.count() and {r.doc_id for r in result.collect()} == kept["mixing"]
