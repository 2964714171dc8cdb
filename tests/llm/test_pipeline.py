"""All stages of the pipeline on a small invented corpus, and on an empty one."""

from __future__ import annotations

import random

import corpus_pipeline
from landlens.llm import quality


def prose(n: int, seed: int) -> str:
    """Invented words among common ones, as in ordinary text."""
    own, common = random.Random(seed), quality.COMMON_WORDS["en"].split()
    return " ".join(own.choice(common) if own.random() < 0.35 else "".join(own.choices("aeinorstlhd", k=own.randrange(4, 9)))
                    for _ in range(n)) + "."


def test_each_stage_takes_effect(spark, tmp_dir):
    leaked = prose(30, 999)
    rows = [(i, prose(120, i), "en", "s") for i in range(40)]
    rows += [(100, rows[0][1], "en", "s"), (101, "too short", "en", "s"), (102, f"{prose(60, 7)} {leaked} {prose(60, 8)}", "en", "s"),
             (103, None, None, None), (104, prose(120, 500) + " Mail made.up@mail.example.com", "en", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs.write.parquet(f"{tmp_dir}/documents.parquet")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, tmp_dir)
    assert {r["doc_id"] for r in packed.collect()} == {*range(40), 104}
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, tmp_dir)
        assert left.columns == docs.columns
    assert "<EMAIL>" in left.where("doc_id = 104").first()["text"]
    assert corpus_pipeline.STAGES[-1][1](spark, docs.limit(0), tmp_dir).count() == 0
