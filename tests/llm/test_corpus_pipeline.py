"""The whole chain of stages on documents made up for the test."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder with tokenizers")
def test_documents_pass_or_leave_at_their_stage(spark, tmp_path):
    rng = random.Random(5)
    letters = {"aa": "abcdefg", "bb": "tuvwxyz"}
    text = lambda lang, words=90: " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(words))
    rows = [(i, text(lang), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    passage = text("aa", 30)
    rows += [(1000, rows[0][1], "aa"), (1001, rows[0][1], "aa"), (1002, "too short", "aa"), (1003, "12 34 !", None), (1004, None, None), (1005, "", "aa"),
             (1006, f"{text('aa')} {passage} {text('aa')}", "aa"), (7, "another short one", "aa"), (None, text("bb"), "bb")]
    names = "doc_id bigint, text string, lang string, _id int, _found_id int, item string, text_key string, component_id int"
    docs = spark.createDataFrame([(*r, 1, 2, "clash", "clash", 3) for r in rows], names)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, 0) for i in range(120)], "doc_id bigint, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == [c.split()[0] for c in names.split(", ")], name
        docs = corpus_pipeline.stored(docs, name)
    assert sorted((r["doc_id"] for r in docs.select("doc_id").collect()), key=str) == sorted([*range(120), None], key=str)
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in packed.select("doc_id").collect()} == {*range(120), None}
