"""The corpus pipeline keeps clean documents and hands them from stage to stage."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.rows import documents


def test_stages_keep_columns_and_act(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    assert [name for name, _ in corpus_pipeline.STAGES] == ["toxicity", "near_duplicates", "personal_data", "mixing", "packing"]
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        after = docs.count()
        assert 0.5 * before < after <= before, name
        before = after
    assert docs.where("text RLIKE '[a-z]@[a-z]+[.]com'").isEmpty()


def test_whole_run_packs_every_remaining_row(spark, data_root):
    packed = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert packed.where("offset + length > 1024").isEmpty() and packed.count() > 0


def test_mixing_and_packing_survive_blank_texts(spark):
    docs = documents(spark, [(1, "", "en", "empty", 0), (2, " " * 1_200_000 + "word", "en", "blank", 1_200_004), (3, "a b c", "en", "full", 5)])
    for name, stage in corpus_pipeline.STAGES[3:]:
        docs = stage(spark, docs, "")
    assert {r.doc_id for r in docs.select("doc_id").collect()} == {1, 2, 3}
