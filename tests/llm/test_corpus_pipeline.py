"""The whole corpus pipeline on the smallest tables."""

import os

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    assert [name for name, _ in corpus_pipeline.STAGES] == ["toxicity", "near_duplicates", "decontamination", "secrets", "packing"]
    kept = corpus_pipeline.drop_leaked(spark, corpus_pipeline.drop_near_duplicates(spark, docs, sf0001), sf0001)
    assert kept.columns == docs.columns and 0.5 * docs.count() < kept.count() < docs.count()
    masked = corpus_pipeline.mask_secrets(spark, kept, sf0001)
    assert masked.columns == docs.columns and masked.count() == kept.count()
    assert masked.filter("text like '%password=%'").count() == 0


def test_run_packs_documents(spark, sf0001):
    pieces = corpus_pipeline.run(spark, sf0001)
    assert pieces.groupBy("sequence_id").sum("length").filter("`sum(length)` > 2048").count() == 0
