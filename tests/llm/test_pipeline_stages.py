"""Stages of the corpus pipeline on small and odd tables.  All texts are made up for the tests."""

import corpus_pipeline


def test_labels_of_one_class_drop_nothing(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(12)] + [(None, None)], "doc_id long, text string")
    spark.createDataFrame([(i, 1, 1) for i in range(12)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).count() == 13


def test_redaction_without_a_length_column(spark, tmp_path):
    docs = spark.createDataFrame([(1, 'password = "abcd1234efgh"'), (2, None)], "doc_id long, text string")
    rows = {r.doc_id: r.text for r in corpus_pipeline.redact_secrets(spark, docs, str(tmp_path)).collect()}
    assert rows == {1: '[SECRET]"', 2: None}
