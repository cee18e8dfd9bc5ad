"""Classifiers and the corpus pipeline: held-out accuracy on the labelled table, and odd inputs."""

import corpus_pipeline
from pyspark.sql import functions as F

from wqflow.llm import quality, toxicity


def accuracy(scores, labels, label):
    rows = scores.join(labels, "doc_id").where("held_out").groupBy(label).agg(F.avg("predicted").alias("p")).collect()
    return {r[label]: r.p for r in rows}


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    good = accuracy(quality.document_quality(spark, folder), labels, "quality")
    assert good[1] > 0.97 and good[0] < 0.1
    toxic = accuracy(toxicity.document_toxicity(spark, folder), labels, "toxic")
    assert toxic[1] > 0.8 and toxic[0] < 0.01


def test_models_without_examples(spark):
    documents = spark.createDataFrame([(1, "a text"), (2, None), (3, "")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality.score_quality(documents, quality.fit_quality(documents, labels, F.lit(True))).where("predicted = 1").count() == 3
    scores = toxicity.score_toxicity(documents, toxicity.fit_toxicity(documents, labels, F.lit(True))).collect()
    assert [r.score for r in scores] == [0.5] * 3


def test_pipeline_keeps_the_columns_of_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    documents = docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == documents.columns
    mixed = corpus_pipeline.run(spark, folder)
    assert 0 < mixed.count() <= documents.count() and mixed.where("copies < 1").count() == 0
