"""Each stage of the pipeline must act on what it is meant for and leave the rest alone."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reviewlens.llm import jobs


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_stages_act_in_order(spark, data_dir):
    docs = jobs.table(spark, data_dir, "documents").withColumn("shard_hint", F.lit(1))
    docs = docs.union(spark.createDataFrame([(None, None, None, None, None, 1), (None, "", "en", "x", 0, 1)], docs.schema))
    seen = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, data_dir).cache()
        seen.append(docs.count())
        if name in ("quality", "near duplicates", "decontamination"):
            assert docs.subtract(before).count() == 0
            assert seen[-1] >= 0.6 * seen[-2]
        assert docs.columns[: len(before.columns)] == before.columns
    assert seen[-1] == seen[-2]
    assert {r.shard for r in docs.select("shard").distinct().collect()} == set(range(8))


def test_quality_on_held_out_labels(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    scored = jobs.text_quality(spark, data_dir).where("held_out").join(jobs.table(spark, data_dir, "labels"), "doc_id")
    rows = scored.select("quality", "predicted").collect()
    assert sum(r.quality == r.predicted for r in rows) >= 0.95 * len(rows) > 50


def test_quality_without_labels_is_undecided(spark, data_dir):
    from reviewlens.llm import quality_model

    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    labels = jobs.table(spark, data_dir, "labels").limit(0)
    model = quality_model.fit(docs, labels, "quality", F.lit(True))
    assert [r.score for r in quality_model.score(docs, model).collect()] == [0.5, 0.5]
