"""The pipeline on a few made-up documents."""

import random

import corpus_pipeline
from pyspark.sql import functions as F

from tests.llm.test_text_operators import prose


def test_stages_keep_clean_documents_and_columns(spark):
    rng = random.Random(9)
    clean = [(i, prose(rng, 50), "en") for i in range(60)]
    shared = "\n".join(prose(rng, 20) for _ in range(4))
    near = prose(rng, 80).split()
    rows = clean + [(100, f"{prose(rng, 9)}\n{shared}", "en"), (101, f"{prose(rng, 9)}\n{shared}", "en"), (102, shared, None),
                    (103, " ".join(near), "en"), (104, " ".join([*near[:-1], "other"]), "en"), (105, None, "en"), (106, "12 34", "en"),
                    (None, clean[0][1], "en"), (5, clean[5][1], "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit(1.5)).withColumn("kept", F.lit("x"))
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "").checkpoint()
        assert docs.columns == columns, name
    left = [r.doc_id for r in docs.collect()]
    assert sorted(left, key=str) == sorted([*range(60), 100, 101, 103, None], key=str)
    assert shared not in {r.doc_id: r.text for r in docs.collect()}[101]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "").toPandas()
    assert len(packed) == len(left)


def test_different_texts_under_one_id_stay(spark):
    rng = random.Random(4)
    a, b, c = (prose(rng, 40) for _ in range(3))
    docs = spark.createDataFrame([(3, a), (5, a), (5, b), (5, b), (5, c), (7, c), (None, a)], "doc_id long, text string")
    left = dict(corpus_pipeline.STAGES)["near duplicates"](spark, docs, "").collect()
    assert sorted(r.text for r in left) == sorted([a, a, b, c])
    assert {(r.doc_id, r.text) for r in left} >= {(3, a), (5, b), (None, a)}


def test_stages_on_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "").checkpoint()
        assert docs.count() == 0
