"""Model checks: every record gets one known label, accuracy beats the majority, reload agrees."""

from __future__ import annotations

import datetime as dt
import os
import re

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from curio.operators.word_vectors import learn_vectors
from curio.plans import classify as classify_plan
from curio.plans import consolidate as cons
from curio.plans import schedule as sched
from curio.schemas import KEY
from curio.session import materialize, new_work_dir
from curio.sources.tables import read_catalog_rows, read_lookup


@pytest.fixture(scope="module")
def fitted(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    recs = materialize(cons.classifiable(cons.consolidate(read_catalog_rows(spark, tables))))
    pairs = materialize(sched.label_pairs(recs, read_lookup(spark, tables)))
    return recs, classify_plan.fit(recs, pairs)


def test_every_record_gets_one_training_label(fitted):
    recs, model = fitted
    preds = classify_plan.predict(model.model, recs)
    assert preds.count() == recs.count() == preds.select(KEY).distinct().count()
    train_labels = {r[0] for r in model.pairs.where("side = 'train'").select("artefact_type").distinct().collect()}
    assert {r[0] for r in preds.select("prediction_label").distinct().collect()} <= train_labels
    per_text = preds.groupBy("object_work_type").agg(F.countDistinct("prediction_label").alias("n"))
    assert per_text.where("n > 1").count() == 0


def test_accuracy_beats_majority(fitted):
    recs, model = fitted
    row = classify_plan.accuracy(model.pairs, classify_plan.predict(model.model, recs)).first()
    assert 0 <= row.majority <= 1 and 0 <= row.accuracy <= 1
    assert row.accuracy > row.majority
    assert row.test_pairs == model.pairs.where("side = 'test'").count()


def test_reloaded_model_predicts_the_same(spark, fitted):
    recs, model = fitted
    folder = new_work_dir(spark, "model-test")
    model.model.write().overwrite().save(folder)
    loaded = PipelineModel.load(folder)
    a = classify_plan.predict(model.model, recs).select(KEY, "prediction_label")
    b = classify_plan.predict(loaded, recs.select(KEY, "object_work_type")).select(KEY, F.col("prediction_label").alias("p2"))
    assert a.join(b, KEY).where("prediction_label <> p2").count() == 0


def test_split_is_per_record_repeatable_and_near_thirty_percent(fitted):
    _, model = fitted
    split = model.pairs
    per_record = split.groupBy(KEY).agg(F.countDistinct("side").alias("n"), F.first("side").alias("side"))
    assert per_record.where("n > 1").count() == 0
    share = per_record.where("side = 'train'").count() / per_record.count()
    assert abs(share - 0.3) <= 0.02
    again = classify_plan.split_pairs(split.drop("side").repartition(5))
    assert again.join(split, [KEY, "object_type", "artefact_type", "side"], "left_anti").count() == 0


def test_words_used_alike_get_like_vectors(spark):
    # Type texts made up for the test.
    texts = [(f"{adjective} {noun} {use}".split(),) for adjective in ("old", "small", "red") for noun, use in (("lamp", "light"), ("lantern", "light"), ("rug", "floor"), ("carpet", "floor"))]
    vectors = {r.word: np.array(r.vector) for r in learn_vectors(spark.createDataFrame(texts, "tokens array<string>"), "tokens", 100, 5, 1).collect()}
    likeness = {(a, b): vectors[a] @ vectors[b] for a in vectors for b in vectors}
    assert likeness["lamp", "lantern"] > likeness["lamp", "rug"] and likeness["rug", "carpet"] > likeness["rug", "lantern"]


def test_schedule_follows_each_predicted_category(spark, data_root, fitted):
    recs, model = fitted
    lookup = read_lookup(spark, os.path.join(data_root, "sf0.01"))
    predictions = classify_plan.predict(model.model, recs)
    policies = {(r.artefact_type, r.regular_cleaning, r.conservation_cleaning) for r in lookup.collect()}
    day = sched.DEFAULT_AS_OF

    def due(days):
        return None if days is None else day + dt.timedelta(days=int(days))

    expected = sorted(
        repr((r.accession_no_csv, r.object_work_type, category, due(regular if re.fullmatch("[+-]?[0-9]+", regular or "") else None), due(conservation)))
        for r in predictions.collect()
        for category, regular, conservation in policies
        if category is not None and category in r.prediction_label
    )
    assert sorted(repr(tuple(r)) for r in sched.predicted_schedule(predictions, lookup).collect()) == expected
