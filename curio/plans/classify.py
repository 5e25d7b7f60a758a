"""Train the type-text classifier on rule labels, predict every record, schedule its care."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curio.operators import classify as clf
from curio.plans import schedule as sched
from curio.schemas import KEY

TYPE_COL = "object_work_type"


@dataclass
class FittedClassifier:
    """A fitted classifier with the split and labels it was trained with."""

    model: PipelineModel
    labels: list[str]
    pairs: DataFrame


def split_pairs(pairs: DataFrame, seed: int = clf.SPLIT_SEED, train_fraction: float = clf.TRAIN_FRACTION) -> DataFrame:
    """Rule-labelled pairs with their side, 'train' or 'test', decided per record."""
    return pairs.withColumn("side", clf.assign_side(KEY, seed, train_fraction))


def train_labels(split: DataFrame) -> list[str]:
    """Categories in label-index order (all pairs), kept if present on the training side."""
    freq = sched.label_frequencies(split)
    on_train = split.where(F.col("side") == "train").select("artefact_type").distinct()
    kept = freq.join(on_train, on="artefact_type").orderBy("label_index")
    # One row per category: bounded by the lookup's categories.
    return [r[0] for r in kept.select("artefact_type").collect()]


def fit(classifiable: DataFrame, pairs: DataFrame, seed: int = clf.SPLIT_SEED) -> FittedClassifier:
    """Fit on the training side of the rule-labelled pairs, one example per pair."""
    split = split_pairs(pairs, seed)
    labels = train_labels(split)
    examples = split.where(F.col("side") == "train").select(TYPE_COL, "artefact_type")
    model = clf.fit_type_classifier(classifiable.select(TYPE_COL), examples, labels)
    return FittedClassifier(model=model, labels=labels, pairs=split)


def predict(model: PipelineModel, classifiable: DataFrame) -> DataFrame:
    """Every classifiable record with its predicted category."""
    return clf.predict_texts(model, classifiable.select(KEY, TYPE_COL)).select(KEY, TYPE_COL, "prediction_label")


def accuracy(split: DataFrame, predictions: DataFrame) -> DataFrame:
    """Accuracy on the test pairs, beside the share of their most frequent category."""
    test = split.where(F.col("side") == "test").select(KEY, "artefact_type")
    scored = test.join(predictions.select(KEY, "prediction_label"), on=KEY, how="left")
    correct = F.coalesce((F.col("prediction_label") == F.col("artefact_type")).cast("long"), F.lit(0))
    per_category = scored.groupBy("artefact_type").agg(
        F.count(F.lit(1)).alias("n"), F.sum(correct).alias("hits")
    )
    total = F.sum("n")
    return per_category.agg(
        F.coalesce(total, F.lit(0)).cast("long").alias("test_pairs"),
        F.coalesce(F.sum("hits") / total, F.lit(0.0)).cast("double").alias("accuracy"),
        F.coalesce(F.max("n") / total, F.lit(0.0)).cast("double").alias("majority"),
    )


def classify_and_schedule(
    classifiable: DataFrame,
    pairs: DataFrame,
    lookup: DataFrame,
    as_of: dt.date = sched.DEFAULT_AS_OF,
    seed: int = clf.SPLIT_SEED,
) -> tuple[DataFrame, FittedClassifier]:
    """Predict a category for every classifiable record and give its due dates."""
    fitted = fit(classifiable, pairs, seed)
    predictions = predict(fitted.model, classifiable)
    return sched.predicted_schedule(predictions, lookup, as_of), fitted
