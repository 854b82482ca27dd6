"""Passenger survival: impute, encode, fit two classifiers, evaluate on a holdout,
and score an unlabelled passenger table.

Passenger tables have ``passenger_id``, ``pclass``, ``age``, ``fare``, ``sex``,
``embarked``, ``cabin`` and, in the labelled one, ``survived``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.operators.cleaning import fit_levels, impute_by_group, one_hot_drop_first
from cairn.operators.metrics import classification_report
from cairn.operators.ml import FEATURES, fit_persisted, forest_classifier, logistic, reproducible, split_random
from cairn.sources.files import write_csv

# Age filled in per passenger class, for training rows and for rows to score.
TRAIN_AGE_BY_CLASS = {1: 37.0, 2: 29.0}
TRAIN_AGE_OTHER = 24.0
SCORE_AGE_BY_CLASS = {1: 42.0, 2: 36.0}
SCORE_AGE_OTHER = 34.0

NUMERIC = ["pclass", "age", "fare"]
CATEGORICAL = ["sex", "embarked"]


def prepare_passengers(df: DataFrame, ages: Mapping, other_age: float, levels: Mapping[str, list[str]],
                       drop_missing: bool = True) -> DataFrame:
    """Impute age by class, drop the cabin column before dropping rows with NULLs,
    and encode the categories without their first level."""
    out = impute_by_group(df, "age", "pclass", ages, other_age).drop("cabin")
    if drop_missing:
        out = out.na.drop(subset=[c for c in out.columns if c != "survived"])
    return one_hot_drop_first(out, levels)


def survival_model(train: DataFrame, unlabelled: DataFrame, test_size: float = 0.3, seed: int = 101,
                   trees: int = 200, depth: int = 30, out_dir: str | None = None):
    """Fit logistic regression and a forest on a random holdout split, report both on
    the holdout, and score the unlabelled table with the forest.

    Returns (predictions (passenger_id, survived), report (model, label, precision,
    recall, f1, support)).
    """
    levels = fit_levels(train, CATEGORICAL)
    rows = prepare_passengers(train, TRAIN_AGE_BY_CLASS, TRAIN_AGE_OTHER, levels)
    rows = split_random(rows, "passenger_id", test_size, seed).withColumn("label", F.col("survived").cast("double"))
    feats = NUMERIC + [f"{c}_{v}" for c, lv in levels.items() for v in lv[1:]]
    # Training rows are complete; a row to score may still miss a number, kept as NaN.
    assembler = VectorAssembler(inputCols=feats, outputCol=FEATURES, handleInvalid="keep")
    # Both fits and the row count read the training rows: keep them for the three passes.
    fit_rows = reproducible(rows.where(F.col("part") == "train"), "passenger_id").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = fit_rows.count()
        lr = fit_persisted([assembler, logistic("label", 1.0, n)], fit_rows)
        rf = fit_persisted([assembler, forest_classifier("label", trees=trees, depth=depth, min_leaf=1)], fit_rows)
    finally:
        fit_rows.unpersist()
    test = rows.where(F.col("part") == "test")
    reports = []
    for name, model in (("logistic", lr), ("forest", rf)):
        pred = model.transform(test).select(F.col("survived").cast("int").alias("y"),
                                            F.col("prediction").cast("int").alias("pred"))
        reports.append(classification_report(pred).select(F.lit(name).alias("model"), "*"))
    report = reports[0].unionByName(reports[1])
    scoring = prepare_passengers(unlabelled, SCORE_AGE_BY_CLASS, SCORE_AGE_OTHER, levels, drop_missing=False)
    predictions = rf.transform(scoring).select("passenger_id", F.col("prediction").cast("int").alias("survived"))
    if out_dir:
        write_csv(predictions, f"{out_dir}/predictions")
        report.write.mode("overwrite").json(f"{out_dir}/report")
    return predictions, report
