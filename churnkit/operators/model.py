"""Churn classifier: MLlib boosted trees, evaluation and persistence.

Training, prediction and evaluation are distributed: the model is an MLlib
``PipelineModel`` (feature assembly plus gradient-boosted trees), metrics are
aggregates over the scored rows, and only the fitted trees and a few summary
numbers reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit import config
from churnkit.session import path_exists


def train_classifier(train: DataFrame, features: Sequence[str] = config.MODEL_FEATURES,
                     label: str = config.LABEL, weight_col: str | None = "weight",
                     params: dict | None = None) -> PipelineModel:
    """Fit assembly + gradient-boosted trees (log loss) on the training rows."""
    settings = dict(config.GBT_PARAMS, **(params or {}))
    assembler = VectorAssembler(inputCols=list(features), outputCol="features",
                                handleInvalid="error")
    gbt = GBTClassifier(featuresCol="features", labelCol=label, lossType="logistic",
                        **settings)
    if weight_col:
        gbt.setWeightCol(weight_col)
    data = train.withColumn(label, F.col(label).cast("double"))
    return Pipeline(stages=[assembler, gbt]).fit(data)


def score_probability(model: PipelineModel, df: DataFrame, out: str = "probability") -> DataFrame:
    """Add the probability of class 1 as a double column; other columns are kept."""
    scored = model.transform(df.drop("features", "rawPrediction", "probability", "prediction"))
    keep = [c for c in df.columns if c != out]
    return scored.select(*keep, vector_to_array(F.col("probability"))[1].alias(out))


def predict_labels(df: DataFrame, probability: str = "probability", out: str = "prediction",
                   threshold: float = config.HIGH_RISK_THRESHOLD) -> DataFrame:
    """Class 1 when the probability is above the threshold (exactly at it gives 0)."""
    return df.withColumn(out, (F.col(probability) > F.lit(threshold)).cast("int"))


def accuracy(df: DataFrame, label: str = config.LABEL, prediction: str = "prediction") -> DataFrame:
    """One row: test_rows and the unweighted share of correct predictions."""
    return df.agg(F.count(F.lit(1)).alias("test_rows"),
                  F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("accuracy"))


def classification_report(df: DataFrame, label: str = config.LABEL,
                          prediction: str = "prediction") -> DataFrame:
    """Precision, recall, F1 and support per class (0 and 1), macro and weighted averages.

    One aggregation counts the confusion cells; every metric is an
    expression over that single row, with 0 wherever a ratio is 0/0.
    """
    y, p = F.col(label), F.col(prediction)
    cells = df.agg(*[F.count(F.when((y == a) & (p == b), F.lit(1))).alias(f"c{a}{b}")
                     for a in (0, 1) for b in (0, 1)])

    def ratio(num, den):
        return F.when(den == 0, F.lit(0.0)).otherwise(num / den)

    def per_class(c):
        other = 1 - c
        tp, fp, fn = F.col(f"c{c}{c}"), F.col(f"c{other}{c}"), F.col(f"c{c}{other}")
        precision, recall = ratio(tp, tp + fp), ratio(tp, tp + fn)
        f1 = ratio(2 * precision * recall, precision + recall)
        return precision, recall, f1, (tp + fn)

    p0, r0, f0, s0 = per_class(0)
    p1, r1, f1_, s1 = per_class(1)
    total = s0 + s1

    def wavg(a, b):
        return ratio(a * s0 + b * s1, total)

    def row(name, precision, recall, f1, support):
        return F.struct(F.lit(name).alias("label"), precision.alias("precision"),
                        recall.alias("recall"), f1.alias("f1"),
                        support.cast("long").alias("support"))

    rows = F.array(
        row("0", p0, r0, f0, s0),
        row("1", p1, r1, f1_, s1),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1_) / 2, total),
        row("weighted avg", wavg(p0, p1), wavg(r0, r1), wavg(f0, f1_), total))
    return cells.select(F.explode(rows).alias("r")).select(
        "r.label", "r.precision", "r.recall", "r.f1", "r.support")


def area_under_roc(df: DataFrame, label: str = config.LABEL,
                   probability: str = "probability") -> float:
    """Exact ROC AUC (ties count one half) from a distributed sort of the scores.

    ``numBins=0`` keeps every distinct score as a point of the curve, so the
    trapezoid area equals the pairwise definition.
    """
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=probability, labelCol=label,
                                              metricName="areaUnderROC", numBins=0)
    return evaluator.evaluate(df.select(F.col(probability).cast("double").alias(probability),
                                        F.col(label).cast("double").alias(label)))


def holdout_auc_frame(df: DataFrame, label: str = config.LABEL,
                      probability: str = "probability") -> DataFrame:
    """One row: positives, negatives and the ROC AUC of the probability."""
    counts = df.agg(F.count(F.when(F.col(label) == 1, F.lit(1))).alias("positives"),
                    F.count(F.when(F.col(label) == 0, F.lit(1))).alias("negatives"))
    auc = area_under_roc(df, label, probability)
    return counts.withColumn("auc", F.lit(float(auc)))


def persist_model(model: PipelineModel, path: str) -> None:
    """Save the model, replacing an earlier one at the same path."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    """Load a saved model; a missing model is an error."""
    if not path_exists(SparkSession.active(), path):
        raise FileNotFoundError(f"no saved churn model at {path}")
    return PipelineModel.load(path)
