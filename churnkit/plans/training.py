"""Training job of the churn model and its hold-out evaluation.

The labeled feature matrix and its split are written once and read back,
so training sees a fixed, deterministic layout (same rows, same partitions)
and a retrain on the same data with the same seed gives the same model.
"""

from __future__ import annotations

import hashlib
import math

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit import config
from churnkit.config import DEFAULT_AS_OF
from churnkit.functions.dates import as_date
from churnkit.operators import model as mdl
from churnkit.operators.sampling import balanced_weights
from churnkit.plans.kpis import (TRAINING_COLUMNS, customer_kpis_from_source,
                                 training_features_frame)
from churnkit.plans.modeling_data import split_frame
from churnkit.schemas import RAW_CUSTOMERS, RAW_LABELS, RAW_TICKETS, RAW_USAGE
from churnkit.session import job_path, path_exists, stored_bytes
from churnkit.sources.raw import read_raw, table_location

LABEL = config.LABEL
ROWS_PER_TRAINING_PARTITION = 50_000


def _date_dir(as_of) -> str:
    return f"as_of={as_date(as_of).isoformat()}"


def model_path(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> str:
    """Where the model trained on a source folder for ``as_of`` is saved."""
    return job_path(spark, source_dir, "churn_model", _date_dir(as_of))


def split_path(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> str:
    return job_path(spark, source_dir, "training_split", _date_dir(as_of))


def write_split(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                test_size=config.TEST_SIZE, seed=config.SPLIT_SEED,
                kpis: DataFrame | None = None) -> DataFrame:
    """Persist the feature matrix with its train/test split and training weights.

    ``kpis`` is a KPI table already built for ``as_of``; without it the KPI
    table is built from the source folder.
    """
    if kpis is None:
        kpis = customer_kpis_from_source(spark, source_dir, as_of)
    features = training_features_frame(kpis)
    split = split_frame(features, test_size, seed)
    weights = balanced_weights(split.where(F.col("split") == "train"), LABEL)
    # One weight per class present: a table bounded by the class count.
    weighted = split.join(F.broadcast(weights.select(LABEL, "weight")), LABEL, "left")
    return write_training_rows(weighted.select(*TRAINING_COLUMNS, "split", "weight"),
                               split_path(spark, source_dir, as_of))


def write_training_rows(rows: DataFrame, path: str) -> DataFrame:
    """Write rows in a layout that depends on the data alone, replacing earlier ones, and read them back.

    Partitions hold about 50,000 rows each: boosting runs one distributed pass per tree level,
    so needless tasks cost time per pass.
    """
    spark = rows.sparkSession
    n_parts = max(1, min(int(spark.conf.get("spark.sql.shuffle.partitions")),
                         math.ceil(rows.count() / ROWS_PER_TRAINING_PARTITION)))
    (rows.repartition(n_parts, "customer_id").sortWithinPartitions("customer_id")
     .write.mode("overwrite").parquet(path))
    return spark.read.parquet(path)


def fit_and_save(spark: SparkSession, split: DataFrame, path: str) -> PipelineModel:
    train = split.where(F.col("split") == "train")
    model = mdl.train_classifier(train)
    mdl.persist_model(model, path)
    return model


def predictions_frame(model: PipelineModel, split: DataFrame) -> DataFrame:
    """Held-out rows with the model's churn probability and predicted class."""
    test = split.where(F.col("split") == "test")
    scored = mdl.score_probability(model, test.select(*TRAINING_COLUMNS))
    return mdl.predict_labels(scored).select(
        "customer_id", F.col(LABEL).cast("int").alias(LABEL), "probability", "prediction")


def train_churn_model(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                      kpis: DataFrame | None = None) -> DataFrame:
    """Split, train the class-weighted boosted trees, save, evaluate on the hold-out.

    Returns (and writes) one row: train_rows, test_rows, test_accuracy and
    test_auc.  ``kpis`` reuses a KPI table already built for ``as_of``.
    """
    state = _source_state(spark, source_dir)
    split = write_split(spark, source_dir, as_of, kpis=kpis)
    path = model_path(spark, source_dir, as_of)
    fit_and_save(spark, split, path)
    spark.range(1).select(F.lit(state).alias("state")).write.mode("overwrite").parquet(
        _trained_on(spark, source_dir, as_of))
    model = mdl.load_model(path)
    predictions = predictions_frame(model, split)
    auc = mdl.area_under_roc(predictions)
    graded = split.select("customer_id", "split").join(
        predictions.select("customer_id", (F.col("prediction") == F.col(LABEL)).alias("hit")),
        "customer_id", "left")
    report = graded.agg(
        F.count(F.when(F.col("split") == "train", F.lit(1))).alias("train_rows"),
        F.count(F.when(F.col("split") == "test", F.lit(1))).alias("test_rows"),
        F.avg(F.when(F.col("split") == "test", F.col("hit").cast("double"))).alias("test_accuracy"),
    ).withColumn("test_auc", F.lit(float(auc)))
    report_path = job_path(spark, source_dir, "training_report", _date_dir(as_of))
    report.write.mode("overwrite").parquet(report_path)
    return spark.read.parquet(report_path).select("train_rows", "test_rows", "test_accuracy",
                                                  "test_auc")


def _source_state(spark: SparkSession, source_dir: str) -> str:
    """Digest of the files that the labeled features come from: their names and total size."""
    digest = hashlib.sha256()
    for name in (RAW_CUSTOMERS, RAW_LABELS, RAW_USAGE, RAW_TICKETS):
        files = sorted(read_raw(spark, source_dir, name).inputFiles())
        digest.update("\n".join([*files, str(stored_bytes(spark, table_location(source_dir, name)))]).encode())
    return digest.hexdigest()


def _trained_on(spark: SparkSession, source_dir: str, as_of) -> str:
    return job_path(spark, source_dir, "trained_on", _date_dir(as_of))


def saved_model(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> PipelineModel:
    """The model that ``train_churn_model`` saved for this source and date; an error if there is none."""
    return mdl.load_model(model_path(spark, source_dir, as_of))


def trained_model(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> PipelineModel:
    """The saved model, trained first if there is none or if files have landed since.

    Files are compared by name and size, so no table is read to find a model up to date.
    """
    trained_on = _trained_on(spark, source_dir, as_of)
    if not (path_exists(spark, trained_on) and path_exists(spark, model_path(spark, source_dir, as_of))
            and spark.read.parquet(trained_on).first()["state"] == _source_state(spark, source_dir)):
        train_churn_model(spark, source_dir, as_of)
    return saved_model(spark, source_dir, as_of)


def predict_test_labels(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Churn probability and predicted class of every held-out customer."""
    model = trained_model(spark, source_dir, as_of)
    return predictions_frame(model, spark.read.parquet(split_path(spark, source_dir, as_of)))


def test_accuracy(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Unweighted share of held-out customers whose predicted class matches the label."""
    return mdl.accuracy(predict_test_labels(spark, source_dir, as_of))


def classification_report(spark: SparkSession, source_dir: str,
                          as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per-class precision, recall, F1 and support on the hold-out, with averages."""
    return mdl.classification_report(predict_test_labels(spark, source_dir, as_of))


def holdout_auc(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Positives, negatives and ROC AUC of the churn probability on the hold-out."""
    return mdl.holdout_auc_frame(predict_test_labels(spark, source_dir, as_of))
