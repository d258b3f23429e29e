"""Train/test split and class weights of the labeled feature matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit import config
from churnkit.config import DEFAULT_AS_OF
from churnkit.operators.sampling import balanced_weights
from churnkit.operators.sampling import stratified_split as stratified_split_frame
from churnkit.plans.kpis import customer_kpis_from_source, training_features_frame


def split_frame(features: DataFrame, test_size=config.TEST_SIZE,
                seed=config.SPLIT_SEED) -> DataFrame:
    """The feature matrix with a 'train'/'test' column (exact per-class test quota)."""
    return stratified_split_frame(features, "customer_id", config.LABEL, test_size, seed)


def stratified_split(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                     test_size=config.TEST_SIZE, seed=config.SPLIT_SEED) -> DataFrame:
    """Each labeled customer marked train or test, seeded and repeatable."""
    features = training_features_frame(customer_kpis_from_source(spark, source_dir, as_of))
    return split_frame(features, test_size, seed).select("customer_id", config.LABEL, "split")


def class_weights(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                  test_size=config.TEST_SIZE, seed=config.SPLIT_SEED) -> DataFrame:
    """Balanced class weights over the training side of the split."""
    split = stratified_split(spark, source_dir, as_of, test_size, seed)
    return balanced_weights(split.where(F.col("split") == "train"), config.LABEL).select(
        config.LABEL, "train_rows", "weight")
