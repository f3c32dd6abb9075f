"""Evaluation of current scores against reviewed incident labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetscope.operators import evaluation
from fleetscope.plans.alerting import current_scores
from fleetscope.sources.tables import read_table


def labelled_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.labelled_pairs(current_scores(spark, data_dir), read_table(spark, data_dir, "review_labels"))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.roc_auc(labelled_pairs(spark, data_dir))


def ks_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.ks_statistic(labelled_pairs(spark, data_dir))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.approx_roc_auc(labelled_pairs(spark, data_dir))
