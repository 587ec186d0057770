"""Model queries over the staged order lines in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.cleansing.steps import clean_basic
from martwright.functions.logic import first_matching_label
from martwright.layout import SOURCE_ORDER
from martwright.models.anomalies import compute_anomaly_scores
from martwright.models.profit import (
    TRAINING_CUTOFF,
    INPUT_COLUMNS,
    LossRiskModel,
    estimate_profits,
)
from martwright.models.sub_categories import (
    HOLDOUT,
    MISSING,
    TRAINING,
    impute_sub_categories,
)
from martwright.sources.tables import order_lines
from martwright.storage.datasets import write_dataset
from martwright.storage.scratch import new_output_path, materialize


def loss_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the loss risk model, write its feature importances and score the holdout lines."""
    lines_df = _load_dated_lines(spark, data_dir).dropna(subset="profit")
    is_training = F.col("order_date") < TRAINING_CUTOFF
    model = LossRiskModel.fit(lines_df.filter(is_training))
    write_dataset(
        model.importances(), new_output_path(spark, "loss_risk"), "input_importance"
    )
    return model.score(lines_df.filter(~is_training))


def profit_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return estimates for missing profits, and for holdout lines as validation."""
    role_conditions = {
        MISSING: F.col("profit").isNull(),
        HOLDOUT: F.col("order_date") >= TRAINING_CUTOFF,
        TRAINING: F.lit(True),
    }
    lines_df = _load_dated_lines(spark, data_dir).filter(F.col("sales") > 0)
    lines_df = lines_df.withColumn("role", first_matching_label(role_conditions))
    is_training = F.col("role") == TRAINING
    estimates_df = estimate_profits(
        lines_df.filter(is_training),
        lines_df.filter(~is_training),
        *SOURCE_ORDER,
        "role",
        "profit",
    )
    return write_dataset(
        estimates_df, new_output_path(spark, "imputation"), "profit_estimates"
    )


def sub_category_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict sub-categories for unlabelled product names and for a holdout set."""
    return impute_sub_categories(order_lines(spark, data_dir))


def row_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's anomaly score and the signal that contributes most to it."""
    return compute_anomaly_scores(order_lines(spark, data_dir))


def _load_dated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    clean_df = clean_basic(order_lines(spark, data_dir))
    return materialize(clean_df.select(*INPUT_COLUMNS)).dropna(subset="order_date")
