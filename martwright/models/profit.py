"""Loss classification and profit regression models trained on historical orders."""

from __future__ import annotations

import sys
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.layout import SOURCE_ORDER
from martwright.models.features import clamp, encode, select_features
from martwright.operators.joins import union_all
from martwright.storage.scratch import checkpoint

# Models are trained on lines ordered before this date and evaluated on the rest.
TRAINING_CUTOFF = date(2023, 7, 1)

LOSS_FEATURES = ("product_group", "discount", "sales", "quantity", "segment", "region")
MARGIN_FEATURES = ("product_group", "discount", "group_and_discount")

# Typed order line columns used by the two models.
INPUT_COLUMNS = (
    *SOURCE_ORDER,
    *("order_date", "category", "sub_category", "segment", "region"),
    *("sales", "quantity", "discount", "profit"),
)

# Margins outside this range come from invalid amounts and are clamped.
_MARGIN_RANGE = (-5, 1)

# Round results to this many decimals; further digits depend on the solver's summation order.
_DECIMALS = 6

_SOLVER_PARAMS = {
    "weightCol": "weight",
    "standardization": False,
    "maxIter": 30,
    "tol": 1e-4,
}


@dataclass(frozen=True)
class LossRiskModel:
    """Logistic regression for loss-making lines. ``cells`` holds the aggregated training data."""

    model: LogisticRegressionModel
    cells: DataFrame

    @classmethod
    def fit(cls, lines_df: DataFrame) -> LossRiskModel:
        """Fit the model on typed order lines with a non-null profit."""
        label = (F.col("profit") < 0).cast("double").alias("label")
        grouped = select_features(lines_df, LOSS_FEATURES, label).groupBy(
            "label", *LOSS_FEATURES
        )
        grouped = checkpoint(grouped.agg(F.count("*").alias("weight")))
        regression = LogisticRegression(regParam=1e-4, **_SOLVER_PARAMS)
        return cls(
            regression.fit(encode(_add_prior_rows(grouped, 0.0, 1.0), LOSS_FEATURES)),
            grouped,
        )

    def score(self, lines_df: DataFrame) -> DataFrame:
        """Return each line's predicted ``loss_probability`` and actual ``is_loss`` label."""
        is_loss = (F.col("profit") < 0).alias("is_loss")
        features_df = encode(
            select_features(lines_df, LOSS_FEATURES, *SOURCE_ORDER, is_loss),
            LOSS_FEATURES,
        )
        probability = F.round(vector_to_array("probability")[1], _DECIMALS)
        return self.model.transform(features_df).select(
            *SOURCE_ORDER, "is_loss", probability.alias("loss_probability")
        )

    def importances(self) -> DataFrame:
        """Return the standard deviation of each feature's log-odds contribution in training."""
        levels_df = self.cells.unpivot("weight", list(LOSS_FEATURES), "input", "level")
        levels_df = levels_df.groupBy("input", "level").agg(
            F.sum("weight").alias("weight")
        )
        isolated_features = {
            name: F.when(F.col("input") == name, F.col("level"))
            for name in LOSS_FEATURES
        }
        scored_df = self.model.transform(
            encode(levels_df.withColumns(isolated_features), LOSS_FEATURES)
        )

        log_odds = vector_to_array("rawPrediction")[1]
        weight = F.col("weight")
        mean = F.sum(log_odds * weight) / F.sum(weight)
        variance = F.sum(log_odds * log_odds * weight) / F.sum(weight) - mean * mean
        return scored_df.groupBy("input").agg(
            F.sqrt(F.abs(variance)).alias("importance")
        )


def estimate_profits(
    training_df: DataFrame, lines_df: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Compute ``estimated_profit`` for typed order lines as sales times the predicted margin.

    Margins are fitted on ``training_df`` with ridge regression. The model uses the interaction of
    product group and discount where there is enough data, and relies on the main effects otherwise.
    """
    margin = clamp(F.col("profit") / F.col("sales"), *_MARGIN_RANGE).alias("margin")
    grouped = select_features(training_df, MARGIN_FEATURES, margin).groupBy(
        *MARGIN_FEATURES
    )
    grouped = checkpoint(
        grouped.agg(F.avg("margin").alias("label"), F.count("*").alias("weight"))
    )
    regression = LinearRegression(regParam=1e-4, **_SOLVER_PARAMS)
    model = regression.fit(encode(_add_prior_rows(grouped, -0.5, 0.5), MARGIN_FEATURES))

    features_df = encode(
        select_features(lines_df, MARGIN_FEATURES, *passthrough_cols, "sales"),
        MARGIN_FEATURES,
    )
    estimate = F.col("sales") * F.round("prediction", _DECIMALS)
    finite_estimate = clamp(estimate, -sys.float_info.max, sys.float_info.max)
    return model.transform(features_df).select(
        *passthrough_cols, finite_estimate.alias("estimated_profit")
    )


def _add_prior_rows(training_df: DataFrame, *labels: float) -> DataFrame:
    """Add one row with null features per label, so fitting succeeds with little or no data."""
    prior_df = training_df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(labels))).alias("label"), F.lit(1).alias("weight")
    )
    return union_all([training_df, prior_df])
