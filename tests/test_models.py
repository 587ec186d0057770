"""Tests for model accuracy on holdout rows and for holdout leakage into training."""

import math
from bisect import bisect_left, bisect_right
from statistics import mean, median

import pytest
from pyspark.sql import functions as F

from martwright.cleansing.steps import clean_basic
from martwright.functions.parsing import parse_date
from martwright.models import queries
from martwright.models.anomalies import compute_anomaly_scores
from martwright.models.profit import TRAINING_CUTOFF, LossRiskModel
from martwright.sources.tables import order_lines
from martwright.sql_statements import build_statement
from tests.helpers import assert_same_rows, connect_duckdb, create_order_lines_df


def query_clean_lines(data_dir, columns, condition):
    query = (
        f"SELECT {columns} FROM ({build_statement('clean_basic')}) WHERE {condition}"
    )
    return connect_duckdb(data_dir).sql(query).fetchall()


def create_modified_data_dir(spark, data_dir, folder, column, condition, value):
    """Write a modified copy of the order lines to ``folder`` and return the folder's path.

    Non-null values of ``column`` are replaced with ``value`` where ``condition`` holds.
    """
    updated_col = F.when(condition & F.col(column).isNotNull(), value).otherwise(
        F.col(column)
    )
    lines_df = order_lines(spark, data_dir).withColumn(column, updated_col)
    lines_df.write.parquet(str(folder / "order_lines.parquet"))
    return str(folder)


def assert_same_estimates(first, second):
    """Assert that over 95% of ``first``'s keys are in ``second`` and shared keys' estimates match.

    The first two columns are the key and the last column is the estimate.
    """
    first, second = ({row[:2]: row[-1] for row in rows} for rows in (first, second))
    shared_keys = first.keys() & second.keys()
    assert len(shared_keys) > 0.95 * len(first)
    assert all(first[key] == second[key] for key in shared_keys)


@pytest.fixture(scope="module")
def other_later_profits(spark, medium_data, tmp_path_factory):
    is_holdout = parse_date("order_date") >= TRAINING_CUTOFF
    return create_modified_data_dir(
        spark, medium_data, tmp_path_factory.mktemp("data"), "profit", is_holdout, "-7"
    )


def test_loss_risk_meets_auc_threshold_without_leakage(
    spark, medium_data, other_later_profits
):
    rows = queries.loss_risk_model(spark, medium_data).collect()
    negatives = sorted(row.loss_probability for row in rows if not row.is_loss)
    positives = [row.loss_probability for row in rows if row.is_loss]
    mean_rank = mean(
        (bisect_left(negatives, p) + bisect_right(negatives, p)) / 2 for p in positives
    )
    assert mean_rank / len(negatives) >= 0.9
    assert_same_estimates(
        rows, queries.loss_risk_model(spark, other_later_profits).collect()
    )


def test_discount_and_product_group_have_highest_feature_importance(spark, medium_data):
    model = LossRiskModel.fit(
        clean_basic(order_lines(spark, medium_data)).dropna(subset="profit")
    )
    ranked_features = [
        row.input for row in model.importances().orderBy(F.desc("importance")).collect()
    ]
    assert set(ranked_features[:2]) == {"discount", "product_group"}


def test_loss_risk_returns_valid_probabilities_for_edge_cases(spark, awkward_data):
    rows = queries.loss_risk_model(spark, awkward_data).collect()
    holdout_filter = "profit IS NOT NULL AND order_date >= '2023-07-01'"
    expected = query_clean_lines(
        awkward_data, "file_name, row_pos, profit < 0", holdout_filter
    )
    assert_same_rows((row[:3] for row in rows), expected)
    assert all(0 <= row.loss_probability <= 1 for row in rows)


def test_profit_imputation_beats_median_baseline(
    spark, medium_data, other_later_profits
):
    training_filter = "sales > 0 AND order_date < '2023-07-01'"
    [(baseline,)] = query_clean_lines(medium_data, "median(profit)", training_filter)
    rows = queries.profit_imputation(spark, medium_data).collect()
    holdout = [row for row in rows if row.role == "holdout"]
    median_abs_error = median(abs(row.profit - row.estimated_profit) for row in holdout)
    assert median_abs_error <= median(abs(row.profit - baseline) for row in holdout) / 2
    assert_same_estimates(
        rows, queries.profit_imputation(spark, other_later_profits).collect()
    )


def test_profit_imputation_returns_finite_estimates_for_edge_cases(spark, awkward_data):
    rows = queries.profit_imputation(spark, awkward_data).collect()
    expected = query_clean_lines(
        awkward_data,
        "file_name, row_pos, if(profit IS NULL, 'missing', 'holdout'), profit",
        "sales > 0 AND order_date IS NOT NULL AND (profit IS NULL OR order_date >= '2023-07-01')",
    )
    assert_same_rows((row[:4] for row in rows), expected)
    assert all(math.isfinite(row.estimated_profit) for row in rows)


@pytest.mark.parametrize(("scale", "accuracy"), [("sf0.01", 0.5), ("sf0.1", 0.8)])
def test_sub_category_imputation_meets_accuracy_threshold(
    spark, data_root, scale, accuracy
):
    rows = queries.sub_category_imputation(spark, str(data_root / scale)).collect()
    holdout = [row for row in rows if row.role == "holdout"]
    assert (
        mean(row.known_sub_category == row.predicted_sub_category for row in holdout)
        >= accuracy
    )


def test_holdout_labels_do_not_leak_into_sub_category_predictions(
    spark, awkward_data, tmp_path
):
    is_holdout = F.length("product_name") % 5 == 0
    relabelled_dir = create_modified_data_dir(
        spark, awkward_data, tmp_path, "sub_category", is_holdout, "Other"
    )
    original_rows, relabelled_rows = (
        queries.sub_category_imputation(spark, folder)
        .drop("known_sub_category")
        .collect()
        for folder in (awkward_data, relabelled_dir)
    )
    assert_same_rows(original_rows, relabelled_rows)
    assert {row.product_name for row in original_rows} == {"", "Ann Exampl", "n" * 100}
    assert None not in {row.predicted_sub_category for row in original_rows}


def test_valid_outliers_get_highest_anomaly_score(spark):
    lines_df = create_order_lines_df(
        spark, {"sales": "10000"}, {"state": "Bstate", "profit": None}, *[{}] * 15
    )
    scores = compute_anomaly_scores(lines_df).orderBy("row_pos").collect()
    assert scores[0].price_for_product == 4
    assert (scores[1].main_signal, scores[1].anomaly_score) == (
        "state_for_postal_code",
        4,
    )
    assert {(row.main_signal, row.anomaly_score) for row in scores[2:]} == {(None, 0)}


def test_unit_price_outliers_score_in_top_quintile(spark, medium_data):
    rows = queries.row_anomaly_scores(spark, medium_data).collect()
    scores = {row[:2]: row.anomaly_score for row in rows}
    outliers = (
        connect_duckdb(medium_data)
        .sql(build_statement("unit_price_outliers"))
        .fetchall()
    )
    p80_score = sorted(scores.values())[len(scores) * 4 // 5]
    assert len(scores) == order_lines(spark, medium_data).count()
    assert mean(scores[row[:2]] > p80_score for row in outliers) >= 0.9
