import math

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from tallymill.operators.regression import (
    error_metrics,
    assign_splits,
    ridge_path,
    tune,
)
from tallymill.sources.scratch import checkpoint
from tests.support import assert_same_rows, max_partition_fraction, collect_rows


@pytest.fixture(scope="module")
def planted():
    """Generate features with a constant and a duplicate column, and noisy linear labels."""
    rng = np.random.default_rng(3)
    base = rng.normal(size=(1000, 2)) * [1, 50] + [0, 1000]
    labels = 3 * base[:, 0] - 0.2 * base[:, 1] + 7 + rng.normal(scale=0.1, size=1000)
    return np.column_stack([base, np.full(1000, 0.1), base[:, 0]]), labels


@pytest.fixture
def rows(frame, planted):
    features, labels = planted
    return frame(
        list(zip(labels, features.tolist())), "label double, features array<double>"
    )


def vectorize_features(df):
    return df.withColumn("features", array_to_vector("features"))


def test_split_depends_on_seed_but_not_partitioning_or_labels(rows):
    def get_holdout(df, seed=1):
        return sorted(
            collect_rows(
                assign_splits(df, 0.2, 4, seed).filter("is_test").select("features")
            )
        )

    holdout = get_holdout(rows)
    assert 150 <= len(holdout) <= 250
    assert get_holdout(rows.repartition(5).withColumn("label", F.lit(0.0))) == holdout
    assert get_holdout(rows, seed=2) != holdout


def test_duplicate_rows_are_split_independently(frame):
    split_df = assign_splits(
        frame([(1.0, 2.0)] * 3000, "label double, x double"), 0.2, 4, seed=1
    )
    assert split_df.count() == 3000
    assert 500 <= split_df.filter("is_test").count() <= 700


def test_tuning_selects_weak_regularization_and_fits_linear_signal(rows):
    split_df = checkpoint(vectorize_features(assign_splits(rows, 0.2, 4, seed=1)))
    param_grid = [{"regParam": 100.0}, {"regParam": 0.001}]
    result = tune(LinearRegression(), param_grid, split_df.filter("NOT is_test"))
    assert result.best == 1
    assert result.errors[1] < 0.15 < result.errors[0]
    predictions_df = result.model.transform(split_df.filter("is_test"))
    assert (
        error_metrics(predictions_df, F.col("label"), F.col("prediction")).first().rmse
        < 0.15
    )


def test_rows_differing_only_in_label_are_split_independently(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(3000).selectExpr(
        "double(id) AS label", "if(id % 3 = 0, 0, id) AS x"
    )
    split_df = assign_splits(df, 0.2, 4, seed=1)
    assert 150 <= split_df.filter("is_test AND x = 0").count() <= 250
    assert max_partition_fraction(split_df) < 0.2


def test_cross_validation_handles_fewer_rows_than_folds(rows):
    small_df = vectorize_features(assign_splits(rows.limit(3), 0, 4, seed=1))
    result = tune(
        LinearRegression(),
        [{"regParam": 100.0}, {"regParam": 1.0}],
        checkpoint(small_df),
    )
    assert np.isfinite(result.errors).all()
    assert result.errors[result.best] == min(result.errors)


def test_tuning_on_single_row_returns_model_without_best_params(rows):
    single_row_df = vectorize_features(rows.limit(1)).withColumn("fold", F.lit(2))
    result = tune(LinearRegression(), [{"regParam": 1.0}], single_row_df)
    assert (result.errors, result.best) == ([None], None)
    assert result.model is not None


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(10, 12), (20, 16), (5, None), (None, 1)], (2, math.sqrt(10), 20.0)),
        ([(1, 0), (-1, 0)], (2, 1.0, None)),
        ([], (0, None, None)),
    ],
)
def test_error_metrics(frame, pairs, expected):
    metrics_df = error_metrics(
        frame(pairs, "y double, p double"), F.col("y"), F.col("p")
    )
    assert_same_rows(metrics_df, [expected])


def brute_force_ridge(features, labels, penalty):
    """Compute the expected ``ridge_path`` row with a direct least-squares fit."""
    nonconstant = features[:, np.ptp(features, axis=0) > 0]
    scaled = (nonconstant - nonconstant.mean(axis=0)) / nonconstant.std(axis=0)
    n_samples, n_features = scaled.shape
    centred = labels - labels.mean()
    augmented = np.vstack([scaled, math.sqrt(n_samples * penalty) * np.eye(n_features)])
    weights = np.linalg.lstsq(
        augmented, np.concatenate([centred, np.zeros(n_features)])
    )[0]
    mse = np.mean((centred - scaled @ weights) ** 2)
    return penalty, n_samples, (mse + penalty * weights @ weights) / 2, math.sqrt(mse)


def test_ridge_path_matches_direct_fit(rows, planted):
    penalties = [0.01, 0.1, 1.0]
    expected = [brute_force_ridge(*planted, penalty) for penalty in penalties]
    assert_same_rows(ridge_path(vectorize_features(rows), penalties), expected)


def test_ridge_path_handles_constant_labels_or_features(frame):
    def fit_ridge_path(records):
        return ridge_path(
            vectorize_features(frame(records, "label double, features array<double>")),
            [1.0],
        )

    assert_same_rows(fit_ridge_path([(1.0, [2.0])]), [(1.0, 1, 0.0, 0.0)])
    assert_same_rows(fit_ridge_path([(1.0, [2.0]), (3.0, [2.0])]), [(1.0, 2, 0.5, 1.0)])


def test_ridge_path_keeps_near_constant_feature(frame, planted):
    features, labels = planted
    features = features * [1e-13, 1, 1, 0] + [0.001, 0, 0, 0]
    df = frame(
        list(zip(labels, features.tolist())), "label double, features array<double>"
    )
    (actual,) = collect_rows(ridge_path(vectorize_features(df), [0.1]))
    assert actual == pytest.approx(brute_force_ridge(features, labels, 0.1), rel=1e-3)
