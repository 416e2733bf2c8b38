"""Splitting, tuning and scoring for regression on ``label`` and ``features`` columns."""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import MinMaxScaler, VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.operators.ranking import number_rows_per_group
from tallymill.sources.records import from_records

logger = logging.getLogger(__name__)

_SPLIT_BUCKETS = 1_000_000


@dataclass(frozen=True)
class TuningResult:
    """Grid search result: the cross-validated RMSE per parameter set and the refitted best model.

    Cross-validation needs at least two folds. With one, the errors and ``best`` are None and the
    model is fitted with the first parameter set. For empty input, ``model`` is also None.
    """

    settings: Sequence[dict[str, Any]]
    errors: Sequence[float | None]
    best: int | None
    model: Model | None


def assign_splits(
    df: DataFrame, test_fraction: float, num_folds: int, seed: int
) -> DataFrame:
    """Add ``is_test``, true with probability ``test_fraction``, and a random zero-based ``fold``.

    Each row is bucketed by a hash of its non-label columns and its row number among rows that
    share those values. Duplicates are therefore sampled independently, the label is never hashed,
    and input order and file layout have no effect. Materialize the result before reusing it.
    """
    row_hash = F.xxhash64(
        F.lit(seed), *(name for name in df.columns if name != "label")
    )
    numbered_df = number_rows_per_group(
        df.withColumn("_identity", row_hash), "_identity", "_copy", ["label"]
    )
    # Assign the shuffled rows round-robin to keep the folds balanced.
    row_index = F.monotonically_increasing_id() + F.spark_partition_id()
    return (
        numbered_df.withColumn(
            "_lot", F.pmod(F.xxhash64("_identity", "_copy"), F.lit(_SPLIT_BUCKETS))
        )
        .repartition("_lot")
        .sortWithinPartitions("_lot", "_identity", "_copy")
        .withColumn("is_test", F.col("_lot") < test_fraction * _SPLIT_BUCKETS)
        .withColumn("fold", (row_index % num_folds).cast("int"))
        .select(*df.columns, "is_test", "fold")
    )


def tune(
    estimator: Estimator, param_grid: Sequence[dict[str, Any]], df: DataFrame
) -> TuningResult:
    """Search ``param_grid`` for the lowest mean RMSE over non-empty folds; ties go to the first."""
    param_maps = [
        {estimator.getParam(name): value for name, value in params.items()}
        for params in param_grid
    ]
    folds = sorted(fold for (fold,) in df.select("fold").distinct().collect())
    if len(folds) < 2:
        logger.warning(
            "No setting can be evaluated, since the rows fill %d folds", len(folds)
        )
        model = estimator.fit(df, param_maps[0]) if folds else None
        return TuningResult(param_grid, [None] * len(param_grid), None, model)
    contiguous_fold = (F.array_position(F.lit(folds), F.col("fold")) - 1).cast("int")
    cv_model = CrossValidator(
        estimator=estimator,
        estimatorParamMaps=param_maps,
        evaluator=RegressionEvaluator(metricName="rmse"),
        numFolds=len(folds),
        foldCol="fold",
        parallelism=len(param_maps),
    ).fit(df.select("label", "features", contiguous_fold.alias("fold")))
    rmse_scores = [float(rmse) for rmse in cv_model.avgMetrics]
    return TuningResult(
        param_grid, rmse_scores, int(np.argmin(rmse_scores)), cv_model.bestModel
    )


def error_metrics(df: DataFrame, label: Column, prediction: Column) -> DataFrame:
    """Compute ``scored_rows``, ``rmse`` and ``wmape`` over rows with both a label and a prediction.

    WMAPE is the sum of absolute errors as a percentage of the sum of the labels.
    """
    error = label - prediction
    label_sum = F.sum(F.when(error.isNotNull(), label))
    return df.agg(
        F.count(error).alias("scored_rows"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.try_divide(100 * F.sum(F.abs(error)), label_sum).alias("wmape"),
    )


def ridge_path(df: DataFrame, penalties: Sequence[float]) -> DataFrame:
    """Return ``penalty``, ``fitted_rows``, ``objective`` and ``rmse`` for each exact ridge fit.

    The objective is half the mean squared error plus ``penalty`` times half the sum of squared
    weights, over the standardized non-constant features. Its minimum depends on the data only
    through the correlation matrix, so Spark computes that once for any number of penalties.
    """
    schema = "penalty double, fitted_rows bigint, objective double, rmse double"
    count, label_variance = df.agg(F.count("*"), F.var_pop("label")).first()
    if not count:
        return from_records(
            df.sparkSession, [(p, 0, None, None) for p in penalties], schema
        )
    vectors_df = VectorAssembler(
        inputCols=["label", "features"], outputCol="values"
    ).transform(df)
    # Spark treats near-zero variance as zero, so scale every column to the same range first.
    scaler = MinMaxScaler(inputCol="values", outputCol="scaled").fit(vectors_df)
    has_variance = scaler.originalMax.toArray() > scaler.originalMin.toArray()
    if not has_variance[0]:
        return from_records(
            df.sparkSession, [(p, count, 0.0, 0.0) for p in penalties], schema
        )

    full_corr = (
        Correlation.corr(scaler.transform(vectors_df), "scaled").first()[0].toArray()
    )
    corr = full_corr[np.ix_(has_variance, has_variance)]
    label_corr = corr[0, 1:]
    feature_corr = corr[1:, 1:]

    def fit(penalty: float) -> tuple[float, int, float, float]:
        # Weights are in units of the label's standard deviation, which scales both terms equally.
        weights = np.linalg.lstsq(
            feature_corr + penalty * np.eye(len(label_corr)), label_corr
        )[0]
        scaled_mse = max(
            0.0, 1 - 2 * weights @ label_corr + weights @ feature_corr @ weights
        )
        objective = label_variance * (scaled_mse + penalty * weights @ weights) / 2
        return penalty, count, float(objective), math.sqrt(label_variance * scaled_mse)

    return from_records(
        df.sparkSession, [fit(penalty) for penalty in penalties], schema
    )
