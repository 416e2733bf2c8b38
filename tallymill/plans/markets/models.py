"""Models that predict an option's mid price."""

import json
import logging
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.joins import lookup_join
from tallymill.operators.one_hot import Categories
from tallymill.operators.regression import (
    TuningResult,
    error_metrics,
    assign_splits,
    ridge_path,
    tune,
)
from tallymill.plans.markets.archive import filter_quotes_by_year
from tallymill.plans.markets.features import (
    WINDOW_DAYS,
    get_market_categories,
    build_ticker_flags,
)
from tallymill.plans.markets.training import (
    LABEL,
    SHORT_WINDOWS,
    TRACE_COLUMNS,
    build_training_set,
)
from tallymill.sources.records import from_records
from tallymill.sources.scratch import checkpoint

logger = logging.getLogger(__name__)

SEED = 2024
TEST_FRACTION = 0.2
NUM_FOLDS = 4
FOREST_PARAM_GRID = [
    {"numTrees": trees, "maxDepth": depth} for trees in (5, 10) for depth in (1, 2)
]
REG_PARAMS = (0.01, 0.1, 1.0)


@dataclass(frozen=True)
class FeatureLayout:
    """The metadata needed to build consistent feature vectors for training and scoring."""

    windows: Sequence[str]
    numbers: Sequence[str]
    categories: Categories

    @property
    def flags(self) -> list[str]:
        """Names of the array columns that hold binary features."""
        return [f"{column}_flags" for column in self.categories]

    def assemble(self, df: DataFrame) -> DataFrame:
        """Replace the feature columns of labelled rows with a ``features`` vector.

        ``is_finite`` is false for rows with an infinite value, which cannot be used for training.
        """
        vector = array_to_vector(F.concat(F.array(*self.numbers), *self.flags))
        is_finite = F.greatest(*map(F.abs, ["label", *self.numbers])) < math.inf
        assembled = df.withColumns({"features": vector, "is_finite": is_finite})
        return assembled.drop(*self.numbers, *self.flags)


@dataclass(frozen=True)
class PriceModel:
    """A fitted regressor with its feature layout. Predicts null if the training set was empty."""

    layout: FeatureLayout
    regressor: Model | None

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add a ``prediction`` column computed from ``features``."""
        if self.regressor is None:
            return examples.withColumn("prediction", F.lit(None).cast("double"))
        return self.regressor.transform(examples)

    def score(self, quotes: DataFrame, markets: DataFrame, year: int) -> DataFrame:
        """Return ``label`` and ``prediction`` for the training-set rows built for ``year``."""
        labelled = _build_labelled_rows(
            quotes, markets, year, self.layout.categories, self.layout.windows
        )
        predicted = self.predict(self.layout.assemble(labelled))
        return predicted.select(*TRACE_COLUMNS, "label", "prediction")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the regressor along with its feature order and categories."""
        stages = [] if self.regressor is None else [self.regressor]
        PipelineModel(stages).write().overwrite().save(f"{path}/regressor")
        layout = from_records(
            spark, [(json.dumps(asdict(self.layout)),)], "value string"
        )
        layout.write.mode("overwrite").text(f"{path}/layout")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PriceModel":
        """Load a model written by :meth:`save`."""
        layout = FeatureLayout(
            **json.loads(spark.read.text(f"{path}/layout").first().value)
        )
        return cls(
            layout, next(iter(PipelineModel.load(f"{path}/regressor").stages), None)
        )


@dataclass(frozen=True)
class Fit:
    """A tuned model with its training and test examples.

    ``unfitted_rows`` counts rows with an infinite value, which are scored but not trained on.
    """

    model: PriceModel
    tuning: TuningResult
    examples: DataFrame
    unfitted_rows: int

    def predictions(self) -> DataFrame:
        """Return ``label``, ``is_test`` and ``prediction`` for every row."""
        predicted = self.model.predict(self.examples)
        return predicted.select(*TRACE_COLUMNS, "label", "is_test", "prediction")

    def report_test_errors(self) -> Row:
        """Log and return ``scored_rows``, ``rmse`` and ``wmape`` for the test set."""
        test_predictions = self.model.predict(
            self.examples.filter("is_test AND is_finite")
        )
        metrics = error_metrics(
            test_predictions, F.col("label"), F.col("prediction")
        ).first()
        logger.info("On %d held-out rows RMSE is %s and WMAPE %s", *metrics)
        return metrics


def fit_forest(
    quotes: DataFrame, markets: DataFrame, year: int, seed: int = SEED
) -> Fit:
    """Fit a random forest on one year, tuning tree count and depth by cross-validation."""
    forest = RandomForestRegressor(seed=seed)
    return _fit(forest, FOREST_PARAM_GRID, quotes, markets, year, SHORT_WINDOWS, seed)


def fit_linear(
    quotes: DataFrame,
    markets: DataFrame,
    year: int,
    reg_params: Sequence[float] = REG_PARAMS,
    seed: int = SEED,
) -> Fit:
    """Fit a ridge regression using all five windows, tuning ``regParam`` by cross-validation."""
    param_grid = [{"regParam": float(reg_param)} for reg_param in reg_params]
    ridge = LinearRegression(elasticNetParam=0.0)
    return _fit(ridge, param_grid, quotes, markets, year, list(WINDOW_DAYS), seed)


def compute_regularization_path(
    quotes: DataFrame,
    markets: DataFrame,
    year: int,
    reg_params: Sequence[float] = REG_PARAMS,
) -> DataFrame:
    """Compute the ridge objective and training error per ``regParam`` on all rows of a year."""
    labelled, layout = _prepare_training_data(quotes, markets, year, list(WINDOW_DAYS))
    examples = checkpoint(
        layout.assemble(labelled).select("label", "features", "is_finite")
    )
    _count_unfitted(examples)
    return ridge_path(examples.filter("is_finite"), reg_params)


def _build_labelled_rows(
    quotes: DataFrame,
    markets: DataFrame,
    year: int,
    categories: Categories,
    windows: Sequence[str],
) -> DataFrame:
    training_set = build_training_set(
        filter_quotes_by_year(quotes, year), markets, categories, windows
    )
    return training_set.withColumnRenamed(LABEL, "label")


def _prepare_training_data(
    quotes: DataFrame, markets: DataFrame, year: int, windows: Sequence[str]
) -> tuple[DataFrame, FeatureLayout]:
    categories = get_market_categories(markets)
    labelled = _build_labelled_rows(quotes, markets, year, categories, windows)
    numeric_cols = [
        name
        for name, dtype in labelled.drop("label").dtypes
        if dtype in ("int", "double")
    ]
    return labelled, FeatureLayout(list(windows), numeric_cols, categories)


def _fit(
    estimator: Estimator,
    param_grid: Sequence[dict[str, Any]],
    quotes: DataFrame,
    markets: DataFrame,
    year: int,
    windows: Sequence[str],
    seed: int,
) -> Fit:
    labelled, layout = _prepare_training_data(quotes, markets, year, windows)
    # The flags dominate row size and depend only on the symbol, so rejoin them after the shuffles.
    with_splits = assign_splits(
        labelled.drop(*layout.flags), TEST_FRACTION, NUM_FOLDS, seed
    )
    flags = build_ticker_flags(markets, layout.categories).withColumnRenamed(
        "ticker", "base_symbol"
    )
    # Checkpoint because every fit reads these rows several times and must see the same split.
    examples = checkpoint(
        layout.assemble(lookup_join(with_splits, flags, "base_symbol"))
    )
    tuning = tune(estimator, param_grid, examples.filter("is_finite AND NOT is_test"))
    if tuning.model is None:
        logger.warning("There are no complete rows to fit a price model to")
    return Fit(
        PriceModel(layout, tuning.model), tuning, examples, _count_unfitted(examples)
    )


def _count_unfitted(examples: DataFrame) -> int:
    if count := examples.filter("NOT is_finite").count():
        logger.warning(
            "%d rows hold an infinite number and are left out of the fit", count
        )
    return count
