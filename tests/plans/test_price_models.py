import numpy as np
import pytest
from pyspark.sql import functions as F

from tallymill.plans.markets import models, queries
from tallymill.plans.markets.archive import filter_quotes_by_year
from tallymill.plans.markets.features import WINDOW_DAYS, get_market_categories
from tallymill.plans.markets.training import LABEL, TRACE_COLUMNS, build_training_set
from tallymill.sources.tables import read_table
from tests.operators.test_regression import brute_force_ridge
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def quotes(spark, generated_dir):
    return read_table(spark, generated_dir, "option_quotes")


@pytest.fixture(scope="module")
def markets(spark, generated_dir):
    return read_table(spark, generated_dir, "markets")


@pytest.fixture(scope="module")
def forest(quotes, markets):
    return models.fit_forest(quotes, markets, 2016)


@pytest.fixture(scope="module")
def next_year(forest, quotes, markets):
    return collect_rows(forest.model.score(quotes, markets, 2017))


def assert_beats_mean_baseline(predictions) -> float:
    """Check the test split size and that the model beats the mean baseline; return test RMSE."""
    pdf = predictions.toPandas()
    train_pdf = pdf[~pdf.is_test]
    test_pdf = pdf[pdf.is_test]
    rmse = np.sqrt(np.mean((test_pdf.label - test_pdf.prediction) ** 2))
    assert 0.15 <= len(test_pdf) / len(pdf) <= 0.25
    assert rmse < np.sqrt(np.mean((test_pdf.label - train_pdf.label.mean()) ** 2))
    return rmse


def test_forest_predicts_all_training_rows_and_beats_mean_baseline(
    forest, quotes, markets
):
    df = build_training_set(
        filter_quotes_by_year(quotes, 2016), markets, get_market_categories(markets)
    )
    predictions = forest.predictions()
    assert_same_rows(
        predictions.drop("is_test", "prediction"), df.select(*TRACE_COLUMNS, LABEL)
    )
    assert forest.report_test_errors().rmse == pytest.approx(
        assert_beats_mean_baseline(predictions)
    )
    assert LABEL not in forest.model.layout.numbers
    assert len(forest.model.layout.numbers) == 13


def test_forest_is_independent_of_other_years_partitioning_and_test_labels(
    forest, quotes, markets
):
    test_markups = (
        forest.predictions()
        .groupBy("option_symbol", F.date_format("date", "MM/dd/yyyy").alias("date"))
        .agg(F.when(F.bool_and("is_test"), 1000).alias("markup"))
    )
    repartitioned_df = filter_quotes_by_year(quotes, 2016).repartition(5)
    perturbed_df = repartitioned_df.join(
        test_markups, ["option_symbol", "date"], "left"
    )
    perturbed_df = perturbed_df.withColumn("ask", F.col("ask") + F.zeroifnull("markup"))
    refit = models.fit_forest(perturbed_df, markets, 2016)
    assert refit.report_test_errors().rmse > 400
    assert_same_rows(
        refit.predictions().drop("label"), forest.predictions().drop("label")
    )


def test_grid_search_best_params_match_fitted_forest(spark, generated_dir, forest):
    grid = collect_rows(queries.forest_grid_search(spark, generated_dir))
    assert [row[:2] for row in grid] == [(5, 1), (5, 2), (10, 1), (10, 2)]
    ((num_trees, max_depth, best_error, _, label_stddev),) = [
        row for row in grid if row[3]
    ]
    assert best_error == min(row[2] for row in grid) < label_stddev
    regressor = forest.model.regressor
    assert (regressor.getNumTrees, regressor.getMaxDepth()) == (num_trees, max_depth)


def test_reloaded_forest_matches_original_predictions(spark, generated_dir, next_year):
    predictions = queries.forest_score_next_year(spark, generated_dir)
    assert_same_rows(predictions, next_year)
    assert collect_rows(predictions.select(F.year("date")).distinct()) == [(2017,)]
    assert predictions.corr("label", "prediction") > 0.5


def test_unseen_categories_do_not_shift_feature_indices(
    forest, quotes, markets, table, next_year
):
    extended_markets = markets.union(
        table("markets", [("NEW", "Aaa", None, "Aaa", None)])
    )
    assert_same_rows(forest.model.score(quotes, extended_markets, 2017), next_year)


def test_linear_model_beats_mean_baseline(spark, generated_dir):
    assert_beats_mean_baseline(queries.option_price_linear(spark, generated_dir))


def test_regularization_path_matches_brute_force_ridge(
    spark, generated_dir, quotes, markets
):
    categories = get_market_categories(markets)
    df = build_training_set(
        filter_quotes_by_year(quotes, 2017), markets, categories, list(WINDOW_DAYS)
    )
    labelled_df = df.select(F.col(LABEL).alias("label"), "*").drop(
        LABEL, *TRACE_COLUMNS
    )
    matrix = np.array([np.hstack(row) for row in collect_rows(labelled_df)])
    expected = [
        brute_force_ridge(matrix[:, 1:], matrix[:, 0], p) for p in models.REG_PARAMS
    ]
    assert_same_rows(queries.linear_penalty_path(spark, generated_dir), expected)


def test_rows_with_infinite_values_are_scored_but_excluded_from_training(
    quotes, markets
):
    volume = F.when(F.col("date") == "02/01/2017", float("inf")).otherwise(
        F.col("volume")
    )
    inf_df = quotes.withColumn("volume", volume)
    fit = models.fit_forest(inf_df, markets, 2017)
    assert not fit.predictions().where("date = '2017-02-01'").isEmpty()
    assert fit.unfitted_rows == fit.predictions().where("date = '2017-02-01'").count()
    assert np.isfinite(fit.report_test_errors().rmse)
    assert np.isfinite(
        collect_rows(models.compute_regularization_path(inf_df, markets, 2017))
    ).all()


def test_empty_input_returns_no_predictions(spark, empty_dir):
    assert queries.forest_score_next_year(spark, empty_dir).isEmpty()
    assert queries.option_price_linear(spark, empty_dir).isEmpty()
    expected = [(reg_param, 0, None, None) for reg_param in models.REG_PARAMS]
    assert_same_rows(queries.linear_penalty_path(spark, empty_dir), expected)
