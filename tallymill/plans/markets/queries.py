"""Market jobs and reports that run on a directory of input tables.

Any output is written to a new directory in the shared scratch space.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.numbers import measurement
from tallymill.operators.profiling import summarize_numeric_columns
from tallymill.operators.regression import error_metrics
from tallymill.operators.row_functions import RowFunction, apply_row_functions
from tallymill.operators.sketches import estimate_distinct
from tallymill.plans.markets import archive, dashboard, features, models, totals
from tallymill.plans.markets.training import build_training_set
from tallymill.sources.catalog import Database, register_temp_view
from tallymill.sources.records import from_records
from tallymill.sources.scratch import materialize, new_scratch_folder
from tallymill.sources.tables import read_table


def market_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quote count, total volume, and distinct counts of flags and underlyings."""
    return dashboard.indicators(_load_measures(spark, data_dir))


def approx_market_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quote count and approximate distinct counts of flags, underlyings and options."""
    distinct_cols = {
        "distinct_flags": "flags",
        "distinct_symbols": "base_symbol",
        "distinct_contracts": "option_symbol",
    }
    return estimate_distinct(_read_quotes(spark, data_dir), [], "quotes", distinct_cols)


def top_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 underlyings by quote count."""
    return dashboard.top_symbols(_load_measures(spark, data_dir))


def volume_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quote count and traded volume for calls and puts."""
    return dashboard.volume_by_type(_load_measures(spark, data_dir))


def spread_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 underlyings by bid-ask spread as a percentage of the bid."""
    return dashboard.find_widest_spreads(_load_measures(spark, data_dir))


def industry_market_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum market capitalization by industry, sorted descending."""
    return dashboard.sum_market_cap_by(
        _read_markets(spark, data_dir), ["industry"], "total_cap"
    )


def country_industry_market_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum market capitalization by country and industry, sorted descending."""
    return dashboard.sum_market_cap_by(
        _read_markets(spark, data_dir), ["country", "industry"], "cap"
    )


def industry_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum option volume by industry, sorted descending."""
    return dashboard.industry_volume(
        _load_measures(spark, data_dir), _read_markets(spark, data_dir)
    )


def option_symbol_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each option's quote count and traded volume to two tables."""
    quotes_view = register_temp_view(_read_quotes(spark, data_dir), "quotes")
    return totals.store_totals(Database.in_scratch(spark, "totals"), quotes_view)


def quote_year_scan(spark: SparkSession, data_dir: str, year: int = 2016) -> DataFrame:
    """Archive the quotes partitioned by day, read one year back and report monthly coverage."""
    archive_path = new_scratch_folder(spark, "archive")
    archive.write_daily_datasets(_read_quotes(spark, data_dir), archive_path)
    return archive.compute_monthly_coverage(
        archive.read_year(spark, archive_path, year)
    )


def quote_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count, mean, stddev, min, max and approximate quartiles of each numeric column."""
    return summarize_numeric_columns(_read_quotes(spark, data_dir))


def option_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build pricing features for every quote of the ten most quoted underlyings."""
    quotes = _read_quotes(spark, data_dir)
    top_underlyings = features.find_top_underlyings(quotes)
    return features.build_quote_features(
        quotes.filter(F.col("base_symbol").isin(top_underlyings.symbols))
    )


def option_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quote's date parts and weeks to expiration."""
    return features.build_calendar_features(_read_quotes(spark, data_dir))


def daily_base_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one underlying price per symbol and trading day."""
    return features.get_daily_prices(_read_quotes(spark, data_dir))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each underlying's rolling mean price and volatility over five windows."""
    return features.compute_rolling_volatility(daily_base_prices(spark, data_dir))


def option_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training set from quote features, volatilities and market flags."""
    markets = _read_markets(spark, data_dir)
    return build_training_set(
        _read_quotes(spark, data_dir), markets, features.get_market_categories(markets)
    )


def forest_grid_search(
    spark: SparkSession, data_dir: str, year: int = 2016
) -> DataFrame:
    """Return the cross-validated RMSE of four random forests, with the label's stddev."""
    fit = models.fit_forest(
        _read_quotes(spark, data_dir), _read_markets(spark, data_dir), year
    )
    label_stddev = fit.examples.agg(F.stddev_pop("label")).first()[0]
    rows = [
        (
            params["numTrees"],
            params["maxDepth"],
            rmse,
            index == fit.tuning.best,
            label_stddev,
        )
        for index, (params, rmse) in enumerate(
            zip(fit.tuning.settings, fit.tuning.errors)
        )
    ]
    schema = "num_trees int, max_depth int, cv_rmse double, is_best boolean, label_stddev double"
    return from_records(spark, rows, schema)


def forest_score_next_year(
    spark: SparkSession, data_dir: str, year: int = 2016
) -> DataFrame:
    """Fit a random forest on one year, save and reload it, and write predictions for the next."""
    quotes = _read_quotes(spark, data_dir)
    markets = _read_markets(spark, data_dir)
    model_path = new_scratch_folder(spark, "forest")
    models.fit_forest(quotes, markets, year).model.save(spark, model_path)
    predictions = models.PriceModel.load(spark, model_path).score(
        quotes, markets, year + 1
    )
    return materialize(predictions, "predictions")


def option_price_linear(
    spark: SparkSession, data_dir: str, year: int = 2017
) -> DataFrame:
    """Predict mid prices using ridge regression with a tuned regularization strength."""
    fit = models.fit_linear(
        _read_quotes(spark, data_dir), _read_markets(spark, data_dir), year
    )
    fit.report_test_errors()
    return fit.predictions()


def linear_penalty_path(
    spark: SparkSession, data_dir: str, year: int = 2017
) -> DataFrame:
    """Return the linear model's objective and error at three regularization strengths."""
    return models.compute_regularization_path(
        _read_quotes(spark, data_dir), _read_markets(spark, data_dir), year
    )


def price_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline error metrics, using the last trade price to predict the mid price."""
    return error_metrics(
        _read_quotes(spark, data_dir), features.mid_price(), measurement("last")
    )


def custom_row_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a single-output and a two-output Python function to every quote."""
    quotes = apply_row_functions(
        _read_quotes(spark, data_dir),
        RowFunction(
            _out_of_money, ["type", "base_price", "strike"], "out_of_money int"
        ),
        RowFunction(
            _mid_and_spread, ["bid", "ask"], "bid_ask_mean double, spread double"
        ),
    )
    return quotes.select(
        "option_symbol", "date", "out_of_money", "bid_ask_mean", "spread"
    )


def _out_of_money(
    kind: str | None, base_price: float | None, strike: float | None
) -> int | None:
    direction = {"call": 1, "put": -1}.get(kind)
    if None in (direction, base_price, strike):
        return None
    return int(direction * base_price < direction * strike)


def _mid_and_spread(bid: float | None, ask: float | None) -> tuple[float, float] | None:
    return None if None in (bid, ask) else ((bid + ask) / 2, ask - bid)


def _read_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "option_quotes")


def _read_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "markets")


def _load_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.compute_quote_measures(_read_quotes(spark, data_dir))
