"""Build the training set for the price models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.filters import filter_computed
from tallymill.operators.joins import lookup_join
from tallymill.operators.one_hot import Categories
from tallymill.plans.markets import features

SHORT_WINDOWS = ("1d", "2d", "1w")
# These columns identify a row's source quote and are not used as features.
TRACE_COLUMNS = ("base_symbol", "option_symbol", "date")
LABEL = "bid_ask_mean"
# The initial days are used only to populate the rolling windows.
WARM_UP_DAYS = 14


def build_training_set(
    quotes: DataFrame,
    markets: DataFrame,
    categories: Categories,
    windows: Sequence[str] = SHORT_WINDOWS,
) -> DataFrame:
    """Join quote features, volatilities and market flags for the ten most quoted underlyings.

    Drops quotes in the warm-up period, with unlisted symbols or with any null feature. On weekday
    data that includes all Mondays and Tuesdays, whose shortest window has fewer than two prices.
    """
    top_underlyings = features.find_top_underlyings(quotes)
    top_quotes = quotes.filter(F.col("base_symbol").isin(top_underlyings.symbols))
    top_listings = markets.filter(F.col("ticker").isin(top_underlyings.symbols))

    # Combine the features keyed by underlying and date first, so quotes are joined only once.
    is_after_warm_up = F.unix_date("date") - WARM_UP_DAYS > F.lit(
        top_underlyings.first_day
    )
    volatility = features.compute_rolling_volatility(
        features.get_daily_prices(top_quotes), windows
    )
    flags = features.build_ticker_flags(top_listings, categories).withColumnRenamed(
        "ticker", "base_symbol"
    )
    daily_features = filter_computed(volatility, is_after_warm_up).join(
        flags, "base_symbol"
    )

    quote_features = features.build_quote_features(top_quotes).drop(
        "type", "expiration_date"
    )
    joined = lookup_join(quote_features, daily_features, ["base_symbol", "date"])
    value_cols = [name for name in joined.columns if name not in TRACE_COLUMNS]
    return joined.select(*TRACE_COLUMNS, *value_cols).dropna(subset=value_cols)
