"""Pricing features for individual quotes and their underlyings."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.numbers import measurement
from tallymill.functions.times import month_first_date
from tallymill.operators import one_hot
from tallymill.operators.filters import filter_computed
from tallymill.operators.one_hot import Categories
from tallymill.operators.ranking import value_counts
from tallymill.plans.markets.archive import quote_date
from tallymill.session import run_concurrently
from tallymill.sources.folders import replace_output
from tallymill.sources.records import from_records

# An n-day window covers the n + 1 calendar days preceding the current row's date.
WINDOW_DAYS = {"1d": 1, "2d": 2, "3d": 3, "1w": 7, "2w": 14}


class TopUnderlyings(NamedTuple):
    """The most quoted underlyings, and the earliest quote date of any underlying in epoch days."""

    symbols: list[str]
    first_day: int | None


def find_top_underlyings(quotes: DataFrame, limit: int = 10) -> TopUnderlyings:
    """Return the top ``limit`` underlyings by quote count, breaking ties by ascending symbol.

    The symbols are collected rather than joined so that later scans can use predicate pushdown.
    """
    daily_counts = value_counts(
        quotes.dropna(subset="base_symbol"), ["base_symbol", "date"], "quotes"
    )
    # The rollup's grand total row has a null symbol and the highest count, so it sorts first.
    totals = daily_counts.rollup("base_symbol").agg(
        F.sum("quotes").alias("quotes"),
        F.min(F.unix_date(quote_date())).alias("first_day"),
    )
    rows = totals.orderBy(F.desc("quotes"), "base_symbol").limit(limit + 1).collect()
    return TopUnderlyings(
        [row.base_symbol for row in rows[1:]], rows[0].first_day if rows else None
    )


def mid_price() -> Column:
    """Return the mean of a raw quote's bid and ask."""
    return (measurement("bid") + measurement("ask")) / 2


def build_quote_features(quotes: DataFrame) -> DataFrame:
    """Build typed feature columns per quote. A derived column is null if any input is null."""
    base_price = measurement("base_price")
    strike = measurement("strike")
    date = quote_date()
    expiration = month_first_date(F.col("expiration"))
    is_call = F.col("type") == "call"
    is_put = F.col("type") == "put"
    out_of_money = F.when(is_call, base_price < strike).when(
        is_put, base_price > strike
    )
    return quotes.select(
        "base_symbol",
        base_price.alias("base_price"),
        "option_symbol",
        "type",
        is_call.cast("int").alias("is_call_option"),
        date.alias("date"),
        expiration.alias("expiration_date"),
        F.datediff(expiration, date).alias("days_diff"),
        mid_price().alias("bid_ask_mean"),
        strike.alias("strike"),
        F.try_divide(strike, base_price).alias("strike_over_base"),
        out_of_money.cast("int").alias("out_of_money"),
        measurement("volume").alias("volume"),
    )


def build_calendar_features(quotes: DataFrame) -> DataFrame:
    """Return each quote's date parts (weekday 1 is Sunday) and weeks to expiration."""
    return build_quote_features(quotes).select(
        "option_symbol",
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
        F.dayofweek("date").alias("weekday"),
        (F.col("days_diff") / 7).alias("weeks_diff"),
    )


def get_daily_prices(quotes: DataFrame) -> DataFrame:
    """Return one ``base_price`` per underlying and trading day.

    Corrections can produce several prices for one day. To deduplicate deterministically, take the
    first non-null price ordered by option symbol (nulls last) and then by price.
    """
    price = measurement("base_price")
    option_symbol = F.col("option_symbol")
    sort_key = F.when(
        price.isNotNull(), F.struct(option_symbol.isNull(), option_symbol, price)
    )
    # Each date has a single string representation, so parse once per group instead of per quote.
    daily_prices = (
        quotes.dropna(subset="base_symbol")
        .groupBy("base_symbol", "date")
        .agg(F.min_by(price, sort_key).alias("base_price"))
    )
    return filter_computed(
        daily_prices.withColumn("date", quote_date()), F.isnotnull("date")
    )


def compute_rolling_volatility(
    prices: DataFrame, windows: Sequence[str] = tuple(WINDOW_DAYS)
) -> DataFrame:
    """Compute the rolling mean and volatility (stddev / mean) of :func:`get_daily_prices` output.

    Windows span calendar days and end the day before, so current and future prices cannot leak in.
    Each underlying has one row per day, so window partitions stay small regardless of quote count.
    """
    window_spec = Window.partitionBy("base_symbol").orderBy(F.unix_date("date"))
    frames = {
        name: window_spec.rangeBetween(-WINDOW_DAYS[name] - 1, -1) for name in windows
    }
    means = {name: F.avg("base_price").over(frame) for name, frame in frames.items()}
    stddevs = {
        name: F.stddev_samp("base_price").over(frame) for name, frame in frames.items()
    }
    volatilities = {name: F.try_divide(stddevs[name], means[name]) for name in windows}
    return prices.select(
        "base_symbol",
        "date",
        *(mean.alias(f"mean_{name}") for name, mean in means.items()),
        *(
            volatility.alias(f"volatility_{name}")
            for name, volatility in volatilities.items()
        ),
    )


def get_market_categories(markets: DataFrame) -> Categories:
    """Return the distinct sectors and countries of the listed tickers."""
    return one_hot.find_categories(markets.dropna(subset="ticker"), "sector", "country")


def build_ticker_flags(markets: DataFrame, categories: Categories) -> DataFrame:
    """Encode ``sector_flags`` and ``country_flags`` per ticker, merging duplicate listings."""
    return one_hot.encode(markets.dropna(subset="ticker"), "ticker", categories)


def write_ticker_indicators(markets: DataFrame, output: str) -> DataFrame:
    """Write the one-hot ``indicators`` table and its ``categories`` lookup; return the flags."""
    spark = markets.sparkSession
    categories = get_market_categories(markets)
    flags = build_ticker_flags(markets, categories)
    entries = [
        (column, position, value, name)
        for column, values in categories.items()
        for position, (value, name) in enumerate(
            zip(values, one_hot.one_hot_column_names(column, values))
        )
    ]
    category_lookup = from_records(
        spark, entries, "column string, position int, value string, name string"
    )
    run_concurrently(
        spark,
        lambda: replace_output(
            one_hot.expand_one_hot_columns(flags, categories), f"{output}/indicators"
        ),
        lambda: replace_output(category_lookup, f"{output}/categories"),
    )
    return flags
