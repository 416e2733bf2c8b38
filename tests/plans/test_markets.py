import datetime
import math

import pytest

from tallymill.plans.markets import archive, dashboard, features
from tallymill.plans.markets.duckdb_sql import TICKER_FLAGS
from tallymill.plans.markets.training import build_training_set
from tallymill.sources.tables import read_table
from tests.awkward_tables import MARKETS, make_quote
from tests.support import assert_matches_sql, assert_same_rows, collect_rows

PRICES_SCHEMA = "base_symbol string, date date, base_price double"


def january(day: int) -> datetime.date:
    return datetime.date(2016, 1, day)


def test_rolling_windows_use_calendar_days_and_exclude_current_day(frame):
    weekdays = [4, 5, 6, 7, 8, 11, 12]
    prices = frame([("A", january(day), day) for day in weekdays], PRICES_SCHEMA)
    rolling_df = features.compute_rolling_volatility(prices).orderBy("date")
    stddev = math.sqrt(0.5)
    assert collect_rows(rolling_df.select("mean_1d", "volatility_1d", "mean_1w")) == [
        (None, None, None),
        (4.0, None, 4.0),
        pytest.approx((4.5, stddev / 4.5, 4.5)),
        pytest.approx((5.5, stddev / 5.5, 5.0)),
        pytest.approx((6.5, stddev / 6.5, 5.5)),
        (None, None, 6.0),
        (11.0, None, pytest.approx(41 / 6)),
    ]


@pytest.mark.parametrize(("price", "volatility"), [(0.1, 0.0), (0.0, None)])
def test_constant_prices_have_zero_or_null_volatility(frame, price, volatility):
    prices = frame([("A", january(day), price) for day in range(1, 9)], PRICES_SCHEMA)
    last_day_df = features.compute_rolling_volatility(prices).filter(
        "date = '2016-01-08'"
    )
    assert collect_rows(last_day_df.select("volatility_1w")) == [(volatility,)]


@pytest.mark.parametrize(("year", "valid_days"), [(2016, 3), (2017, 2)])
def test_year_filter_keeps_only_valid_dates_in_year(table, year, valid_days):
    days = ["01/01", "12/31", "02/29", "02/30", "1/1"]
    quotes = table(
        "option_quotes",
        [make_quote(date=f"{d}/{y}") for d in days for y in (2016, 2017)],
    )
    expected = [(f"{day}/{year}",) for day in days[:valid_days]]
    assert_same_rows(
        archive.filter_quotes_by_year(quotes, year).select("date"), expected
    )


def test_warm_up_period_starts_at_earliest_quote_of_any_symbol(table):
    daily_quotes = [make_quote(date=f"01/0{day}/2016", price=day) for day in (4, 5, 6)]
    markets = table("markets", MARKETS)

    def get_training_dates(quotes):
        training_df = build_training_set(
            table("option_quotes", quotes), markets, {"sector": ["x"]}
        )
        return collect_rows(training_df.select("date"))

    assert get_training_dates(daily_quotes) == []
    assert get_training_dates([*daily_quotes, make_quote("OTHER", "01/01/0001")]) == [
        (january(6),)
    ]


def test_read_year_scans_only_matching_day_partitions(spark, table, tmp_path):
    dates = ["12/30/2016", "12/30/2016", "01/02/2017", "02/30/2016", None]
    quotes = table("option_quotes", [make_quote(date=date) for date in dates])
    archive.write_daily_datasets(quotes, str(tmp_path))
    year_df = archive.read_year(spark, str(tmp_path), 2016)
    assert len(year_df.columns) == 22
    assert year_df.count() == 2
    assert all("day=20161230" in path for path in year_df.inputFiles())
    assert archive.read_quotes(spark, str(tmp_path / "day=quarantine")).count() == 2
    assert archive.read_year(spark, str(tmp_path), 2015).isEmpty()


def test_ticker_flags_from_csv(spark, data_dir, tmp_path):
    archive.MARKETS_CSV.write(
        read_table(spark, data_dir, "markets"), str(tmp_path / "csv")
    )
    markets = archive.read_markets(spark, str(tmp_path / "csv"))
    flags = features.write_ticker_indicators(markets, str(tmp_path))
    assert_matches_sql(flags, data_dir, TICKER_FLAGS)
    wide_df = spark.read.parquet(str(tmp_path / "indicators"))
    expected = [
        (ticker, *sectors, *countries)
        for ticker, sectors, countries in collect_rows(flags)
    ]
    assert_same_rows(wide_df, expected)
    category_names = spark.read.parquet(str(tmp_path / "categories")).select("name")
    assert_same_rows(category_names, [(name,) for name in wide_df.columns[1:]])


def test_dashboard_refresh_overwrites_all_panels(spark, table, tmp_path):
    def run_refresh(name, quotes):
        table("option_quotes", quotes).write.parquet(str(tmp_path / name))
        paths = (str(tmp_path / folder) for folder in (name, "markets", "panels"))
        return dashboard.refresh(spark, *paths)

    archive.MARKETS_CSV.write(
        table("markets", [MARKETS[0]] * 2), str(tmp_path / "markets")
    )
    run_refresh("before", [make_quote("OLD", type="put")])
    assert_same_rows(
        run_refresh("after", [make_quote()]),
        [
            ("market_indicators", "quotes", None, 1.0),
            ("market_indicators", "total_volume", None, 5.0),
            ("market_indicators", "distinct_flags", None, 0.0),
            ("market_indicators", "distinct_symbols", None, 1.0),
            ("top_symbols", "A", None, 1.0),
            ("volume_by_type", "call", None, 5.0),
            ("spread_ratio", "A", None, 100.0),
            ("industry_market_cap", "Snacks", None, 3.0),
            ("industry_volume", "Snacks", None, 10.0),
            ("country_industry_market_cap", "Île", "Snacks", 3.0),
        ],
    )
