"""DuckDB reference SQL for the market queries, run on views named after the input tables."""


def _number(column: str) -> str:
    return f"if(isnan({column}), NULL, {column}::DOUBLE)"


def _date(column: str) -> str:
    well_formed = rf"regexp_full_match({column}, '\d\d/\d\d/\d{{4}}')"
    return f"if({well_formed}, try_strptime({column}, '%m/%d/%Y')::DATE, NULL)"


def _flags(column: str) -> str:
    return f"""
        SELECT ticker, list(held::INT ORDER BY category NULLS FIRST) AS {column}_flags FROM (
            SELECT ticker, category, bool_or({column} IS NOT DISTINCT FROM category) AS held
            FROM markets,
                (SELECT DISTINCT {column} AS category FROM markets WHERE ticker IS NOT NULL)
            WHERE ticker IS NOT NULL GROUP BY ALL
        ) GROUP BY ticker
    """


_WINDOWS = {"1d": 1, "2d": 2, "3d": 3, "1w": 7, "2w": 14}

_QUOTES = f"""
    SELECT base_symbol, flags, option_symbol, type, date AS date_text, {_date("date")} AS date,
        {_date("expiration")} AS expiration_date,
        {_number("base_price")} AS base_price, {_number("strike")} AS strike,
        {_number("last")} AS last, {_number("bid")} AS bid, {_number("ask")} AS ask,
        {_number("volume")} AS volume
    FROM option_quotes
"""

_OUT_OF_MONEY = """
    CASE type WHEN 'call' THEN base_price < strike WHEN 'put' THEN base_price > strike END::INT
"""

INDICATORS = f"""
    SELECT count(*) AS quotes, sum(volume) AS total_volume, count(DISTINCT flags) AS distinct_flags,
        count(DISTINCT base_symbol) AS distinct_symbols
    FROM ({_QUOTES})
"""

EXACT_DISTINCT_COUNTS = """
    SELECT count(*) AS quotes, count(DISTINCT flags) AS distinct_flags,
        count(DISTINCT base_symbol) AS distinct_symbols,
        count(DISTINCT option_symbol) AS distinct_contracts
    FROM option_quotes
"""

TOP_SYMBOLS = """
    SELECT row_number() OVER (ORDER BY count(*) DESC, base_symbol)::INT AS rank, base_symbol,
        count(*) AS counts
    FROM option_quotes GROUP BY base_symbol QUALIFY rank <= 20
"""

VOLUME_BY_TYPE = f"""
    SELECT type, count(*) AS counts, sum(volume) AS total FROM ({_QUOTES}) GROUP BY type
"""

WIDEST_SPREADS = f"""
    SELECT row_number() OVER (ORDER BY ratio DESC, base_symbol)::INT AS rank, * FROM (
        SELECT base_symbol, (sum(ask) / sum(bid) - 1) * 100 AS ratio
        FROM ({_QUOTES}) GROUP BY base_symbol HAVING sum(bid) > 0 AND count(ask) > 0
    ) QUALIFY rank <= 10
"""

CAP_BY_INDUSTRY = f"""
    SELECT industry, sum({_number("market_cap")}) AS total_cap FROM markets GROUP BY ALL
"""

CAP_BY_COUNTRY_AND_INDUSTRY = f"""
    SELECT country, industry, sum({_number("market_cap")}) AS cap FROM markets GROUP BY ALL
"""

VOLUME_BY_INDUSTRY = f"""
    SELECT industry, sum(volume) AS total
    FROM ({_QUOTES}) JOIN markets ON ticker = base_symbol GROUP BY industry
"""

OPTION_TOTALS = f"""
    SELECT option_symbol, count(*) AS counts, sum(volume) AS volume FROM ({_QUOTES}) GROUP BY ALL
"""

COVERAGE_OF_2016 = f"""
    SELECT month(date)::INT AS month, count(*) AS quotes, count(DISTINCT date) AS trading_days,
        min(date) AS first_date, max(date) AS last_date
    FROM ({_QUOTES}) WHERE year(date) = 2016 GROUP BY ALL
"""

QUOTE_FEATURES = f"""
    SELECT base_symbol, base_price, option_symbol, type, (type = 'call')::INT AS is_call_option,
        date, expiration_date, (expiration_date - date)::INT AS days_diff,
        (bid + ask) / 2 AS bid_ask_mean, strike, strike / nullif(base_price, 0) AS strike_over_base,
        {_OUT_OF_MONEY} AS out_of_money, volume
    FROM ({_QUOTES})
    WHERE base_symbol IN (
        SELECT base_symbol FROM option_quotes WHERE base_symbol IS NOT NULL
        GROUP BY base_symbol ORDER BY count(*) DESC, base_symbol LIMIT 10
    )
"""

CALENDAR_FEATURES = f"""
    SELECT option_symbol, date, year(date)::INT AS year, month(date)::INT AS month,
        day(date)::INT AS day, (dayofweek(date) + 1)::INT AS weekday,
        (expiration_date - date) / 7 AS weeks_diff
    FROM ({_QUOTES})
"""

DAILY_PRICES = f"""
    SELECT base_symbol, date, first(base_price ORDER BY option_symbol, base_price)
        FILTER (base_price IS NOT NULL) AS base_price
    FROM ({_QUOTES}) WHERE base_symbol IS NOT NULL AND date IS NOT NULL GROUP BY ALL
"""

_EARLIER = {
    name: f"FILTER (today.date - past.date <= {days + 1})"
    for name, days in _WINDOWS.items()
}
_MEANS = ", ".join(
    f"avg(past.base_price) {filter_clause} AS mean_{name}"
    for name, filter_clause in _EARLIER.items()
)
_VOLATILITIES = ", ".join(
    f"stddev_samp(past.base_price) {filter_clause} / nullif(mean_{name}, 0) AS volatility_{name}"
    for name, filter_clause in _EARLIER.items()
)

ROLLING_VOLATILITY = f"""
    WITH prices AS ({DAILY_PRICES})
    SELECT today.base_symbol, today.date, {_MEANS}, {_VOLATILITIES}
    FROM prices today LEFT JOIN prices past
        ON past.base_symbol = today.base_symbol AND today.date - past.date BETWEEN 1 AND 15
    GROUP BY today.base_symbol, today.date
"""

TICKER_FLAGS = (
    f"SELECT * FROM ({_flags('sector')}) JOIN ({_flags('country')}) USING (ticker)"
)

TRAINING_SET = f"""
    WITH joined AS (
        SELECT base_symbol, option_symbol, date, base_price, is_call_option, days_diff,
            bid_ask_mean, strike, strike_over_base, out_of_money, volume, mean_1d, mean_2d,
            mean_1w, volatility_1d, volatility_2d, volatility_1w, sector_flags, country_flags
        FROM ({QUOTE_FEATURES}) JOIN ({ROLLING_VOLATILITY}) USING (base_symbol, date)
            JOIN ({TICKER_FLAGS}) ON ticker = base_symbol
        WHERE date > (SELECT min(date) + 14 FROM ({DAILY_PRICES}))
    )
    SELECT * FROM joined WHERE COLUMNS(* EXCLUDE (option_symbol)) IS NOT NULL
"""

LAST_TRADE_ERRORS = f"""
    SELECT count(*) AS scored_rows, sqrt(avg((mid - last) ** 2)) AS rmse,
        100 * sum(abs(mid - last)) / nullif(sum(mid), 0) AS wmape
    FROM (SELECT (bid + ask) / 2 AS mid, last FROM ({_QUOTES})) WHERE mid - last IS NOT NULL
"""

MONEYNESS_AND_SPREADS = f"""
    SELECT option_symbol, date_text AS date, {_OUT_OF_MONEY} AS out_of_money,
        (bid + ask) / 2 AS bid_ask_mean, ask - bid AS spread
    FROM ({_QUOTES})
"""
