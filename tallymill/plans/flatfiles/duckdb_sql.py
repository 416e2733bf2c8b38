"""DuckDB reference SQL for the flat-file queries, over views named after the input tables."""

from tallymill.plans.logs.duckdb_sql import SPACE_CLASS


def _records_sql(folder: str) -> str:
    return f"""
        SELECT file_name, [
            if(
                starts_with(raw, '"'),
                replace(regexp_extract(raw, '^"((?:[^"]|"")*)', 1), '""', '"')
                    || regexp_replace(raw, '^"(?:[^"]|"")*"?', ''),
                raw
            )
            FOR raw IN regexp_extract_all(',' || line, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1)
        ] AS fields
        FROM flat_lines WHERE folder = '{folder}' AND line_no <> 1
    """


def _trimmed_field_sql(position: int) -> str:
    return f"regexp_replace(fields[{position}], '^[{SPACE_CLASS}]+|[{SPACE_CLASS}]+$', '', 'g')"


def _number(position: int) -> str:
    text = _trimmed_field_sql(position)
    is_numeric = rf"regexp_full_match({text}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    value = f"try_cast({text} AS DOUBLE)"
    return f"if({is_numeric} AND isfinite({value}), {value}, NULL)"


_COINS = f"""
    SELECT file_name, {_trimmed_field_sql(1)} AS coin, {_number(7)} AS volume,
        nullif({_trimmed_field_sql(9)}, '') AS date
    FROM ({_records_sql("coins")})
"""

_GAMES = f"""
    SELECT nullif(fields[2], '') AS name, nullif(fields[3], '') AS platform,
        {_number(9)} AS jp_sales
    FROM ({_records_sql("games")})
"""

RATING_HISTOGRAM = f"""
    SELECT nullif(fields[2], '') AS rating, count(*) AS reviews
    FROM ({_records_sql("reviews")}) GROUP BY rating
"""

GAMES_PER_PLATFORM = (
    f"SELECT platform, count(*) AS games FROM ({_GAMES}) GROUP BY platform"
)

TOP_GAMES_IN_JAPAN = f"""
    SELECT row_number() OVER (ORDER BY jp_sales DESC, name, platform)::INT AS rank, *
    FROM ({_GAMES}) WHERE jp_sales IS NOT NULL QUALIFY rank <= 5
"""

TOP_COINS = f"""
    SELECT row_number() OVER (ORDER BY volume DESC, coin DESC)::INT AS rank, coin, volume
    FROM ({_COINS}) WHERE volume IS NOT NULL QUALIFY rank <= 10
"""

TOP_COINS_PER_DAY = f"""
    SELECT date, row_number() OVER (PARTITION BY date ORDER BY volume DESC, coin DESC)::INT AS rank,
        coin, volume
    FROM ({_COINS}) WHERE volume IS NOT NULL QUALIFY rank <= 10
"""

BAD_COIN_VOLUMES = f"""
    SELECT file_name, count(*) AS lines, count(*) - count(volume) AS bad_lines
    FROM ({_COINS}) GROUP BY file_name
"""
