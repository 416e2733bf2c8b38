"""Compare every SQL-expressible query with DuckDB on generated, edge-case and empty tables."""

import pytest

from tallymill.plans.buckets import duckdb_sql as buckets_sql
from tallymill.plans.buckets import queries as buckets
from tallymill.plans.cells import duckdb_sql as cells_sql
from tallymill.plans.cells import queries as cells
from tallymill.plans.corpus import duckdb_sql as corpus_sql
from tallymill.plans.corpus import queries as corpus
from tallymill.plans.flatfiles import duckdb_sql as flatfiles_sql
from tallymill.plans.flatfiles import queries as flatfiles
from tallymill.plans.logs import duckdb_sql as logs_sql
from tallymill.plans.logs import queries as logs
from tallymill.plans.markets import duckdb_sql as markets_sql
from tallymill.plans.markets import queries as markets
from tallymill.plans.staff import duckdb_sql as staff_sql
from tallymill.plans.staff import queries as staff
from tallymill.plans.walls import duckdb_sql as walls_sql
from tallymill.plans.walls import queries as walls
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    logs.parse_log_lines: logs_sql.PARSED_LOG_LINES,
    logs.extract_pod_metadata: logs_sql.POD_METADATA,
    logs.hub_activity: logs_sql.ACTIVITY,
    logs.hub_activity_all_rules: logs_sql.ALL_RULES_ACTIVITY,
    logs.log_line_outcomes: logs_sql.LINE_OUTCOMES,
    logs.event_code_examples: logs_sql.EVENT_CODE_EXAMPLES,
    logs.message_search: logs_sql.MESSAGES_WITH_START,
    logs.profile_log_columns: logs_sql.COLUMN_PROFILES,
    logs.sql_over_raw_logs: logs_sql.STANDARD_OUTPUT,
    logs.pulse_mart: logs_sql.PULSE,
    logs.hub_restarts_and_users: logs_sql.RESTARTS_AND_USERS,
    logs.event_frequency: logs_sql.EVENT_FREQUENCY,
    logs.user_activity_extremes: logs_sql.ACTIVITY_EXTREMES,
    logs.logs_with_users: logs_sql.LOGS_WITH_USERS,
    logs.user_log_entries: logs_sql.SINGLE_USER_ENTRIES,
    logs.user_log_count: logs_sql.SINGLE_USER_ENTRY_COUNT,
    markets.quote_year_scan: markets_sql.COVERAGE_OF_2016,
    markets.market_indicators: markets_sql.INDICATORS,
    markets.top_symbols: markets_sql.TOP_SYMBOLS,
    markets.volume_by_type: markets_sql.VOLUME_BY_TYPE,
    markets.spread_ratio: markets_sql.WIDEST_SPREADS,
    markets.industry_market_cap: markets_sql.CAP_BY_INDUSTRY,
    markets.country_industry_market_cap: markets_sql.CAP_BY_COUNTRY_AND_INDUSTRY,
    markets.industry_volume: markets_sql.VOLUME_BY_INDUSTRY,
    markets.option_symbol_totals: markets_sql.OPTION_TOTALS,
    markets.option_features: markets_sql.QUOTE_FEATURES,
    markets.option_calendar_features: markets_sql.CALENDAR_FEATURES,
    markets.daily_base_prices: markets_sql.DAILY_PRICES,
    markets.rolling_volatility: markets_sql.ROLLING_VOLATILITY,
    markets.option_training_set: markets_sql.TRAINING_SET,
    markets.price_error_metrics: markets_sql.LAST_TRADE_ERRORS,
    markets.custom_row_functions: markets_sql.MONEYNESS_AND_SPREADS,
    walls.latest_member_posts: walls_sql.LATEST_MEMBER_POSTS,
    walls.wall_group_items: walls_sql.GROUP_ITEM_PAIRS,
    walls.wall_post_search: walls_sql.MATCHING_PAIRS,
    walls.wall_value_counts: walls_sql.PAIR_VALUE_COUNTS,
    walls.top_posts: walls_sql.TOP_POSTS,
    walls.engagement_series: walls_sql.TIME_SERIES,
    walls.weekday_engagement: walls_sql.TOTALS_BY_WEEKDAY,
    walls.engagement_correlation: walls_sql.CORRELATION_WITH_LIKES,
    walls.word_frequencies: walls_sql.WORD_FREQUENCIES,
    staff.teacher_name_search: staff_sql.NAME_MATCHES,
    staff.teacher_name_counts: staff_sql.NAME_COUNTS,
    staff.teachers_sorted: staff_sql.SORTED_BY_NAME,
    staff.position_counts: staff_sql.POSITION_COUNTS,
    staff.teachers_with_courses: staff_sql.TEACHERS_WITH_COURSES,
    staff.teacher_course_pages: staff_sql.COURSE_PAGES,
    staff.teacher_course_lookup: staff_sql.COURSES_FOR_NAME,
    staff.position_course_load: staff_sql.POSITION_COURSE_LOAD,
    staff.timetable_busiest_slots: staff_sql.BUSIEST_SLOTS,
    cells.cells_bulk_load: cells_sql.LOADED_CELLS,
    cells.cells_upsert: cells_sql.CURRENT_CELLS,
    cells.cells_get: cells_sql.SINGLE_ROW_CELLS,
    cells.cells_scan: cells_sql.PIVOTED_ROWS,
    cells.cells_scan_filter: cells_sql.ROWS_FILTERED_BY_CITY,
    cells.cell_table_session: cells_sql.RESULTS_BEFORE_AND_AFTER_PUTS,
    buckets.community_member_changes: buckets_sql.MEMBER_CHANGES,
    buckets.latest_snapshots: buckets_sql.LATEST_SNAPSHOTS,
    buckets.community_descriptions: buckets_sql.COMMUNITY_DESCRIPTIONS,
    flatfiles.rating_histogram: flatfiles_sql.RATING_HISTOGRAM,
    flatfiles.games_per_platform: flatfiles_sql.GAMES_PER_PLATFORM,
    flatfiles.top_games_japan: flatfiles_sql.TOP_GAMES_IN_JAPAN,
    flatfiles.top_coins_by_volume: flatfiles_sql.TOP_COINS,
    flatfiles.coin_bad_values: flatfiles_sql.BAD_COIN_VOLUMES,
    flatfiles.custom_group_reducer: flatfiles_sql.TOP_COINS_PER_DAY,
    corpus.custom_map_reduce: corpus_sql.WORDS_PER_FREQUENCY,
}

QUERIES_WITH_LOOKUP_JOINS = [
    logs.pulse_mart,
    logs.event_frequency,
    logs.logs_with_users,
    markets.option_training_set,
    walls.latest_member_posts,
    staff.teachers_with_courses,
    staff.teacher_course_pages,
]


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, SQL_BY_QUERY[query])


@pytest.mark.parametrize("query", QUERIES_WITH_LOOKUP_JOINS)
def test_query_matches_reference_sql_above_broadcast_threshold(
    spark, generated_dir, setting, query
):
    setting("spark.sql.autoBroadcastJoinThreshold", "1")
    assert_matches_sql(query(spark, generated_dir), generated_dir, SQL_BY_QUERY[query])
