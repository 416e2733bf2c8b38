"""Input tables and their explicit schemas.

An explicit schema avoids a schema inference pass and makes incompatible input changes fail loudly.
"""

from pyspark.sql import DataFrame, SparkSession

HUB_LOGS_SCHEMA = (
    "date string, kubernetes string, log string, stream string, time string"
)

ACTIVITY_RULES_SCHEMA = """
    event_code string, separator string, piece_index int, removals array<string>,
    label string, shadowed boolean
"""

HUB_USERS_SCHEMA = "login string, name string, email string"

OPTION_QUOTES_SCHEMA = """
    base_symbol string, base_price float, flags string, option_symbol string, type string,
    expiration string, date string, strike float, last float, bid float, ask float, volume float,
    open_interest int, t1_open_interest int, iv_mean float, iv_bid float, iv_ask float,
    delta float, gamma float, theta float, vega float, aka string
"""

MARKETS_SCHEMA = (
    "ticker string, sector string, industry string, country string, market_cap double"
)

WALL_DUMP_SCHEMA = """
    count bigint,
    profiles array<struct<id: bigint, first_name: string, last_name: string>>,
    groups array<struct<id: bigint, name: string, screen_name: string, type: string>>,
    items array<struct<
        id: bigint, owner_id: bigint, date: bigint, post_type: string, text: string,
        comments: struct<count: bigint>, likes: struct<count: bigint>,
        reposts: struct<count: bigint>, views: struct<count: bigint>
    >>
"""

WALL_DUMPS_SCHEMA = f"object_key string, {WALL_DUMP_SCHEMA}"

BUCKET_OBJECTS_SCHEMA = (
    "object_key string, bucket string, last_modified timestamp_ntz, body binary"
)

TEACHERS_SCHEMA = """
    id bigint, full_name string, employments array<struct<position: string, faculty: string>>
"""

TEACHER_MENTIONS_SCHEMA = "id bigint, full_name string"

COURSES_SCHEMA = "id bigint, full_name string, course string"

TIMETABLE_SCHEMA = """
    starts_at timestamp_ntz, ends_at timestamp_ntz, subject string, time_interval_string string,
    all_day boolean, has_educators boolean, educator_id bigint
"""

FLAT_LINES_SCHEMA = "folder string, file_name string, line_no bigint, line string"

CELL_PUTS_SCHEMA = (
    "row_key string, family string, qualifier string, value string, version bigint"
)

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

SCHEMAS = {
    "hub_logs": HUB_LOGS_SCHEMA,
    "activity_rules": ACTIVITY_RULES_SCHEMA,
    "hub_users": HUB_USERS_SCHEMA,
    "option_quotes": OPTION_QUOTES_SCHEMA,
    "markets": MARKETS_SCHEMA,
    "wall_dumps": WALL_DUMPS_SCHEMA,
    "bucket_objects": BUCKET_OBJECTS_SCHEMA,
    "teachers": TEACHERS_SCHEMA,
    "teacher_mentions": TEACHER_MENTIONS_SCHEMA,
    "courses": COURSES_SCHEMA,
    "timetable": TIMETABLE_SCHEMA,
    "flat_lines": FLAT_LINES_SCHEMA,
    "cell_puts": CELL_PUTS_SCHEMA,
    "documents": DOCUMENTS_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or directory, using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
