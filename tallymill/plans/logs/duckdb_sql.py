"""DuckDB reference SQL for the log queries, run against views named after the input tables."""

from tallymill.functions.names import FAMILY_NAMES, GIVEN_NAMES

SPACE_CLASS = r"\s\p{Z}\x0b\x1c-\x1f\x85"
_TOKEN = f"'[^{SPACE_CLASS}]+'"


def pod_field(key: str) -> str:
    suffix = f"substr(kubernetes, nullif(strpos(kubernetes, '{key}='), 0))"
    return f"string_split({suffix}, '''')[2]"


def _pick_by_hash(names: list[str], start: int) -> str:
    return f"{names}[('0x' || substr(md5(login), {start}, 6))::INT % {len(names)} + 1]"


IDENTITY = f"""
    {_pick_by_hash(GIVEN_NAMES, 1)} || ' ' || {_pick_by_hash(FAMILY_NAMES, 7)} AS name,
    login || '@hub.example' AS email
"""

_LINES = f"""
    WITH headers AS (
        SELECT *, string_split(substr(log, nullif(strpos(log, '['), 0) + 1), ']')[1] AS header
        FROM hub_logs
    ), tokenized AS (
        SELECT *, regexp_extract_all(header, {_TOKEN}) AS words,
            coalesce(contains(words[5], ':'), false) AS valid
        FROM headers
    )
    SELECT time, valid,
        if(valid, words[1], '') AS head,
        if(valid, words[2] || ' ' || words[3], '') AS timestamp,
        if(valid, words[4], '') AS service,
        if(valid, string_split(words[5], ':')[1], '') AS event_type,
        if(valid, string_split(words[5], ':')[2], '') AS event_code,
        if(valid, regexp_replace(
            substr(log, length(header) + 3), '^[{SPACE_CLASS}]+|[{SPACE_CLASS}]+$', '', 'g'
        ), log) AS message,
        {pod_field("container_image")} AS img,
        {pod_field("pod_name")} AS hub,
        {pod_field("host")} AS host
    FROM tokenized
"""

_LINES_WITH_RULES = f"""
    WITH pieces AS (
        SELECT *, if(
            separator IS NULL, regexp_extract_all(message, {_TOKEN}),
            string_split(message, separator)
        )[if(piece_index < 0, piece_index, piece_index + 1)] AS piece
        FROM ({_LINES}) LEFT JOIN activity_rules USING (event_code)
    )
    SELECT *, list_reduce([piece] || removals, lambda text, gone: replace(text, gone, '')) AS login
    FROM pieces
"""

PARSED_LOG_LINES = f"""
    SELECT time, head, timestamp, service, event_type, event_code, message FROM ({_LINES})
"""

POD_METADATA = f"SELECT time, img, hub, host FROM ({_LINES})"

ALL_RULES_ACTIVITY = rf"""
    SELECT
        if(
            regexp_full_match(timestamp, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{{3}}'),
            try_strptime(timestamp, '%Y-%m-%d %H:%M:%S.%g'), NULL
        ) AS timestamp,
        hub, img, host, event_code::INT AS event_code, event_type, label AS log, login, shadowed
    FROM ({_LINES_WITH_RULES}) WHERE valid AND login <> ''
"""

ACTIVITY = f"SELECT * EXCLUDE (shadowed) FROM ({ALL_RULES_ACTIVITY}) WHERE NOT shadowed"

LOGS = f"SELECT timestamp, hub, event_code, event_type, log, login FROM ({ACTIVITY})"

LINE_OUTCOMES = f"""
    SELECT
        CASE WHEN NOT valid THEN 'no_header' WHEN label IS NULL THEN 'unknown_code'
            WHEN shadowed THEN 'shadowed_rule' WHEN login <> '' THEN 'activity' ELSE 'no_login'
        END AS outcome,
        event_code, count(*) AS lines
    FROM ({_LINES_WITH_RULES}) GROUP BY ALL
"""

EVENT_CODE_EXAMPLES = f"""
    SELECT event_code,
        row_number() OVER (PARTITION BY event_code ORDER BY time, message)::INT AS example_no,
        message, count(*) OVER (PARTITION BY event_code) AS lines
    FROM ({_LINES}) QUALIFY example_no <= 2
"""

MESSAGES_WITH_START = f"""
    SELECT time, event_type, event_code, message FROM ({_LINES}) WHERE contains(message, 'start')
"""

COLUMN_PROFILES = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, coalesce(sum(n), 0)::BIGINT AS non_null,
        count(*) AS distinct_values, first(v ORDER BY n DESC, v) AS top_value, max(n) AS top_count
    FROM (SELECT {name} AS v, count(*) AS n FROM hub_logs WHERE v IS NOT NULL GROUP BY v)
    """ for name in ("date", "kubernetes", "log", "stream", "time"))

STANDARD_OUTPUT = "SELECT time, log, stream FROM hub_logs WHERE stream = 'stdout'"

USERS = f"SELECT login, {IDENTITY} FROM (SELECT DISTINCT login FROM ({ACTIVITY}))"

INSTANCES = f"SELECT DISTINCT hub, img, host FROM ({ACTIVITY})"

EVENTS = f"SELECT DISTINCT event_code, event_type, log FROM ({ACTIVITY})"

LOGS_IN_TIME_ORDER = f"""
    SELECT row_number() OVER (ORDER BY timestamp, login, event_code, event_type, hub) - 1 AS idx, *
    FROM ({LOGS})
"""

CONSTRAINT_VIOLATIONS = f"""
    WITH users AS (SELECT *, count(*) OVER (PARTITION BY login) AS copies FROM hub_users),
    logs AS ({LOGS})
""" + " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{rule}' AS rule, count(*) AS checked_rows,
        count(*) FILTER ({violation_predicate}) AS violations
    FROM {table}
    """
    for table, rule, violation_predicate in (
        ("users", "login_not_null", "login IS NULL"),
        ("users", "login_unique", "login IS NOT NULL AND copies > 1"),
        ("users", "login_length", "length(login) > 32"),
        ("users", "name_length", "length(name) > 128"),
        ("users", "email_length", "length(email) > 128"),
        ("logs", "hub_length", "length(hub) > 20"),
        ("logs", "event_type_length", "length(event_type) > 32"),
        ("logs", "log_length", "length(log) > 512"),
        ("logs", "login_length", "length(login) > 32"),
    )
)

DATABASE_LOGS_WITH_USERS = f"""
    SELECT DISTINCT timestamp, hub, event_code::VARCHAR AS event_code, event_type, log, login,
        {IDENTITY}
    FROM ({LOGS})
    WHERE length(login) <= 32 AND length(event_type) <= 64 AND coalesce(length(hub), 0) <= 64
"""

SORTED_TABLE_SUMMARY = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, count(*) AS row_count, count(DISTINCT {key}) AS distinct_keys,
        min({key}) AS min_key, max({key}) AS max_key
    FROM ({query})
    """
    for table, query, key in (
        ("users", USERS, "email"),
        ("instances", INSTANCES, "hub"),
        ("logs", LOGS, "hub"),
    )
)

PULSE = f"SELECT timestamp, event_code, name FROM ({LOGS}) LEFT JOIN hub_users USING (login)"

RESTARTS_AND_USERS = f"""
    SELECT count(DISTINCT hub) AS restarts, count(DISTINCT login) AS users FROM ({LOGS})
"""

EVENT_FREQUENCY = f"""
    SELECT event_type, log, count(*) AS events, rank() OVER (ORDER BY count(*) DESC)::INT AS rank
    FROM ({LOGS}) GROUP BY event_type, log
"""

ACTIVITY_EXTREMES = f"""
    WITH counts AS (SELECT login, count(*) AS activities FROM ({LOGS}) GROUP BY login),
    extremes AS (
        SELECT 'most' AS extreme, * FROM counts QUALIFY activities = max(activities) OVER ()
        UNION ALL
        SELECT 'least', * FROM counts QUALIFY activities = min(activities) OVER ()
    )
    SELECT DISTINCT extreme, login, name, email, activities
    FROM extremes LEFT JOIN hub_users USING (login)
"""

LOGS_WITH_USERS = f"""
    SELECT timestamp, event_code, u.login, name, email, log
    FROM ({LOGS}) l LEFT JOIN hub_users u ON l.login = u.login
"""

SINGLE_USER_ENTRIES = (
    f"SELECT * FROM ({LOGS_WITH_USERS}) WHERE email = 'labwatch@hub.example'"
)

SINGLE_USER_ENTRY_COUNT = f"""
    SELECT 'labwatch@hub.example' AS email, count(*) AS entries FROM ({SINGLE_USER_ENTRIES})
"""

EXACT_DAILY_ACTIVE_USERS = f"""
    SELECT timestamp::DATE AS day, count(*) AS activities, count(DISTINCT login) AS active_users
    FROM ({LOGS}) WHERE timestamp IS NOT NULL GROUP BY ALL
"""
