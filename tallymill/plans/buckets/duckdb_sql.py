"""DuckDB reference SQL for the bucket queries, over views named after the input tables."""

from tallymill.plans.walls.duckdb_sql import TIMESTAMP_PATTERN

LATEST_SNAPSHOTS = f"""
    SELECT folder[:-28] AS community, max(folder) AS latest_folder, count(*) AS snapshots,
        arg_max(files, folder) AS latest_files
    FROM (
        SELECT split_part(object_key, '/', 1) AS folder, count(*) AS files FROM bucket_objects
        WHERE bucket = 'source' AND regexp_matches(object_key, '^[^/]*-{TIMESTAMP_PATTERN}/') GROUP BY folder
    ) GROUP BY community
"""

COMMUNITY_DESCRIPTIONS = f"""
    WITH files AS (
        SELECT community, try(decode(body)::JSON) AS document
        FROM ({LATEST_SNAPSHOTS}) JOIN bucket_objects
            ON bucket = 'source' AND object_key = latest_folder || '/' || community || '.json'
    ), arrays AS (
        SELECT community, document -> '$[*]' AS entries FROM files
        WHERE json_type(document) = 'ARRAY'
    )
    SELECT community, entry ->> 'name' AS name, entry ->> 'description' AS description,
        entry ->> 'status' AS status
    FROM (
        SELECT community, unnest(entries) AS entry FROM arrays
        WHERE list_bool_and([json_type(element) = 'OBJECT' FOR element IN entries])
    )
"""

MEMBER_CHANGES = rf"""
    WITH files AS (
        SELECT split_part(object_key, '/', 1) AS folder, try(decode(body)) AS text
        FROM bucket_objects
        WHERE bucket = 'source' AND regexp_matches(object_key, '^[^/]*-{TIMESTAMP_PATTERN}/')
            AND object_key = folder || '/members_' || folder[:-28] || '.json'
    ), lists AS (
        SELECT folder[:-28] AS community, folder, try(text::JSON::BIGINT[]) AS ids FROM files
        WHERE regexp_full_match(text, '\s*\[(\s*-?\d+\s*(,\s*-?\d+\s*)*|\s*)\]\s*')
    ), pairs AS (
        SELECT *, lag(folder) OVER turns AS previous_folder, lag(ids) OVER turns AS earlier
        FROM lists WHERE ids IS NOT NULL WINDOW turns AS (PARTITION BY community ORDER BY folder)
    )
    SELECT community, folder, previous_folder, len(list_distinct(ids)) AS members,
        len(list_distinct(ids || earlier)) - len(list_distinct(earlier)) AS joined,
        len(list_distinct(earlier)) + joined - members AS departed
    FROM pairs
"""
