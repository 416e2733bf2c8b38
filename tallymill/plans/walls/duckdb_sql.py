"""DuckDB SQL equivalents of the wall queries, run on views named after the input tables."""

TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d-\d\d-\d\d-\d\d-\d{6}"

POST_FIELDS = """
    make_timestamp(item.date * 1000000) AS posted_at, item.text AS text,
    item.comments.count AS comments, item.likes.count AS likes, item.reposts.count AS reposts
"""

POSTS = f"""
    SELECT DISTINCT {POST_FIELDS}
    FROM (SELECT unnest(items) AS item FROM wall_dumps WHERE len(groups) > 0)
"""

LATEST_MEMBER_POSTS = f"""
    WITH newest AS (
        SELECT *, split_part(object_key, '/', 1) AS folder, folder[:-28] AS community
        FROM wall_dumps WHERE regexp_matches(object_key, '^[^/]*-{TIMESTAMP_PATTERN}/')
        QUALIFY folder = max(folder) OVER (PARTITION BY community)
    )
    SELECT DISTINCT community, {POST_FIELDS} FROM (
        SELECT community, unnest(items) AS item FROM newest
        WHERE starts_with(object_key, folder || '/walls/wall_owner_id_')
            AND ends_with(object_key, '.json') AND len(groups) > 0
    )
"""

GROUP_ITEM_PAIRS = """
    SELECT object_key, g.id AS groups_id, g.name AS groups_name,
        g.screen_name AS groups_screen_name, g.type AS groups_type,
        i.id AS items_id, i.owner_id AS items_owner_id,
        make_timestamp(i.date * 1000000) AS items_date, i.post_type AS items_post_type,
        i.text AS items_text, i.comments.count AS items_comments_count,
        i.likes.count AS items_likes_count, i.reposts.count AS items_reposts_count,
        i.views.count AS items_views_count
    FROM (
        SELECT object_key, g, unnest(items) AS i
        FROM (SELECT object_key, unnest(groups) AS g, items FROM wall_dumps)
    )
"""

MATCHING_PAIRS = f"""
    SELECT * FROM ({GROUP_ITEM_PAIRS})
    WHERE items_post_type = 'copy' AND contains(groups_name, 'Клуб Ж')
"""

PAIR_VALUE_COUNTS = f"WITH all_pairs AS ({GROUP_ITEM_PAIRS}) " + " UNION ALL ".join(
    f"""
    SELECT '{field}' AS field, {field}::VARCHAR AS value, count(*) AS pairs
    FROM all_pairs GROUP BY {field}
    """
    for field in ("items_owner_id", "items_post_type", "items_id", "groups_screen_name")
)

TOP_POSTS = f"WITH posts AS ({POSTS}) " + " UNION ALL ".join(f"""
    SELECT '{metric}' AS metric, row_number() OVER (
        ORDER BY {metric} DESC, posted_at, text, comments DESC, likes DESC, reposts DESC
    )::INT AS rank, *
    FROM posts WHERE {metric} IS NOT NULL QUALIFY rank <= 5
    """ for metric in ("comments", "likes", "reposts"))

TIME_SERIES = f"""
    SELECT row_number() OVER (
        ORDER BY posted_at NULLS FIRST, likes NULLS FIRST, reposts NULLS FIRST, comments NULLS FIRST
    ) AS seq, posted_at, likes, reposts, comments
    FROM ({POSTS})
"""

TOTALS_BY_WEEKDAY = f"""
    SELECT (dayofweek(posted_at) + 1)::INT AS weekday, sum(comments)::BIGINT AS comments,
        sum(likes)::BIGINT AS likes, sum(reposts)::BIGINT AS reposts
    FROM ({POSTS}) GROUP BY weekday
"""

CORRELATION_WITH_LIKES = f"WITH all_posts AS ({POSTS}) " + " UNION ALL ".join(f"""
    SELECT '{counter}' AS counter, count(*) AS posts,
        nullif(corr({counter}, likes), 'NaN'::DOUBLE) AS correlation
    FROM all_posts WHERE {counter} IS NOT NULL AND likes IS NOT NULL
    """ for counter in ("reposts", "comments"))

WORD_FREQUENCIES = f"""
    SELECT word, count(*) AS occurrences
    FROM (SELECT unnest(string_split(text, ' ')) AS word FROM ({POSTS}))
    WHERE length(word) > 3 GROUP BY word HAVING occurrences BETWEEN 50 AND 1000
"""
