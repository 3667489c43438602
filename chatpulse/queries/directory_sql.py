"""DuckDB reference SQL for the directory queries."""

from chatpulse.queries.shared_sql import ENTRIES, LISTINGS, MESSAGES

EXTRACT_CHANNELS = f"SELECT response_id, list_position, user_name FROM {ENTRIES}"

UPSERT_CHANNEL_DIRECTORY = f"""
    SELECT channel, user_name, game_name, title, viewer_count,
           max(viewer_count) OVER history AS peak_viewers,
           min(fetched_at) OVER history AS first_seen,
           max(fetched_at) OVER history AS last_seen,
           count(*) OVER history AS listings
    FROM {LISTINGS}
    WINDOW history AS (PARTITION BY channel)
    QUALIFY row_number() OVER (
        PARTITION BY channel ORDER BY fetched_at DESC, response_id DESC, list_position DESC) = 1"""

CHANNEL_LIVE_SPELLS = f"""
    WITH sightings AS (
        SELECT channel, fetched_at, max(viewer_count) AS viewers,
               fetched_at - lag(fetched_at) OVER (PARTITION BY channel ORDER BY fetched_at) AS gap
        FROM {LISTINGS}
        GROUP BY channel, fetched_at
    ), numbered AS (
        SELECT *, count(*) FILTER (gap > INTERVAL 20 MINUTE)
                  OVER (PARTITION BY channel ORDER BY fetched_at) AS spell
        FROM sightings)
    SELECT channel, min(fetched_at) AS live_from, max(fetched_at) AS live_until,
           count(*) AS sightings, max(viewers) AS peak_viewers
    FROM numbered
    GROUP BY channel, spell"""

DIRECTORY_COVERAGE = f"""
    WITH listed AS (SELECT channel, count(*) AS n FROM {LISTINGS} GROUP BY 1),
         chatting AS (SELECT lower(channel) AS channel, count(*) AS n FROM {MESSAGES} GROUP BY 1)
    SELECT channel, coalesce(listed.n, 0) AS listings, coalesce(chatting.n, 0) AS messages,
           CASE WHEN listed.n > 0 AND chatting.n > 0 THEN 'collected'
                WHEN listed.n > 0 THEN 'quiet'
                WHEN channel IN (SELECT lower(user_login) FROM {ENTRIES}) THEN 'name_mismatch'
                ELSE 'unlisted' END AS coverage
    FROM listed FULL JOIN chatting USING (channel)"""
