"""DuckDB SQL equivalents of the audience queries, with exact baselines for the approximate ones."""

from chatpulse.queries.shared_sql import (
    GRAIN,
    NON_ECHO_CHAT,
    MESSAGES,
    RECORDS,
    SCORED_MESSAGES,
)


def _sessionize(relation: str, keys: str, gap: str) -> str:
    window_spec = f"PARTITION BY {keys} ORDER BY sent_at"
    return f"""(
        SELECT *, count(*) FILTER (silence > INTERVAL {gap}) OVER ({window_spec}) AS run
        FROM (SELECT *, sent_at - lag(sent_at) OVER ({window_spec}) AS silence FROM {relation}))"""


FLOODING_AUTHORS = f"""
    WITH sent AS (
        SELECT channel, author, sent_at
        FROM {MESSAGES}
        WHERE author IS NOT NULL
        QUALIFY message_id IS NULL
            OR row_number() OVER (PARTITION BY channel, author, sent_at, message_id) = 1
    ), rates AS (
        SELECT *, (SELECT count(*) FROM sent AS other
                   WHERE other.channel = sent.channel AND other.author = sent.author
                     AND other.sent_at > sent.sent_at - INTERVAL 30 SECOND
                     AND other.sent_at <= sent.sent_at) AS rate
        FROM sent)
    SELECT channel, author, max(rate) AS peak_messages,
           first(sent_at ORDER BY rate DESC, sent_at) AS peak_at, count(*) AS messages
    FROM rates
    GROUP BY channel, author
    HAVING peak_messages >= 10"""

COPY_PASTE_WAVES = rf"""
    WITH copies AS (
        SELECT *, regexp_replace(
            regexp_replace(lower(content), '[ \t\r\n]+', ' ', 'g'), '^ | $', '', 'g') AS wave_text
        FROM {MESSAGES}
        WHERE wave_text <> '')
    SELECT channel, wave_text, min(sent_at) AS wave_start, max(sent_at) AS wave_end,
           count(*) AS messages, count(DISTINCT author) AS authors
    FROM {_sessionize("copies", "channel, wave_text", "30 SECOND")}
    GROUP BY channel, wave_text, run
    HAVING authors >= 3"""

CHANNEL_COMMUNITIES = f"""
    WITH RECURSIVE members AS (
        SELECT *, count(*) OVER (PARTITION BY channel) AS authors
        FROM (SELECT DISTINCT channel, author FROM {NON_ECHO_CHAT})
        WHERE channel IS NOT NULL AND author IS NOT NULL
    ), linked AS (
        SELECT a.channel, b.channel AS partner
        FROM members a JOIN members b ON a.author = b.author AND a.channel <> b.channel
        GROUP BY a.channel, b.channel, a.authors, b.authors
        HAVING 10 * count(*) >= a.authors + b.authors - count(*)
    ), reachable AS (
        SELECT channel, channel AS reached FROM members
        UNION
        SELECT reachable.channel, partner FROM reachable JOIN linked ON linked.channel = reached)
    SELECT channel, authors,
           (SELECT count(*) FROM linked WHERE linked.channel = sizes.channel) AS links,
           community, count(*) OVER (PARTITION BY community) AS community_size
    FROM (SELECT DISTINCT channel, authors FROM members) sizes
    JOIN (SELECT channel, min(reached) AS community FROM reachable GROUP BY 1) USING (channel)"""

STREAM_CHATTER_SESSIONS = f"""
    WITH signed AS (FROM {SCORED_MESSAGES} WHERE author IS NOT NULL)
    SELECT channel, author, min(sent_at) AS first_at, max(sent_at) AS last_at, count(*) AS messages,
           count(*) FILTER (sentiment = 'positive') - count(*) FILTER (sentiment = 'negative')
           AS net_sentiment
    FROM {_sessionize("signed", "channel, author", "5 MINUTE")}
    GROUP BY channel, author, run
    HAVING last_at + INTERVAL 305 SECOND
           <= (SELECT date_trunc('millisecond', max(sent_at)) FROM signed)"""

EXACT_DISTINCT_CHATTERS = f"""
    SELECT {GRAIN} AS grain, channel, hour_start, count(*) AS messages,
           count(DISTINCT author) AS chatters
    FROM {MESSAGES}
    WHERE author IS NOT NULL
    GROUP BY CUBE (channel, hour_start)
    HAVING count(*) > 0"""

SORTED_DELAYS = f"""
    SELECT channel, list_sort(list(epoch_us(received_at) - epoch_us(sent_at))) AS delays
    FROM {MESSAGES}
    GROUP BY channel"""

EXACT_TEXT_COUNTS = f"""
    SELECT hour_start, msg_text, count(*) AS occurrences,
           (sum(count(*)) OVER (PARTITION BY hour_start))::BIGINT AS hour_messages
    FROM (SELECT *, date_trunc('hour', msg_time) AS hour_start FROM {RECORDS})
    WHERE msg_text IS NOT NULL
    GROUP BY hour_start, msg_text"""
