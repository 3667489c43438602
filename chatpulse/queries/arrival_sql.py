"""DuckDB SQL equivalents of the arrival queries."""

from chatpulse.queries.shared_sql import (
    ALL_LABEL_COUNTS,
    LISTINGS,
    MESSAGES,
    SCORED_MESSAGES,
    SCORED_RECORDS,
    winners,
)

# overdue: the maximum event time of previously received messages minus this message's window end.
_ARRIVALS = f"""(
    SELECT *, max(sent_at) OVER (
                  ORDER BY received_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP
              ) - (window_start + INTERVAL 1 MINUTE) AS overdue
    FROM {SCORED_MESSAGES})"""

LATENESS_SWEEP = f"""
    SELECT delay_seconds, count(window_start) AS messages,
           count(*) FILTER (overdue >= to_seconds(delay_seconds)) AS late_messages,
           count(DISTINCT window_start)
               FILTER (overdue >= to_seconds(delay_seconds)) AS windows_hit,
           late_messages / nullif(messages, 0) AS late_share
    FROM (VALUES (0), (5), (30), (60), (300)) AS settings(delay_seconds)
    LEFT JOIN {_ARRIVALS} ON true
    GROUP BY delay_seconds"""

LATE_VOTE_CORRECTIONS = f"""
    WITH ballots AS {_ARRIVALS},
         on_time AS (FROM ballots WHERE (overdue >= INTERVAL 5 SECOND) IS NOT TRUE)
    SELECT window_start, recount.messages - coalesce(live.messages, 0) AS late_messages,
           live.avg_sentiment AS old_sentiment, coalesce(live.votes, 0) AS old_votes,
           recount.avg_sentiment AS new_sentiment, recount.votes AS new_votes,
           old_sentiment IS DISTINCT FROM new_sentiment AS changed
    FROM {winners("ballots")} recount LEFT JOIN {winners("on_time")} live USING (window_start)
    WHERE late_messages > 0"""

MERGE_WINDOW_TALLIES = f"""
    SELECT channel, window_start, sentiment, count(*) AS votes
    FROM {SCORED_MESSAGES}
    GROUP BY ALL"""

STREAM_LIVE_LEADER = f"""
    WITH ballots AS {SCORED_RECORDS}
    SELECT window_start, avg_sentiment AS leader, {ALL_LABEL_COUNTS}
    FROM ballots JOIN {winners("ballots")} USING (window_start)
    GROUP BY window_start, avg_sentiment"""

STREAM_DEDUPE_CHAT = f"""
    WITH deliveries AS (SELECT message_id, channel, author, content, sent_at FROM {MESSAGES})
    SELECT DISTINCT * FROM deliveries WHERE message_id IS NOT NULL
    UNION ALL
    SELECT * FROM deliveries WHERE message_id IS NULL"""

STREAM_LIVE_CHANNEL_CHAT = f"""
    SELECT message_id, channel, author, content, sent_at
    FROM {MESSAGES} m
    SEMI JOIN {LISTINGS} l
        ON l.channel = lower(m.channel)
        AND l.fetched_at BETWEEN m.sent_at - INTERVAL 10 MINUTE AND m.sent_at"""

# Bounds on the streaming count for each closed window: at least the on-time messages, at most all.
VOTE_COUNT_BOUNDS = f"""
    SELECT window_start, count(*) FILTER ((overdue >= INTERVAL 5 SECOND) IS NOT TRUE) AS at_least,
           count(*) AS at_most
    FROM {_ARRIVALS}
    GROUP BY window_start
    QUALIFY window_start + INTERVAL 65 SECOND <= max(max(sent_at)) OVER ()"""
