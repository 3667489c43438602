"""DuckDB reference SQL for the vote queries."""

from chatpulse.queries.shared_sql import (
    CHAT,
    MESSAGES,
    RECORDS,
    SCORED_MESSAGES,
    SCORED_RECORDS,
    filter_closed_windows,
    parse_timestamp,
    pressed_key,
    winners,
)

WINDOW_TALLY = f"""
    SELECT date_trunc('minute', sent_at) AS window_start,
           date_trunc('minute', sent_at) + INTERVAL 1 MINUTE AS window_end,
           channel, count(*) AS messages
    FROM {CHAT}
    WHERE sent_at IS NOT NULL
    GROUP BY ALL"""

WINDOW_WINNER = f"""
    WITH timed AS (
        SELECT time_bucket(INTERVAL 10 SECOND, {parse_timestamp("time_text")}) AS window_start,
               record_value AS value
        FROM message_records)
    SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, avg_value, votes
    FROM {winners("timed", value="value")}
    WHERE window_start IS NOT NULL"""

STREAM_WINDOW_WINNER = f"""
    SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end,
           avg_msg_text AS avg_value, votes
    FROM {winners(filter_closed_windows(RECORDS, "msg_time"), value="msg_text")}"""

SLIDING_WINDOW_WINNER = f"""
    WITH ballots AS (
        SELECT time_bucket(INTERVAL 10 SECOND, msg_time) - to_seconds(unnest(range(0, 60, 10)))
               AS window_start, sentiment
        FROM {SCORED_RECORDS})
    SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end,
           avg_sentiment, votes, messages
    FROM {winners("ballots")}"""

VOTE_MARGINS = f"""
    SELECT window_start, sentiment AS avg_sentiment, votes,
           lead(sentiment) OVER standings AS runner_up,
           lead(votes, 1, 0) OVER standings AS runner_up_votes,
           votes - runner_up_votes AS margin,
           votes / sum(votes) OVER (PARTITION BY window_start) AS vote_share
    FROM (SELECT window_start, sentiment, count(*) AS votes FROM {SCORED_RECORDS} GROUP BY ALL)
    WINDOW standings AS (PARTITION BY window_start ORDER BY votes DESC, sentiment DESC NULLS LAST)
    QUALIFY row_number() OVER standings = 1"""

TOP_WORDS_PER_WINDOW = rf"""
    SELECT window_start,
           row_number() OVER (
               PARTITION BY window_start ORDER BY count(*) DESC, word DESC)::INTEGER AS word_rank,
           word, count(*) AS occurrences
    FROM (SELECT window_start, unnest(regexp_extract_all(lower(msg_text), '\p{{L}}+')) AS word
          FROM {RECORDS})
    GROUP BY window_start, word
    QUALIFY word_rank <= 3"""

ONE_VOTE_PER_AUTHOR = f"""
    WITH ballots AS (
        FROM {SCORED_MESSAGES}
        WHERE author IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY window_start, author ORDER BY sent_at DESC, sentiment DESC NULLS LAST) = 1)
    SELECT window_start, avg_sentiment, votes, messages AS voters FROM {winners("ballots")}"""

ONE_VOTE_PER_CHANNEL = f"""
    WITH ballots AS (
        SELECT window_start, avg_sentiment AS sentiment
        FROM {winners(SCORED_MESSAGES, "window_start, channel")})
    SELECT window_start, avg_sentiment, votes, messages AS channels FROM {winners("ballots")}"""

COMMAND_VOTES = f"""
    WITH ballots AS (
        SELECT window_start, regexp_extract(content, '^ *!(up|down|left|right|A|B) *$', 1) AS button
        FROM {MESSAGES}
        WHERE button <> '')
    SELECT window_start, avg_button AS button, votes, messages AS commands,
           {pressed_key("avg_button")} AS pressed_key
    FROM {winners("ballots", value="button")}"""

DECISIVE_CHANNELS = f"""
    WITH ballots AS (SELECT window_start, channel, sentiment FROM {SCORED_MESSAGES}),
    remaining AS (
        SELECT window_start, removed.channel, sentiment
        FROM (SELECT DISTINCT window_start, channel FROM ballots) removed
        JOIN ballots USING (window_start)
        WHERE ballots.channel <> removed.channel)
    SELECT window_start, channel, overall.avg_sentiment, reduced.avg_sentiment AS sentiment_without,
           overall.messages - reduced.messages AS channel_messages
    FROM {winners("ballots")} overall
    JOIN {winners("remaining", "window_start, channel")} reduced USING (window_start)
    WHERE overall.avg_sentiment IS DISTINCT FROM reduced.avg_sentiment"""
