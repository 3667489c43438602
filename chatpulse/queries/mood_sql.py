"""DuckDB reference SQL for the sentiment reports."""

from chatpulse.queries.shared_sql import (
    ALL_LABEL_COUNTS,
    GRAIN,
    NON_ECHO_CHAT,
    LABEL_COUNTS,
    LISTINGS,
    SCORED_MESSAGES,
    filter_closed_windows,
    scored,
    winners,
)

SENTIMENT_TIMELINE = f"""
    SELECT DISTINCT channel, window_start,
           count(*) OVER this_minute AS messages,
           avg(worth) OVER this_minute AS mean_sentiment,
           avg(worth) OVER five_minutes AS moving_sentiment
    FROM (SELECT *, (sentiment = 'positive')::INT - (sentiment = 'negative')::INT AS worth
          FROM {SCORED_MESSAGES}
          WHERE content IS NOT NULL)
    WINDOW this_minute AS (PARTITION BY channel, window_start),
           five_minutes AS (
               PARTITION BY channel ORDER BY window_start RANGE INTERVAL 4 MINUTE PRECEDING)"""

SENTIMENT_ROLLUP = f"""
    SELECT {GRAIN} AS grain, channel, hour_start, count(*) AS messages,
           count(DISTINCT author) AS authors, count(*) FILTER (is_first) AS first_messages,
           {ALL_LABEL_COUNTS}
    FROM {SCORED_MESSAGES}
    GROUP BY CUBE (channel, hour_start)
    HAVING count(*) > 0"""

SENTIMENT_BY_GAME = f"""
    WITH polls AS (
        FROM {LISTINGS}
        QUALIFY row_number() OVER (
            PARTITION BY channel, fetched_at ORDER BY response_id DESC, list_position DESC) = 1)
    SELECT game_name, count(*) AS messages, count(DISTINCT lower(m.channel)) AS channels,
           {LABEL_COUNTS}
    FROM {SCORED_MESSAGES} m
    ASOF LEFT JOIN polls ON polls.channel = lower(m.channel) AND polls.fetched_at <= m.sent_at
    GROUP BY game_name"""

SENTIMENT_BY_BADGE = f"""
    WITH badged AS (
        SELECT *, list_distinct([
            nullif(split_part(piece, '/', 1), '') FOR piece IN string_split(tags['badges'], ',')
        ]) AS badges
        FROM {SCORED_MESSAGES})
    SELECT channel, badge, count(*) AS messages, count(DISTINCT author) AS authors, {LABEL_COUNTS}
    FROM (SELECT *, unnest(IF(len(badges) > 0, badges, ['none'])) AS badge FROM badged)
    GROUP BY channel, badge"""

PAID_MESSAGE_SENTIMENT = rf"""
    WITH payments AS (
        SELECT channel, content, hype_chat_data['currency'] AS currency,
               hype_chat_data['amount'] AS amount
        FROM {NON_ECHO_CHAT}
        WHERE channel IS NOT NULL AND currency IS NOT NULL
          AND regexp_full_match(amount, '\d{{1,9}}')
        QUALIFY message_id IS NULL
            OR row_number() OVER (PARTITION BY message_id, channel, content, currency, amount) = 1)
    SELECT channel, currency, sentiment, count(*) AS payments,
           sum(amount::BIGINT)::BIGINT AS total_amount, max(amount::BIGINT) AS max_amount
    FROM {scored("payments")}
    GROUP BY ALL"""

CHAT_BURSTS = f"""
    SELECT channel, window_start, messages,
           coalesce(sum(messages) OVER (
               PARTITION BY channel ORDER BY window_start
               RANGE INTERVAL 10 MINUTE PRECEDING EXCLUDE CURRENT ROW
           ), 0)::BIGINT AS prior_messages,
           avg_sentiment, votes
    FROM {winners(SCORED_MESSAGES, "channel, window_start")}
    QUALIFY messages >= 5 AND 10 * messages >= 3 * prior_messages"""

REPLY_THREAD_SENTIMENT = f"""
    WITH RECURSIVE texts AS (
        SELECT message_id, min(content) AS content, min(tags['reply-parent-msg-id']) AS parent
        FROM {NON_ECHO_CHAT}
        WHERE message_id IS NOT NULL
        GROUP BY message_id
    ), threads AS (
        SELECT message_id, content, message_id AS root_id, 0::BIGINT AS depth
        FROM texts
        WHERE parent IS NULL OR parent NOT IN (SELECT message_id FROM texts)
        UNION ALL
        SELECT texts.message_id, texts.content, root_id, depth + 1
        FROM threads JOIN texts ON texts.parent = threads.message_id)
    SELECT root_id, count(*) AS messages, max(depth) AS max_depth, {LABEL_COUNTS}
    FROM {scored("threads")}
    GROUP BY root_id
    HAVING count(*) > 1"""

STREAM_MOOD_FLIPS = f"""
    SELECT channel, window_start, avg_sentiment, votes,
           lag(window_start) OVER in_order AS previous_start
    FROM {winners(filter_closed_windows(SCORED_MESSAGES, "sent_at"), "channel, window_start")}
    WHERE avg_sentiment IN ('positive', 'negative')
    WINDOW in_order AS (PARTITION BY channel ORDER BY window_start)
    QUALIFY lag(avg_sentiment) OVER in_order <> avg_sentiment"""

# Per-channel feature vectors used for clustering.
CHANNEL_SHARES = f"""
    SELECT channel, avg((sentiment = 'positive')::INT) AS positive_share,
           avg((sentiment = 'negative')::INT) AS negative_share,
           avg((sentiment = 'neutral')::INT) AS neutral_share
    FROM {SCORED_MESSAGES}
    WHERE content IS NOT NULL
    GROUP BY channel"""

MOOD_VIEWER_CORRELATION = f"""
    WITH spans AS (
        SELECT channel, fetched_at AS began, lead(fetched_at) OVER polls AS ended,
               lead(max(viewer_count)) OVER polls - max(viewer_count)::HUGEINT AS growth
        FROM {LISTINGS} WHERE viewer_count IS NOT NULL
        GROUP BY channel, fetched_at
        WINDOW polls AS (PARTITION BY channel ORDER BY fetched_at)
    ), moods AS (
        SELECT s.channel, growth,
               avg((sentiment = 'positive')::INTEGER - (sentiment = 'negative')::INTEGER) AS mood
        FROM spans s JOIN {SCORED_MESSAGES} m
            ON lower(m.channel) = s.channel AND sent_at >= began AND sent_at < ended
        WHERE sentiment IS NOT NULL
        GROUP BY s.channel, began, growth)
    SELECT channel, count(*) AS intervals,
           IF(count(DISTINCT mood) > 1 AND count(DISTINCT growth) > 1,
              round(corr(mood, growth), 9), NULL) AS correlation
    FROM moods
    GROUP BY channel"""
