"""DuckDB reference SQL for the scoring queries."""

from chatpulse.queries.shared_sql import (
    NON_ECHO_CHAT,
    IS_LISTED,
    MESSAGES,
    SCORED_MESSAGES,
    SCORED_RECORDS,
    scored,
)

_OLDEST_FIRST = "ORDER BY sent_at, message_id, channel, author, content"

_IS_RELEASED = (
    "sent_at <= date_trunc('millisecond', max(sent_at) OVER ()) - INTERVAL 5 SECOND"
)

LABEL_WITH_MODEL = f"""
    SELECT topic, partition_no, msg_offset, msg_time, sentiment FROM {SCORED_RECORDS}"""

SCORE_MESSAGES = f"""
    SELECT message_id, channel, author, content, is_first, sent_at, sentiment, score
    FROM {scored(NON_ECHO_CHAT)}"""

_LOG_LINE = """
    direction || ': CHAT_TIME_STAMP: ' || strftime(sent_at, '%Y-%m-%d %H:%M:%S.%f')
    || ' CURRENT_TIME_STAMP: '
    || IF(direction = 'IN', strftime(received_at, '%Y-%m-%d %H:%M:%S.%f'),
          '2025-05-18 04:00:00.000000')
    || ' AUTHOR: ' || coalesce(author, 'None')
    || ' CONTENT: ' || coalesce(content, 'None')
    || ' ID: ' || coalesce(message_id, 'None')
    || IF(direction = 'IN', '', ' SENTIMENT: ' || coalesce(sentiment, 'None')) AS log_line"""

AUDIT_LOG = f"""
    SELECT direction, message_id, sent_at, {_LOG_LINE}
    FROM (SELECT *, unnest(['IN', 'OUT']) AS direction FROM {scored(NON_ECHO_CHAT)})
    WHERE sent_at IS NOT NULL"""

STREAM_FEED_AUDIT = f"""
    SELECT direction, channel, message_id, sent_at, {_LOG_LINE}
    FROM (SELECT *, unnest(['IN', 'OUT']) AS direction FROM {SCORED_MESSAGES} WHERE {IS_LISTED})
    QUALIFY direction = 'IN' OR {_IS_RELEASED}"""

ORDER_BY_EVENT_TIME = f"""
    SELECT message_id, channel, author, content, sent_at,
           row_number() OVER ({_OLDEST_FIRST}) AS feed_position
    FROM {MESSAGES}"""

STREAM_REORDER = f"""
    SELECT message_id, channel, author, content, sent_at,
           row_number() OVER (PARTITION BY channel {_OLDEST_FIRST}) AS feed_position
    FROM {MESSAGES}
    QUALIFY {_IS_RELEASED}"""

SCORED_FEED = f"""
    SELECT row_number() OVER ({_OLDEST_FIRST}) AS feed_position,
           sent_at, message_id, channel, author, content, sentiment, score
    FROM {SCORED_MESSAGES}
    WHERE {IS_LISTED}"""

SCORED_FEED_STREAM = f"""
    SELECT channel, row_number() OVER (PARTITION BY channel {_OLDEST_FIRST}) AS feed_position,
           sent_at, message_id, author, content, sentiment, score
    FROM {SCORED_MESSAGES}
    WHERE {IS_LISTED}
    QUALIFY {_IS_RELEASED}"""

_EXAMPLES = """(
    SELECT lang, content, sentiment AS hand FROM labelled_messages
    WHERE content IS NOT NULL AND sentiment IN ('positive', 'negative', 'neutral'))"""

EVALUATE_SUPPLIED_MODEL = f"""
    SELECT lang, judged AS sentiment,
           count(*) FILTER (hand = judged) AS examples,
           count(*) FILTER (model = judged) AS predicted,
           count(*) FILTER (hand = judged AND model = judged) AS correct,
           correct / nullif(predicted, 0) AS precision_rate,
           correct / nullif(examples, 0) AS recall_rate,
           2 * correct / nullif(examples + predicted, 0) AS f1
    FROM (SELECT lang, hand, sentiment AS model,
                 unnest(['positive', 'negative', 'neutral']) AS judged
          FROM {scored(_EXAMPLES)})
    GROUP BY lang, judged"""
