"""DuckDB SQL equivalents of the decision queries."""

from chatpulse.queries.shared_sql import (
    ALLOWED_BUTTONS,
    DECISIONS,
    IS_LISTED,
    SCORED_MESSAGES,
    SCORED_RECORDS,
    filter_closed_windows,
    decode_utf8,
    millis,
    pressed_key,
    winners,
)


def _choose_button(hash_columns: str) -> str:
    hash_expr = (
        f"('0x' || md5(concat_ws('|', '42|button', {hash_columns}))[:8])::BIGINT"
    )
    return f"({ALLOWED_BUTTONS})[1 + {hash_expr} % len({ALLOWED_BUTTONS})]"


def _build_decisions(relation: str, *group_keys: str) -> str:
    return f"""(
        SELECT *, window_start || '_' || (window_start + INTERVAL 1 MINUTE) AS decision_key,
               {_choose_button(", ".join(("decision_key", *group_keys)))} AS button,
               json_object('avg_sentiment', avg_sentiment, 'button', button)::VARCHAR AS payload
        FROM {winners(relation, ", ".join(("window_start", *group_keys)))})"""


_PUBLISHED = _build_decisions(filter_closed_windows(SCORED_RECORDS, "msg_time"))

CHAT_DECISIONS = (
    f"SELECT decision_key, avg_sentiment, button, payload FROM {_PUBLISHED}"
)

_BY_EVENT_TIME = rf"""(
    SELECT make_timestamp(1000 * claimed) AS event_time,
           date_trunc('minute', make_timestamp(1000 * claimed)) AS window_start, sentiment
    FROM (
        SELECT sentiment, {millis("msg_time")} AS stamp,
               TRY_CAST(ltrim(ending, '-') AS BIGINT) AS digits,
               IF(ending LIKE '--%' AND abs(digits - stamp) > 86400000, -digits,
                  coalesce(digits, stamp)) AS claimed
        FROM (SELECT *, regexp_extract({decode_utf8("msg_key")}, '--?\d{{1,18}}$') AS ending
              FROM {SCORED_RECORDS}))
    WHERE claimed BETWEEN 1 AND stamp + 5000)"""

_PUBLISHED_BY_EVENT_TIME = _build_decisions(
    filter_closed_windows(_BY_EVENT_TIME, "event_time")
)

WRITE_DECISIONS = f"SELECT decision_key, payload FROM {_PUBLISHED_BY_EVENT_TIME}"

LIVE_BROKER_DECISIONS = f"""
    SELECT decision_key, avg_sentiment, button FROM {_PUBLISHED_BY_EVENT_TIME}"""

_COLLECTED = filter_closed_windows(
    f"""(FROM {SCORED_MESSAGES}
         WHERE {millis("sent_at")} BETWEEN 1 AND {millis("received_at")} + 5000)""",
    "sent_at",
)

STREAM_COLLECT_AND_DECIDE = f"""
    SELECT window_start, avg_sentiment, votes, restored_votes
    FROM {winners(_COLLECTED)} JOIN (
        SELECT window_start,
               count(*) FILTER (date_trunc('minute', received_at) <> window_start) AS restored_votes
        FROM {_COLLECTED} GROUP BY window_start) USING (window_start)"""

CHAT_DECISIONS_RESTART = (
    f"SELECT decision_key, avg_sentiment, votes, button FROM {_PUBLISHED}"
)

CHAT_DECISIONS_BACKFILL = f"""
    SELECT decision_key, window_start::DATE AS event_date, avg_sentiment, votes, button, payload
    FROM {_build_decisions(SCORED_RECORDS)}"""

STREAM_CHANNEL_DECISIONS = f"""
    SELECT channel, window_start, avg_sentiment, votes, button
    FROM {_build_decisions(filter_closed_windows(SCORED_MESSAGES, "sent_at"), "channel")}"""

ENCODE_DECISIONS = (
    f"SELECT decision_key, payload FROM {_build_decisions(SCORED_MESSAGES)}"
)

CHOOSE_BUTTONS = f"""
    SELECT topic, partition_no, msg_offset, avg_sentiment,
           {_choose_button("topic, decision, avg_sentiment")} AS button
    FROM (SELECT *, coalesce(hex(msg_key), partition_no || ':' || msg_offset) AS decision
          FROM {DECISIONS})
    WHERE NOT corrupt"""

DECODE_DECISIONS = f"""
    SELECT topic, partition_no, msg_offset, corrupt, avg_sentiment, button FROM {DECISIONS}"""

MAP_BUTTONS = f"""
    SELECT topic, button, {pressed_key("button")} AS pressed_key, count(*) AS decisions
    FROM {DECISIONS}
    GROUP BY ALL"""

PLAY_DECISIONS = f"""
    SELECT topic, partition_no, msg_offset, corrupt, button, {pressed_key("button")} AS pressed_key
    FROM {DECISIONS}"""

CHAT_TO_KEY_PRESSES = f"""
    WITH ballots AS (FROM {SCORED_MESSAGES} WHERE {IS_LISTED})
    SELECT decision_key, avg_sentiment, button, {pressed_key("button")} AS pressed_key
    FROM {_build_decisions("ballots")}"""
