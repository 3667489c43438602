"""DuckDB SQL equivalents of the collection queries."""

from chatpulse.queries.shared_sql import (
    CHAT,
    NON_ECHO_CHAT,
    IS_LISTED,
    LISTINGS,
    MESSAGES,
    json_field,
    json_object,
    millis,
    parse_timestamp,
    utc,
)

_MESSAGE = "message_id, channel, author, content, sent_at"

_RECORD = f"""
    channel || '-' || {millis("sent_at")} AS msg_key, content AS msg_value,
    {millis("sent_at")} AS timestamp_ms"""

_REJECTED = f"(FROM {NON_ECHO_CHAT} WHERE channel IS NULL OR sent_at IS NULL)"

_LINES = f"""(
    SELECT line_id, line IS NULL AS corrupt,
           {json_field("line", "id")} AS message_id,
           {json_field("line", "channel")} AS channel,
           {json_field("line", "author")} AS author,
           {json_field("line", "content")} AS content,
           {json_field("line", "echo", "BOOLEAN")} AS echo,
           {json_field("line", "first", "BOOLEAN")} AS is_first,
           {json_field("line", "tags.badges")} AS badges,
           {json_field("line", "hype_chat_data.amount")} AS paid_amount,
           {parse_timestamp(json_field("line", "timestamp"))} AS sent_at,
           landed_at
    FROM (SELECT *, {json_object("line_text")} AS line FROM chat_log_lines))"""

READ_CHAT = f"SELECT {_MESSAGE}, received_at, echo, is_first FROM {CHAT}"

READ_CHAT_LOGS = f"SELECT * EXCLUDE (landed_at) FROM {_LINES}"

DROP_ECHOES = f"SELECT {_MESSAGE} FROM {NON_ECHO_CHAT}"

LIVE_CHANNEL_CHAT = f"""
    SELECT {_MESSAGE}
    FROM {NON_ECHO_CHAT}
    WHERE lower(channel) IN (
        SELECT channel FROM {LISTINGS}
        WHERE fetched_at - INTERVAL 1 MINUTE
              < (SELECT {utc("min(fetched_at)")} FROM directory_responses))"""

REJECT_MALFORMED = f"""
    SELECT {_MESSAGE}, received_at,
           IF(channel IS NULL, 'missing_channel', 'missing_timestamp') AS reason
    FROM {_REJECTED}"""

REPAIR_REJECTED_MESSAGES = rf"""
    SELECT *, channel IS NOT NULL AND sent_at IS NOT NULL AS repaired
    FROM (
        SELECT message_id,
               coalesce(channel, IF(piece[1] LIKE ':%' AND piece[2] = 'PRIVMSG'
                                    AND piece[3] LIKE '#_%', piece[3][2:], NULL)) AS channel,
               coalesce(sent_at, IF(regexp_full_match(tags['sent-ts'], '\d{{1,13}}'),
                                    make_timestamp(1000 * tags['sent-ts']::BIGINT),
                                    NULL)) AS sent_at,
               content, received_at
        FROM (SELECT *, string_split(raw_data, ' ')[IF(raw_data LIKE '@%', 2, 1):] AS piece
              FROM {_REJECTED}))"""

PREPARE_MESSAGES = f"SELECT channel, {_RECORD} FROM {MESSAGES}"

WRITE_MESSAGES = f"SELECT {_RECORD} FROM {MESSAGES}"

INGEST_CHAT = f"SELECT {_RECORD} FROM {MESSAGES} WHERE {IS_LISTED}"

INGEST_CHAT_LOGS = f"""
    SELECT line_id, sent_at::DATE AS event_date, channel, {_RECORD}
    FROM {_LINES}
    WHERE echo IS NOT TRUE AND sent_at IS NOT NULL AND {IS_LISTED}"""

COLLECTOR_ACCOUNTS = f"""
    SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS received,
           count(*) FILTER (echo) AS echoes,
           count(*) FILTER (echo IS NOT TRUE AND NOT complete) AS quarantined,
           count(*) FILTER (echo IS NOT TRUE AND complete AND NOT listed) AS unlisted,
           count(*) FILTER (echo IS NOT TRUE AND complete AND listed) AS published
    FROM (SELECT *, channel IS NOT NULL AND sent_at IS NOT NULL AS complete, {IS_LISTED} AS listed
          FROM {CHAT})
    GROUP BY hour_start"""

MERGE_CHAT_ARCHIVE = f"""
    WITH archive AS (
        SELECT {_MESSAGE} FROM {CHAT} WHERE message_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY message_id ORDER BY received_at, sent_at, channel, author, content) = 1
    ), updates AS (
        SELECT {_MESSAGE} FROM {_LINES} WHERE message_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY message_id ORDER BY landed_at DESC, line_id DESC) = 1
    ), changes AS (FROM updates EXCEPT FROM archive)
    SELECT *, IF(message_id IN (SELECT message_id FROM archive), 'updated', 'inserted')
              AS merge_action
    FROM changes
    UNION ALL
    SELECT *, 'unchanged' FROM archive ANTI JOIN changes USING (message_id)"""
