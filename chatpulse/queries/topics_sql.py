"""DuckDB reference SQL for the topic queries."""

from chatpulse.queries.shared_sql import MESSAGES, RECORDS, decode_utf8, millis, utc

_POSITIONS = f"""(
    SELECT group_name, topic, partition_no, next_offset, {utc("committed_at")} AS committed_at
    FROM offset_commits
    QUALIFY row_number() OVER (
        PARTITION BY group_name, topic, partition_no
        ORDER BY committed_at DESC, commit_id DESC) = 1)"""

READ_TOPIC = f"""
    SELECT {decode_utf8("msg_key")} AS msg_key, msg_text AS msg_value,
           topic, partition_no, msg_offset, msg_time, time_type
    FROM {RECORDS}"""

RESUME_TOPIC_READ = f"""
    SELECT topic, partition_no, msg_offset, msg_time, msg_text
    FROM {RECORDS} JOIN {_POSITIONS} USING (topic, partition_no)
    WHERE group_name = 'decider' AND msg_offset >= next_offset"""

CONSUME_AND_COMMIT = f"""
    WITH committed AS (
        SELECT group_name, p.topic, p.partition_no, next_offset AS start_offset,
               count(msg_offset) AS records_read,
               coalesce(max(msg_offset) + 1, next_offset) AS saved_offset
        FROM {_POSITIONS} p LEFT JOIN message_topic r
            ON r.topic = p.topic AND r.partition_no = p.partition_no AND msg_offset >= next_offset
        GROUP BY group_name, p.topic, p.partition_no, next_offset
    ), ends AS (
        SELECT unnest((SELECT list(DISTINCT group_name) FROM offset_commits)) AS group_name, *
        FROM (SELECT topic, partition_no, max(msg_offset) + 1 AS saved_offset
              FROM message_topic GROUP BY ALL))
    SELECT group_name, topic, partition_no, start_offset, records_read,
           saved_offset - start_offset - records_read AS lost_offsets, saved_offset
    FROM committed
    UNION ALL
    SELECT group_name, topic, partition_no, -1, 0, 0, saved_offset
    FROM ends ANTI JOIN committed USING (group_name, topic, partition_no)"""

DECODE_MESSAGES = f"""
    SELECT topic, partition_no, msg_offset, msg_text, key_ok, channel, event_time FROM {RECORDS}"""

TOPIC_OFFSET_GAPS = f"""
    SELECT topic, partition_no,
           lag(msg_offset) OVER in_order + 1 AS first_missing,
           msg_offset - 1 AS last_missing,
           msg_offset - lag(msg_offset) OVER in_order - 1 AS missing,
           lag(msg_time) OVER in_order AS time_before,
           msg_time AS time_after
    FROM {RECORDS}
    WINDOW in_order AS (PARTITION BY topic, partition_no ORDER BY msg_offset)
    QUALIFY missing > 0"""

CONSUMER_LAG = f"""
    SELECT p.*, count(r.msg_offset) AS backlog_records,
           coalesce(sum(octet_length(r.msg_value)), 0)::BIGINT AS backlog_bytes,
           min(r.msg_time) AS oldest_time
    FROM {_POSITIONS} p
    LEFT JOIN {RECORDS} r
        ON r.topic = p.topic AND r.partition_no = p.partition_no AND r.msg_offset >= p.next_offset
    GROUP BY ALL"""

DELIVERY_RECONCILIATION = f"""
    WITH sent AS (
        SELECT channel, encode(channel || '-' || {millis("sent_at")}) AS msg_key,
               encode(content) AS msg_value
        FROM {MESSAGES}
    ), found AS (SELECT channel, msg_key, msg_value FROM {RECORDS} WHERE key_ok
    ), sides AS (
        SELECT channel, 'expected' AS side FROM sent
        UNION ALL SELECT channel, 'published' FROM found
        UNION ALL SELECT channel, 'delivered' FROM (FROM sent INTERSECT ALL FROM found))
    SELECT channel,
           count(*) FILTER (side = 'expected') AS expected,
           count(*) FILTER (side = 'published') AS published,
           count(*) FILTER (side = 'delivered') AS delivered,
           expected - delivered AS missing,
           published - delivered AS surplus
    FROM sides
    GROUP BY channel"""
