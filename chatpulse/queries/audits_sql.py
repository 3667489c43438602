"""DuckDB SQL equivalents of the audit queries."""

from chatpulse.queries.shared_sql import ALLOWED_BUTTONS, DECISIONS, decode_utf8, millis

_ONE_CLOCK_MINUTE = (
    "second(window_start) = 0 AND window_end = window_start + INTERVAL 1 MINUTE"
)

COMPACT_DECISIONS = f"""
    SELECT topic, decision_key,
           last(value_text ORDER BY msg_time, partition_no, msg_offset) AS payload,
           max(msg_time) AS published_at, count(*) AS deliveries,
           count(DISTINCT [value_text]) AS versions
    FROM (SELECT *, {decode_utf8("msg_key")} AS decision_key, {decode_utf8("msg_value")} AS value_text
          FROM {DECISIONS})
    WHERE msg_key IS NOT NULL
    GROUP BY topic, decision_key"""

VALIDATE_DECISIONS = f"""
    SELECT topic, partition_no, msg_offset, window_start, avg_sentiment, button,
           CASE WHEN corrupt THEN 'corrupt'
                WHEN ({_ONE_CLOCK_MINUTE}) IS NOT TRUE THEN 'bad_key'
                WHEN (button IN ('up', 'down', 'left', 'right', 'A', 'B')) IS NOT TRUE
                    THEN 'unknown_button'
                WHEN NOT list_contains({ALLOWED_BUTTONS}, button) THEN 'wrong_button'
                ELSE 'ok' END AS verdict
    FROM {DECISIONS}"""

DECISION_OUTAGES = f"""
    SELECT topic, lag(window_end) OVER (PARTITION BY topic ORDER BY window_start) AS outage_start,
           window_start AS outage_end,
           date_diff('minute', outage_start, outage_end) AS missing_windows
    FROM {DECISIONS}
    WHERE {_ONE_CLOCK_MINUTE}
    QUALIFY missing_windows > 0"""

DECISION_DELAYS = f"""
    WITH delays AS (
        SELECT topic, {millis("min(msg_time)")} - {millis("window_end")} AS delay
        FROM {DECISIONS}
        WHERE window_end IS NOT NULL
        GROUP BY topic, window_start, window_end)
    SELECT topic, count(*) AS decisions,
           list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_ms,
           list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_ms,
           max(delay) AS max_ms
    FROM delays
    GROUP BY topic"""

BUTTON_FAIRNESS = f"""
    WITH cells AS (
        SELECT avg_sentiment AS button_set, unnest({ALLOWED_BUTTONS}) AS button
        FROM (VALUES ('positive'), ('negative'), ('other')) AS sets(avg_sentiment)
    ), drawn AS (
        SELECT IF(avg_sentiment IN ('positive', 'negative'), avg_sentiment, 'other') AS button_set,
               button, msg_offset
        FROM {DECISIONS}
    ), counted AS (
        SELECT button_set, button, count(msg_offset) AS presses,
               avg(count(msg_offset)) OVER (PARTITION BY button_set) AS expected
        FROM cells LEFT JOIN drawn USING (button_set, button)
        GROUP BY button_set, button)
    SELECT *, sum((presses - expected) ** 2 / nullif(expected, 0)) OVER (PARTITION BY button_set)
              AS chi_square
    FROM counted"""
