"""DuckDB SQL fragments shared by the reference queries.

The reference queries favour readability over performance, as they exist to validate the Spark code.
All timestamps are timezone-naive UTC.
"""

_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"

# Match a hex-encoded UTF-8 sequence or its longest valid prefix, falling back to a single byte.
_UTF8_CONTINUATION = "(?:[89AB].)"
_UTF8_SEQUENCE = (
    f"(?:C[2-9A-F]|D.){_UTF8_CONTINUATION}"
    f"|(?:E0[AB].|ED[89].|E[1-9A-CEF]{_UTF8_CONTINUATION}){_UTF8_CONTINUATION}?"
    f"|(?:F0[9AB].|F[1-3]{_UTF8_CONTINUATION}|F48.){_UTF8_CONTINUATION}{{0,2}}"
    "|.."
)


def utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def millis(timestamp: str) -> str:
    return f"(epoch_us({timestamp}) // 1000)"


def parse_timestamp(text: str) -> str:
    is_well_formed = rf"regexp_full_match({text}, '{_TIMESTAMP_PATTERN}(\.\d{{1,6}})?')"
    return f"IF({is_well_formed}, TRY_CAST({text} AS TIMESTAMP), NULL)"


def decode_utf8(blob: str) -> str:
    sequences = f"regexp_extract_all(hex({blob}), '{_UTF8_SEQUENCE}')"
    chars = f"list_transform({sequences}, lambda p: coalesce(TRY(decode(unhex(p))), chr(65533)))"
    return f"coalesce(TRY(decode({blob})), list_aggregate({chars}, 'string_agg', ''))"


def json_object(text: str) -> str:
    document = f"TRY_CAST({text} AS JSON)"
    return f"IF(json_type({document}) = 'OBJECT', {document}, NULL)"


def json_field(document: str, path: str, json_type: str = "VARCHAR") -> str:
    value = f"TRY_CAST(json_extract_string({document}, '$.{path}') AS {json_type})"
    return f"IF(ltrim(json_type({document}, '$.{path}'), 'U') = '{json_type}', {value}, NULL)"


def scored(relation: str, text_col: str = "content") -> str:
    """Build a subquery that adds lexicon-based ``sentiment`` and ``score`` columns."""
    return rf"""(
        SELECT * EXCLUDE (total),
               CASE sign(total) WHEN 1 THEN 'positive' WHEN -1 THEN 'negative' WHEN 0 THEN 'neutral'
               END AS sentiment,
               (abs(total) + 1) / (abs(total) + 3) AS score
        FROM (
            SELECT *, IF({text_col} IS NULL, NULL, (
                SELECT coalesce(sum(weight), 0)
                FROM unnest(regexp_extract_all(lower({text_col}), '\p{{L}}+')) AS words(token)
                JOIN sentiment_lexicon USING (token))) AS total
            FROM {relation}))"""


def winners(relation: str, keys: str = "window_start", value: str = "sentiment") -> str:
    """Select each group's mode (``avg_<value>``), its count (``votes``) and total ``messages``."""
    return f"""(
        SELECT {keys}, {value} AS avg_{value}, count(*) AS votes,
               (sum(count(*)) OVER (PARTITION BY {keys}))::BIGINT AS messages
        FROM {relation}
        GROUP BY {keys}, {value}
        QUALIFY row_number() OVER (
            PARTITION BY {keys} ORDER BY count(*) DESC, {value} DESC NULLS LAST) = 1)"""


def filter_closed_windows(relation: str, time_col: str) -> str:
    """Select the rows whose one-minute window is closed by the stream's final watermark."""
    return f"(FROM {relation} QUALIFY window_start + INTERVAL 65 SECOND <= max({time_col}) OVER ())"


def pressed_key(button: str) -> str:
    return f"""CASE WHEN {button} = 'A' THEN 'x' WHEN {button} = 'B' THEN 'z'
                    WHEN {button} IN ('up', 'down', 'left', 'right') THEN {button} END"""


ALLOWED_BUTTONS = """
    CASE avg_sentiment WHEN 'positive' THEN ['up', 'right', 'A']
                       WHEN 'negative' THEN ['down', 'left', 'B']
                       ELSE ['up', 'right', 'A', 'down', 'left', 'B'] END"""

LABEL_COUNTS = """
    count(*) FILTER (sentiment = 'positive') AS positive,
    count(*) FILTER (sentiment = 'negative') AS negative,
    count(*) FILTER (sentiment = 'neutral') AS neutral"""

ALL_LABEL_COUNTS = f"{LABEL_COUNTS}, count(*) FILTER (sentiment IS NULL) AS unlabelled"

GRAIN = """
    CASE WHEN channel IS NULL AND hour_start IS NULL THEN 'total'
         WHEN channel IS NULL THEN 'hour'
         WHEN hour_start IS NULL THEN 'channel'
         ELSE 'channel_hour' END"""

CHAT = f"""(
    SELECT * REPLACE ({utc("sent_at")} AS sent_at, {utc("received_at")} AS received_at)
    FROM chat_messages)"""

NON_ECHO_CHAT = f"(FROM {CHAT} WHERE echo IS NOT TRUE)"

MESSAGES = f"""(
    SELECT *, date_trunc('minute', sent_at) AS window_start,
           date_trunc('hour', sent_at) AS hour_start
    FROM {NON_ECHO_CHAT}
    WHERE channel IS NOT NULL AND sent_at IS NOT NULL)"""

SCORED_MESSAGES = scored(MESSAGES)

ENTRIES = f"""(
    SELECT response_id, {utc("fetched_at")} AS fetched_at, list_position::INTEGER AS list_position,
           {json_field("entry", "user_name")} AS user_name,
           {json_field("entry", "user_login")} AS user_login,
           {json_field("entry", "game_name")} AS game_name,
           {json_field("entry", "title")} AS title,
           {json_field("entry", "viewer_count", "BIGINT")} AS viewer_count
    FROM (
        SELECT *, unnest(entries) AS entry, unnest(range(len(entries))) AS list_position
        FROM (SELECT *, json_extract({json_object("body")}, '$.data[*]') AS entries
              FROM directory_responses)))"""

LISTINGS = f"(SELECT *, lower(user_name) AS channel FROM {ENTRIES} WHERE user_name IS NOT NULL)"

IS_LISTED = f"lower(channel) IN (SELECT channel FROM {LISTINGS})"

RECORDS = rf"""(
    SELECT *, key_channel <> '' AS key_ok, nullif(key_channel, '') AS channel,
           coalesce(make_timestamp(1000 * TRY_CAST(key_millis AS BIGINT)), msg_time) AS event_time,
           date_trunc('minute', msg_time) AS window_start
    FROM (
        SELECT * REPLACE ({utc("msg_time")} AS msg_time), {decode_utf8("msg_value")} AS msg_text,
               unnest(regexp_extract(coalesce(TRY(decode(msg_key)), ''), '(?s)^(.+)-(\d{{1,13}})$',
                                     ['key_channel', 'key_millis']))
        FROM message_topic))"""

SCORED_RECORDS = scored(RECORDS, "msg_text")

DECISIONS = f"""(
    SELECT * EXCLUDE (first_time, second_time), payload IS NULL AS corrupt,
           {json_field("payload", "avg_sentiment")} AS avg_sentiment,
           {json_field("payload", "button")} AS button,
           IF(second_time IS NULL, NULL, first_time) AS window_start,
           IF(first_time IS NULL, NULL, second_time) AS window_end
    FROM (
        SELECT * REPLACE ({utc("msg_time")} AS msg_time),
               {json_object("TRY(decode(msg_value))")} AS payload,
               regexp_extract(TRY(decode(msg_key)), '^{_TIMESTAMP_PATTERN}_{_TIMESTAMP_PATTERN}$') AS times,
               TRY_CAST(times[:19] AS TIMESTAMP) AS first_time,
               TRY_CAST(times[21:] AS TIMESTAMP) AS second_time
        FROM decision_topic))"""
