"""Schema definitions for the input tables."""

CHAT = """
    message_id STRING, channel STRING, author STRING, content STRING,
    echo BOOLEAN, is_first BOOLEAN, hype_chat_data MAP<STRING, STRING>,
    raw_data STRING, tags MAP<STRING, STRING>, sent_at TIMESTAMP, received_at TIMESTAMP
"""

# Topic record envelope. msg_time is the producer timestamp (CreateTime) if time_type is 0, and the
# broker arrival timestamp (LogAppendTime) if it is 1.
TOPIC = """
    msg_key BINARY, msg_value BINARY, topic STRING, partition_no INT, msg_offset BIGINT,
    msg_time TIMESTAMP, time_type INT
"""
TOPIC_PARTITION = ("topic", "partition_no")
RECORD_ID = (*TOPIC_PARTITION, "msg_offset")

LOG_LINES = "line_id BIGINT, file_name STRING, landed_at TIMESTAMP, line_text STRING"

DIRECTORY_RESPONSES = "response_id BIGINT, fetched_at TIMESTAMP, body STRING"

OFFSET_COMMITS = """
    commit_id BIGINT, group_name STRING, topic STRING, partition_no INT,
    next_offset BIGINT, committed_at TIMESTAMP
"""

EXPORTED_RECORDS = (
    "record_key STRING, record_value STRING, time_text STRING, channel STRING"
)

EXAMPLES = (
    "example_id BIGINT, content STRING, lang STRING, sentiment STRING, held_out BOOLEAN"
)

LEXICON = "token STRING, weight INT"

SCHEMAS_BY_TABLE = {
    "chat_messages": CHAT,
    "chat_log_lines": LOG_LINES,
    "directory_responses": DIRECTORY_RESPONSES,
    "message_topic": TOPIC,
    "decision_topic": TOPIC,
    "offset_commits": OFFSET_COMMITS,
    "message_records": EXPORTED_RECORDS,
    "labelled_messages": EXAMPLES,
    "sentiment_lexicon": LEXICON,
}
