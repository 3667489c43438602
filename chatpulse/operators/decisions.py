"""Conversion of votes to decision records, and of published decisions to key presses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatpulse.functions.buttons import draw_button, pressed_key
from chatpulse.functions.draws import DEFAULT_SEED
from chatpulse.functions.keys import window_key
from chatpulse.functions.strict_json import as_string, with_json_object
from chatpulse.functions.text import lenient_text, decode_utf8_strict
from chatpulse.sources.schemas import RECORD_ID

PAYLOAD_FIELDS = "avg_sentiment VARIANT, button VARIANT"


def choose_buttons(
    votes: DataFrame, by: Sequence[str] = (), seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add each window's ``decision_key`` and a ``button`` allowed for its ``avg_sentiment``.

    The random draw is keyed only on the window and ``by`` columns, so replays are deterministic.
    """
    button = draw_button(F.col("avg_sentiment"), "decision_key", *by, seed=seed)
    keyed_votes = votes.withColumn("decision_key", window_key(F.col("window")))
    return keyed_votes.withColumn("button", button)


def with_payload(decisions: DataFrame) -> DataFrame:
    """Add the JSON ``payload`` to publish. A null sentiment is serialized as JSON null."""
    payload = F.to_json(
        F.struct("avg_sentiment", "button"), {"ignoreNullFields": "false"}
    )
    return decisions.withColumn("payload", payload)


def decision_records(decisions: DataFrame) -> DataFrame:
    """Convert decisions to topic records, with the publish timestamp as ``msg_time``."""
    renamed = decisions.withColumnsRenamed(
        {"decision_key": "msg_key", "payload": "msg_value"}
    )
    return renamed.withColumn("msg_time", F.current_timestamp())


def decode_decisions(records: DataFrame) -> DataFrame:
    """Parse ``avg_sentiment`` and ``button``, flagging anything but a JSON object as ``corrupt``."""
    payload = F.col("_payload")
    return (
        with_json_object(
            records, "_payload", decode_utf8_strict(F.col("msg_value")), PAYLOAD_FIELDS
        )
        .withColumns(
            {
                "corrupt": payload.isNull(),
                "avg_sentiment": as_string(payload["avg_sentiment"]),
                "button": as_string(payload["button"]),
            }
        )
        .drop("_payload")
    )


def key_presses(records: DataFrame) -> DataFrame:
    """Map each published decision to its keyboard key, or null if there is none."""
    return decode_decisions(records).select(
        *RECORD_ID,
        lenient_text(F.col("msg_key")).alias("decision_key"),
        "corrupt",
        "avg_sentiment",
        "button",
        pressed_key(F.col("button")).alias("pressed_key"),
    )


def redraw_buttons(records: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Resample the button for each non-corrupt decision. Replays get the same button."""
    fallback_key = F.concat_ws(":", "partition_no", "msg_offset")
    key_cols = ("topic", F.coalesce(F.hex("msg_key"), fallback_key), "avg_sentiment")
    button = draw_button(F.col("avg_sentiment"), *key_cols, seed=seed)
    parsed_decisions = decode_decisions(records).filter(~F.col("corrupt"))
    return parsed_decisions.select(*RECORD_ID, "avg_sentiment", button.alias("button"))
