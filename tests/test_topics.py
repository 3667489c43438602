"""Tests for Kafka topics that run without a broker. Addresses and credentials are fake."""

import pytest
from pyspark.sql.types import StructType

from chatpulse.cli import open_topic
from chatpulse.sources import schemas
from chatpulse.sources.topics import (
    Broker,
    FolderTopic,
    KafkaTopic,
    from_kafka,
    to_kafka,
)
from tests.compare import collect_rows

AUTHENTICATED_BROKER = Broker("broker.invalid:9092", "someone", 'pass"word\\')


def test_stream_starts_at_latest_offsets_and_tolerates_data_loss():
    topic = KafkaTopic(Broker("broker.invalid:9092"), "chat", records_per_batch=9)
    assert topic.stream_options() == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "chat",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "9",
    }


def test_consumer_group_supports_per_partition_starting_offsets():
    topic = KafkaTopic(Broker("broker.invalid:9092"), "chat", group="decider")
    assert topic.restamps
    assert topic.starting_at({("chat", 3): 70, ("chat", 0): -1}).stream_options() == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "kafka.group.id": "decider",
        "assign": '{"chat": [0, 3]}',
        "startingOffsets": '{"chat": {"0": -1, "3": 70}}',
        "failOnDataLoss": "false",
    }


def test_credentials_are_escaped_sent_over_verified_tls_and_hidden_from_repr():
    topic = KafkaTopic(AUTHENTICATED_BROKER, "buttons")
    options = topic.write_options()
    assert options["topic"] == "buttons"
    assert options["kafka.security.protocol"] == "SASL_SSL"
    assert options["kafka.ssl.endpoint.identification.algorithm"] == "https"
    jaas_config = options["kafka.sasl.jaas.config"]
    assert jaas_config.endswith(r'username="someone" password="pass\"word\\";')
    assert "word" not in repr(topic)


def test_kafka_rows_round_trip_through_topic_schema(spark):
    connector_schema = """
        key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT,
        timestamp TIMESTAMP, timestampType INT
    """
    kafka_df = spark.createDataFrame(
        [(b"k", b"\xff", "chat", 1, 2, None, 0)], connector_schema
    )
    records_df = from_kafka(kafka_df)
    assert records_df.schema == StructType.fromDDL(schemas.TOPIC)
    assert collect_rows(to_kafka(records_df), "key", "value") == [(b"k", b"\xff")]


def test_cli_reads_broker_config_from_environment(monkeypatch):
    monkeypatch.delenv("CHATPULSE_KAFKA_SERVERS", raising=False)
    assert open_topic("/topics/chat", 3) == FolderTopic(
        "/topics/chat", files_per_batch=3
    )
    with pytest.raises(SystemExit, match="CHATPULSE_KAFKA_SERVERS"):
        open_topic("kafka:chat")

    monkeypatch.setenv("CHATPULSE_KAFKA_SERVERS", AUTHENTICATED_BROKER.servers)
    monkeypatch.setenv("CHATPULSE_KAFKA_USERNAME", AUTHENTICATED_BROKER.username)
    monkeypatch.setenv("CHATPULSE_KAFKA_PASSWORD", AUTHENTICATED_BROKER.password)
    assert open_topic("kafka:chat") == KafkaTopic(AUTHENTICATED_BROKER, "chat")
