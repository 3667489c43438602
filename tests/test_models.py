"""Tests for the sentiment models, using synthetic text."""

import json
from collections import Counter
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers, processors
from tokenizers.models import WordLevel

from chatpulse import shipping
from chatpulse.models import LearnedModel, LexiconModel, PythonModel, RandomModel
from chatpulse.models.pretrained import OnnxClassifier
from chatpulse.models.slang import extend_lexicon
from chatpulse.plans.decider import start_decider
from chatpulse.plans.training import learn_slang, train_model
from chatpulse.queries import inputs, scoring
from chatpulse.queries.catalog import all_queries, sql_of
from chatpulse.queries.outputs import run_to_table
from chatpulse.sources.schemas import LEXICON, RECORD_ID
from chatpulse.sources.tables import read_table, stream_table
from chatpulse.sources.topics import FolderTopic
from chatpulse.streaming.sinks import await_queries
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    make_table_df,
    collect_rows,
)
from tests.made_up import append_parquet_file, message, make_record


def results(spark, model, texts):
    chat_df = make_table_df(
        spark, "chat_messages", [message(0, text) for text in texts]
    ).coalesce(1)
    scored_df = model.score(chat_df)
    assert scored_df.columns == [*chat_df.columns, "sentiment"]
    return collect_rows(scored_df.select("sentiment.*"))


def test_lexicon_model_sums_weights_of_whole_word_matches(spark, model):
    texts = [
        "GOOD, good!",
        "bad great awful",
        "goodness",
        "",
        None,
        "meh " * 5000 + "плохо",
    ]
    assert results(spark, model, texts) == [
        ("positive", round(5 / 7, 9)),
        ("negative", 0.6),
        ("neutral", round(1 / 3, 9)),
        ("neutral", round(1 / 3, 9)),
        (None, None),
        ("negative", 0.5),
    ]


def test_large_lexicon_matches_small_lexicon_in_batch_and_streaming(spark, data_dirs):
    lexicon_df = read_table(spark, data_dirs["awkward"], "sentiment_lexicon")
    padding_df = spark.range(100_001).selectExpr(
        "concat('unused', id) AS token", "1 AS weight"
    )
    large_model = LexiconModel(lexicon_df.unionByName(padding_df))
    chat_df = read_table(spark, data_dirs["awkward"], "chat_messages")
    stream_df = stream_table(spark, data_dirs["awkward"], "chat_messages")

    columns = ("message_id", "content", "sentiment.*")
    expected = collect_rows(LexiconModel(lexicon_df).score(chat_df).select(*columns))
    for scored_df in (
        large_model.score(chat_df),
        run_to_table(large_model.score(stream_df), "scored"),
    ):
        assert_rows_equal(collect_rows(scored_df.select(*columns)), expected)


@pytest.mark.parametrize(
    "name",
    ["chat_decisions_restart", "stream_chatter_sessions", "stream_collect_and_decide"],
)
def test_streaming_query_matches_sql_when_executors_load_lexicon(
    spark, data_dirs, monkeypatch, name
):
    monkeypatch.setattr(inputs, "LexiconModel", partial(LexiconModel, inline_limit=2))
    query = all_queries()[name]
    data_dir = data_dirs["awkward"]
    assert_matches_sql(query(spark, data_dir), data_dir, sql_of(query))


def test_ship_folder_copies_local_directory_to_executors(spark, tmp_path, monkeypatch):
    (tmp_path / "weights").write_text("made up")
    monkeypatch.setattr(shipping, "is_local", lambda _: False)
    resolve_path = shipping.ship_folder(spark, str(tmp_path))
    rdd = spark.sparkContext.parallelize([0], 1)
    executor_dir, text = rdd.map(
        lambda _: (resolve_path(), Path(resolve_path(), "weights").read_text())
    ).first()
    assert executor_dir != str(tmp_path) and text == "made up"


def test_slang_is_learned_from_distinct_messages_not_duplicates(spark):
    fillers = ["z" * length for length in range(1, 31)]
    texts = [
        f"{phrase} the {filler}"
        for phrase in ("good POG", "awful sadge")
        for filler in fillers
    ]
    messages = [
        message(0, text) for text in (*texts, *["great pasta"] * 500, "unknown", None)
    ]
    lexicon_df = spark.createDataFrame(
        [("good", 2), ("great", 3), ("awful", -3), ("z", 0)], LEXICON
    )
    extended_rows = collect_rows(
        extend_lexicon(lexicon_df, make_table_df(spark, "chat_messages", messages))
    )
    seed_rows = [(*row, False) for row in collect_rows(lexicon_df)]
    assert_rows_equal(
        extended_rows, [*seed_rows, ("pog", 3, True), ("sadge", -3, True)]
    )
    assert_rows_equal(
        collect_rows(
            extend_lexicon(lexicon_df, make_table_df(spark, "chat_messages", []))
        ),
        seed_rows,
    )


@pytest.mark.parametrize(("size", "gain"), [("sf0.01", -0.005), ("sf0.1", 0.015)])
def test_learned_slang_meets_minimum_accuracy_gain(
    spark, data_dirs, tmp_path, size, gain
):
    lexicon_df = read_table(spark, data_dirs[size], "sentiment_lexicon")
    examples_df = read_table(spark, data_dirs[size], "labelled_messages")
    messages_df = inputs.messages(spark, data_dirs[size])
    accuracy = learn_slang(lexicon_df, messages_df, examples_df, str(tmp_path)).accuracy
    assert accuracy["extended"] - accuracy["supplied"] >= gain


def test_random_labels_are_uniform_and_deterministic_per_record(spark, data_dirs):
    labels = collect_rows(scoring.label_random(spark, data_dirs["sf0.01"]))
    counts = Counter(label for *_, label in labels)
    assert set(counts) == {"positive", "negative", "neutral"}
    assert all(
        abs(count - len(labels) / 3) <= 3 * len(labels) ** 0.5
        for count in counts.values()
    )

    records_df = read_table(spark, data_dirs["sf0.01"], "message_topic")
    subset_df = records_df.filter(F.col("partition_no") == 0).repartition(7)
    assert set(
        collect_rows(RandomModel().label(subset_df), *RECORD_ID, "sentiment")
    ) < set(labels)
    assert set(
        collect_rows(RandomModel(seed=1).label(subset_df), *RECORD_ID, "sentiment")
    ) - set(labels)


def test_python_model_receives_bounded_batches_without_nulls_or_duplicates(spark):
    def classify(texts):
        assert len(texts) == len(set(texts)) <= 2
        return [{"label": text.upper(), "score": len(text)} for text in texts]

    model = PythonModel(lambda: classify, batch_size=2)
    expected = [("CCC", 3), ("A", 1), (None, None), ("A", 1), ("", 0)]
    assert results(spark, model, ["ccc", "a", None, "a", ""]) == expected


def test_streaming_vote_supports_custom_model_labels(spark, tmp_path):
    model = PythonModel.per_text(
        lambda text: [{"label": text.upper()}, {"label": "ignored"}]
    )
    texts = [(1, "joy"), (2, "rage"), (3, "joy"), (70, "rage")]
    records = [
        make_record(offset, seconds, text)
        for offset, (seconds, text) in enumerate(texts)
    ]
    source = FolderTopic(append_parquet_file(tmp_path / "in", "message_topic", records))
    output = FolderTopic(str(tmp_path / "out"))
    await_queries(
        start_decider(spark, source, output, str(tmp_path / "checkpoint"), model)
    )
    assert collect_rows(spark.read.parquet(output.path), "avg_sentiment", "votes") == [
        ("JOY", 2)
    ]


def test_onnx_classifier_chunks_long_text_without_truncation(tmp_path, monkeypatch):
    tokenizer = Tokenizer(
        WordLevel({"[UNK]": 0, "good": 1, "bad": 2, "[CLS]": 3}, "[UNK]")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.post_processor = processors.TemplateProcessing(
        "[CLS] $A", None, [("[CLS]", 3)]
    )
    tokenizer.enable_truncation(2)
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    (tmp_path / "config.json").write_text(
        json.dumps({"id2label": {0: "nice", 1: "nasty"}})
    )
    chunks = []

    def fake_run(_, inputs):
        token_ids = inputs["input_ids"]
        chunks.extend(token_ids.tolist())
        return [
            np.stack(
                [(token_ids == 1).sum(axis=1), (token_ids == 2).sum(axis=1)], axis=1
            )
        ]

    input_specs = [SimpleNamespace(name="input_ids")]
    fake_session = SimpleNamespace(get_inputs=lambda: input_specs, run=fake_run)
    monkeypatch.setattr("onnxruntime.InferenceSession", lambda *_: fake_session)
    classifier = OnnxClassifier(str(tmp_path), max_tokens=4, batch_size=2)

    predictions = classifier(["good " * 3 + "bad " * 7, "good", ""])
    assert [prediction["label"] for prediction in predictions] == [
        "nasty",
        "nice",
        "nice",
    ]
    assert predictions[2]["score"] == 0.5
    assert all(chunk[0] == 3 and len(chunk) <= 4 for chunk in chunks)
    assert sum(chunk.count(2) for chunk in chunks) == 7


@pytest.mark.parametrize(("size", "required"), [("sf0.01", 0.7), ("sf0.1", 0.8)])
def test_learned_model_meets_holdout_accuracy_threshold(
    spark, data_dirs, size, required
):
    predictions = collect_rows(scoring.train_sentiment_model(spark, data_dirs[size]))
    correct_count = sum(
        true_label == predicted for _, true_label, predicted, _ in predictions
    )
    assert correct_count >= required * len(predictions) > 0
    assert all(1 / 3 - 1e-9 <= score <= 1 for *_, score in predictions)


def test_learned_model_handles_negation_without_holdout_leakage(spark, tmp_path):
    train_labels = {
        "good": "positive",
        "not good": "negative",
        "bad": "negative",
        "not bad": "positive",
    }
    rows = [(text, label, False) for text, label in train_labels.items()] * 20
    rows += [("good", "neutral", True)] * 500 + [
        (None, "neutral", False),
        ("x", "unsure", True),
    ]
    examples_df = spark.createDataFrame(
        rows, "content STRING, sentiment STRING, held_out BOOLEAN"
    )
    training = train_model(examples_df, str(tmp_path / "training"))

    assert (training.predictions.count(), training.accuracy) == (500, 0)
    labels = [
        label
        for label, _ in results(
            spark, training.model, [*train_labels, "", "unseen", None]
        )
    ]
    assert labels[:4] == list(train_labels.values())
    assert [label is None for label in labels[4:]] == [False, False, True]


def test_empty_training_set_yields_uniform_probabilities(spark):
    model = LearnedModel.train(make_table_df(spark, "labelled_messages", []))
    assert results(spark, model, ["good"]) == [("positive", round(1 / 3, 9))]


def test_learned_model_keeps_single_occurrence_tokens(spark):
    train_labels = {"rare": "negative", "odd": "neutral"}
    rows = [
        {"content": text, "sentiment": label} for text, label in train_labels.items()
    ]
    model = LearnedModel.train(make_table_df(spark, "labelled_messages", rows))
    assert [label for label, _ in results(spark, model, ["rare", "odd"])] == [
        "negative",
        "neutral",
    ]
