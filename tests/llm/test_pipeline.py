"""Tests that each pipeline stage removes exactly the documents it is meant to filter out."""

import random

import pyarrow as pa
import pytest

import corpus_pipeline
from chatpulse.llm.tables import read_corpus_table
from chatpulse.session import ARROW_BATCH_BYTES
from chatpulse.sources.files import write_table
from tests.compare import collect_rows
from tests.llm.corpus import (
    INSULTS,
    assert_retained_docs,
    documents,
    generate_words,
    token_ids,
)


def make_pipeline_fixture():
    """Return a benchmark item and synthetic documents, keyed by the stage that drops or packs them."""
    rng = random.Random(1)

    def make_text(*extra_words):
        return " ".join([*generate_words(rng, 120), *extra_words])

    benchmark_item = make_text()
    long_text = " ".join(generate_words(rng, 20_000))
    clean_rows = [(doc_id, make_text()) for doc_id in range(100)] + [
        (100, long_text),
        (None, make_text()),
    ]
    return benchmark_item, {
        "quality": [
            (200, None),
            (201, ""),
            (202, make_text().upper().replace(" ", "!! ")),
        ],
        "toxicity": [
            (doc_id, make_text(*rng.choices(INSULTS, k=3)))
            for doc_id in range(300, 330)
        ],
        "near_dedup": [
            clean_rows[1],
            (400, clean_rows[2][1]),
            (401, long_text + " baba"),
        ],
        "decontamination": [(500, make_text(benchmark_item.replace(" ", " baba ", 5)))],
        "packing": clean_rows,
    }


def write_data(spark, data_dir, rows, labels, benchmark_items):
    tables = {
        "documents": documents(spark, rows, clashing=True),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame(
            benchmark_items, "item_id long, text string"
        ),
    }
    for name, table in tables.items():
        table.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_drops_expected_documents_and_packing_keeps_the_rest(
    spark, tmp_path
):
    benchmark_item, rows_by_stage = make_pipeline_fixture()
    labels = [
        (doc_id, 1, int(doc_id >= 300)) for doc_id in (*range(60), *range(300, 325))
    ]
    labels += [(None, 1, 1), (61, None, None), labels[0]]
    data_dir = write_data(
        spark, tmp_path, sum(rows_by_stage.values(), []), labels, [(1, benchmark_item)]
    )

    docs = source = read_corpus_table(spark, data_dir, "documents")
    for name, run_stage in corpus_pipeline.STAGES:
        docs = write_table(run_stage(spark, docs, data_dir), f"{data_dir}/{name}")
        stage_rows = rows_by_stage.pop(name)
        if rows_by_stage:
            assert_retained_docs(docs, source, sum(rows_by_stage.values(), []))
    token_counts = dict(collect_rows(docs.groupBy("doc_id").sum("length")))
    assert token_counts == {
        doc_id: len(token_ids(text)) + 1 for doc_id, text in stage_rows
    }


@pytest.mark.parametrize("rows", [[], [(None, None), (1, "")]], ids=len)
def test_empty_input_produces_empty_output(spark, tmp_path, rows):
    assert (
        corpus_pipeline.run(spark, write_data(spark, tmp_path, rows, [], [])).count()
        == 0
    )


@pytest.mark.parametrize("name", ["quality", "toxicity"])
def test_model_stages_limit_arrow_batch_size(spark, tmp_path, name):
    spark.conf.unset(ARROW_BATCH_BYTES)
    data_dir = write_data(spark, tmp_path, [], [], [])
    dict(corpus_pipeline.STAGES)[name](spark, documents(spark, []), data_dir)

    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    texts = spark.range(3000, numPartitions=1).selectExpr(
        "rpad(id, 10000, 'a') AS text"
    )
    batch_sizes = [
        size for (size,) in collect_rows(texts.mapInArrow(get_batch_sizes, "size long"))
    ]
    assert sum(batch_sizes) >= 30_000_000 and max(batch_sizes) < 9 << 20
