"""Format conversations of text, images, audio and documents as training examples."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from chatpulse.llm.bpe import BpeEncoder, shared_encoder
from chatpulse.llm.chat_template import TurnFormatter, TokenCosts, parse_turns, unescape
from chatpulse.llm.documents import sanitized_text
from chatpulse.shipping import ship_library

#: Schema of a turn's content. ``kind`` (text, image, audio or document) selects which fields apply.
PARTS_SCHEMA = (
    "array<struct<kind: string, text: string, uri: string,"
    " width: int, height: int, seconds: double, pages: int>>"
)

_BATCH_CHARACTERS = 2 << 20
_SPAN_FIELDS = {"start": pa.int64(), "end": pa.int64()}
_ATTACHMENT_FIELDS = {
    "kind": pa.string(),
    "uri": pa.string(),
    "tokens": pa.int64(),
    **_SPAN_FIELDS,
}
_EXAMPLE_SCHEMA = pa.schema(
    dict.fromkeys(("conv_id", "section", "part", "n_turns"), pa.int64())
    | {"text": pa.string(), "loss_spans": pa.list_(pa.struct(_SPAN_FIELDS))}
    | {"attachments": pa.list_(pa.struct(_ATTACHMENT_FIELDS)), "n_tokens": pa.int64()}
)
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_attachments": pa.int64(),
        "n_tokens": pa.int64(),
    }
)


def text_parts(text: Column | str) -> Column:
    """Wrap a plain-text turn in an array that matches ``PARTS_SCHEMA``."""
    return F.array(
        F.struct(F.lit("text"), sanitized_text(text), *[F.lit(None)] * 5)
    ).cast(PARTS_SCHEMA)


def format_conversations(
    turns: DataFrame,
    tokenizer_path: str | None = None,
    costs: TokenCosts = TokenCosts(),
    section_turns: int = 128,
    example_characters: int = 1 << 20,
) -> DataFrame:
    """Apply ``chat_template`` to rows of ``conv_id``, ``turn``, ``role`` and ``parts``.

    A conversation normally produces one example. A long one is split into rows ordered by
    ``section`` (nulls last) and ``part``: each section spans ``section_turns`` turn numbers and is
    partitioned separately, and a new part begins after a turn reaches ``example_characters``.

    ``loss_spans`` marks the assistant's text, and ``attachments`` lists the placeholders with their
    URIs and token counts; both use code point offsets into ``text``. ``n_tokens`` is the example's
    length once its placeholders are expanded.

    Each row is a turn; duplicates are kept. Turn numbers sort nulls last, with ties broken by role
    and content. A null role or content is treated as empty, null ids form one conversation, and a
    part of an unknown kind is attached as a file.
    """
    get_encoder = shared_encoder(turns.sparkSession, tokenizer_path)

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples, num_characters = [], 0
        for example in _build_examples(_iter_rows(batches), costs, example_characters):
            examples.append(example)
            num_characters += len(example["text"])
            if num_characters >= _BATCH_CHARACTERS:
                yield _with_token_counts(examples, get_encoder())
                examples, num_characters = [], 0
        if examples:
            yield _with_token_counts(examples, get_encoder())

    section = F.expr(f"turn div {section_turns:d}").alias("section")
    sort_columns = map(F.asc_nulls_last, ("conv_id", "turn", "role", "parts"))
    return (
        turns.select("conv_id", section, "turn", "role", "parts")
        .repartition("conv_id", "section")
        .sortWithinPartitions(*sort_columns)
        .mapInArrow(format_partition, from_arrow_schema(_EXAMPLE_SCHEMA))
    )


def digest_conversations(examples: DataFrame) -> DataFrame:
    """Parse formatted examples into one row of counts and digests per conversation.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_sha256``
    and ``loss_chars`` cover the unescaped text under the loss mask. Compare them with the source to
    verify that formatting was lossless. Hashing is sequential, so a conversation's examples are
    streamed through a single task, one at a time.
    """
    ship_library(examples.sparkSession)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests = (
            _digest(*group)
            for group in groupby(_iter_rows(batches), itemgetter("conv_id"))
        )
        while rows := list(islice(digests, 10_000)):
            yield pa.RecordBatch.from_pylist(rows, _DIGEST_SCHEMA)

    sort_columns = map(F.asc_nulls_last, ("conv_id", "section", "part"))
    sorted_examples = examples.repartition("conv_id").sortWithinPartitions(
        *sort_columns
    )
    return sorted_examples.mapInArrow(
        digest_partition, from_arrow_schema(_DIGEST_SCHEMA)
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch[start : start + 256].to_pylist()


def _build_examples(
    turns: Iterable[dict], costs: TokenCosts, max_characters: int
) -> Iterator[dict]:
    for (conv_id, section), rows in groupby(turns, itemgetter("conv_id", "section")):
        for part, first_row in enumerate(rows):
            formatter, row = TurnFormatter(costs), first_row
            while row:
                formatter.visit_turn(row["role"], row["parts"])
                row = formatter.length < max_characters and next(rows, None)
            yield {
                "conv_id": conv_id,
                "section": section,
                "part": part,
                "n_turns": formatter.turns,
                "text": formatter.text(),
                "loss_spans": formatter.loss_spans,
                "attachments": formatter.attachments,
            }


def _with_token_counts(examples: list[dict], encoder: BpeEncoder) -> pa.RecordBatch:
    """Set ``n_tokens`` to the text tokens between placeholders plus the attachment tokens."""
    segments, parent_examples = [], []
    for example in examples:
        attachments = example["attachments"]
        example["n_tokens"] = sum(a["tokens"] for a in attachments)
        starts, ends = [0, *(a["end"] for a in attachments)], [
            a["start"] for a in attachments
        ]
        segments += [
            example["text"][start:end] for start, end in zip(starts, [*ends, None])
        ]
        parent_examples += [example] * len(starts)
    for example, num_tokens in zip(
        parent_examples, encoder.encode(pa.array(segments, pa.string())).lengths()
    ):
        example["n_tokens"] += int(num_tokens)
    return pa.RecordBatch.from_pylist(examples, _EXAMPLE_SCHEMA)


def _digest(conv_id: int | None, examples: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    row = dict.fromkeys(_DIGEST_SCHEMA.names, 0)
    for example in examples:
        for role, text in parse_turns(example["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            row["n_turns"] += 1
        for span in example["loss_spans"]:
            text = unescape(example["text"][span["start"] : span["end"]])
            loss_hash.update(text.encode())
            row["loss_chars"] += len(text)
        row["formatted_chars"] += len(example["text"])
        row["n_attachments"] += len(example["attachments"])
        row["n_tokens"] += example["n_tokens"]
    digests = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return row | digests | {"conv_id": conv_id}
