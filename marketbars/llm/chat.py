"""Render multi-party conversations as training examples, one per participant's perspective.

In a participant's example, their own messages take the assistant role and contribute to the loss.
Other participants are rendered as named users, and system messages keep the system role:

    <|im_start|>user name=ana
    Shall we start?<|im_end|>
    <|im_start|>assistant
    Yes.<|im_end|>
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import starmap
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.llm.batches import (
    Columns,
    broadcast_with_cloudpickle,
    map_batch_slices,
    counts_to_offsets,
)
from marketbars.llm.tokens import TextEncoder
from marketbars.operators.joins import broadcast_if_small
from marketbars.operators.ordering import sort_into_slices, with_lag_and_lead
from marketbars.runtime import materialize

START, END = "<|im_start|>", "<|im_end|>"
SYSTEM, UNKNOWN_SPEAKER = "system", "unknown"

_EXAMPLE_SCHEMA = {
    "conv_id": "long",
    "part": "long",
    "perspective": "string",
    "text": "string",
    "loss_spans": "array<struct<begin: int, end: int>>",
    "input_ids": "array<int>",
    "loss_mask": "array<boolean>",
}


def render_speaker_perspectives(
    messages: DataFrame,
    encoder: TextEncoder,
    speaker: str = "role",
    max_turns: int = 512,
) -> DataFrame:
    """Render each conversation once per participant, identified by the ``speaker`` column.

    Returns ``conv_id``, ``part``, ``perspective``, ``text`` with its ``loss_spans`` in code points,
    and ``input_ids`` with their ``loss_mask``. The loss covers the participant's own messages and
    their end tokens. The start and end tokens use the first two IDs after the vocabulary. To
    prevent special token injection, ``<|`` is escaped as ``< |`` and names are percent-encoded.

    Messages are ordered by ``turn`` (nulls first), speaker and text hash, and duplicate rows are
    dropped. Conversations are split into a new ``part`` every ``max_turns`` messages, and each part
    is rendered once per speaker in it, excluding ``system``. Null speakers become ``unknown``, null
    text is treated as empty, and rows with a null ``conv_id`` are dropped. Empty input returns an
    empty result.
    """
    text = F.make_valid_utf8(F.coalesce("text", F.lit("")))
    cleaned = messages.filter(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"),
        "turn",
        F.coalesce(F.col(speaker).cast("string"), F.lit(UNKNOWN_SPEAKER)).alias(
            "speaker"
        ),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        F.replace(text, F.lit("<|"), F.lit("< |")).alias("text"),
    )
    cleaned = cleaned.select(
        "conv_id", F.struct("turn", "speaker", "digest").alias("place"), "text"
    )
    grouped = _assign_parts(cleaned, max_turns).groupBy("conv_id", "part")
    dialogues = grouped.agg(
        F.sort_array(F.collect_set(F.struct("place", "text"))).alias("turns")
    )
    render_input = dialogues.select(
        "conv_id",
        "part",
        F.col("turns.place.speaker"),
        F.col("turns.text").alias("text"),
    )
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _EXAMPLE_SCHEMA.items()
    )
    encoder_bc = broadcast_with_cloudpickle(messages.sparkSession, encoder.literal())
    return map_batch_slices(
        render_input, lambda batch: _render_examples(batch, encoder_bc.value), schema
    )


def _assign_parts(messages: DataFrame, max_turns: int) -> DataFrame:
    """Add the ``part`` column. Long conversations are ranked in slices, using only sort keys."""
    long_convs = messages.groupBy("conv_id").count().filter(F.col("count") > max_turns)
    long_convs = broadcast_if_small(materialize(long_convs.select("conv_id")))
    sort_keys = (
        messages.join(long_convs, "conv_id").select("conv_id", "place").distinct()
    )
    sliced = sort_into_slices(sort_keys, ["conv_id"], ["place"])
    parts = with_lag_and_lead(sliced, ["conv_id"], ["place"], F.col("conv_id")).select(
        "conv_id", "place", F.floor((F.col("position") - 1) / max_turns).alias("part")
    )
    overflow_parts = broadcast_if_small(materialize(parts.filter("part > 0")))
    return messages.join(overflow_parts, ["conv_id", "place"], "left").fillna(
        {"part": 0}
    )


@dataclass(frozen=True)
class _Fragment:
    text: str
    ids: np.ndarray


def _render_examples(dialogues: pa.RecordBatch, encoder: TextEncoder) -> Columns:
    """Render a batch of examples, tokenizing each message once for all perspectives."""
    start_id = encoder.tokenizer.get_vocab_size()

    def tokenize(texts: pa.Array) -> Iterator[tuple[str, np.ndarray]]:
        ids, offsets = encoder.encode(texts.cast(pa.large_binary()))
        return zip(texts.to_pylist(), np.split(ids.view(np.int32), offsets[1:-1]))

    def build_header(role: str, ids: np.ndarray) -> _Fragment:
        return _Fragment(START + role, np.insert(ids, 0, start_id))

    def build_body(text: str, ids: np.ndarray) -> _Fragment:
        return _Fragment(text + END, np.insert(ids, len(ids), start_id + 1))

    names = dialogues["speaker"].flatten().unique().to_pylist()
    roles = pa.array(
        f"{role}\n" for role in ["assistant", *map(_format_other_speaker_role, names)]
    )
    assistant_header, *other_headers = starmap(build_header, tokenize(roles))
    headers = dict(zip(names, other_headers))
    line_break = _Fragment(*next(tokenize(pa.array(["\n"]))))
    bodies = starmap(build_body, tokenize(dialogues["text"].flatten()))

    examples = []
    for conv_id, part, speakers in zip(
        *dialogues.drop_columns("text").to_pydict().values()
    ):
        messages = list(zip(speakers, bodies))
        for participant in sorted(set(speakers) - {SYSTEM}):
            fragments, loss_flags = [], []
            for name, body in messages:
                is_assistant = name == participant
                fragments += [
                    assistant_header if is_assistant else headers[name],
                    body,
                    line_break,
                ]
                loss_flags += [False, is_assistant, False]
            examples.append(
                (conv_id, part, participant, *_concat_fragments(fragments, loss_flags))
            )
    return {
        name: [row[i] for row in examples] for i, name in enumerate(_EXAMPLE_SCHEMA)
    }


def _format_other_speaker_role(speaker: str) -> str:
    return SYSTEM if speaker == SYSTEM else f"user name={quote(speaker, safe='')}"


def _concat_fragments(fragments: list[_Fragment], loss_flags: list[bool]) -> tuple:
    """Concatenate fragments into an example's text, loss spans, token IDs and loss mask."""
    offsets = counts_to_offsets([len(fragment.text) for fragment in fragments]).tolist()
    return (
        "".join(fragment.text for fragment in fragments),
        [(offsets[i], offsets[i + 1]) for i in np.flatnonzero(loss_flags)],
        np.concatenate([fragment.ids for fragment in fragments]),
        np.repeat(loss_flags, [len(fragment.ids) for fragment in fragments]),
    )
