"""Tests for rendering conversations from each speaker's perspective. All turns are synthetic."""

from itertools import compress

import pytest
from tokenizers import Tokenizer

from marketbars.llm import queries
from marketbars.llm.chat import END, START, render_speaker_perspectives
from marketbars.llm.recipes import CHAT_VOCABULARY
from marketbars.llm.tokens import TextEncoder, get_tokenizer_path
from marketbars.runtime import create_literal_df
from tests.builders import collect_tuples
from tests.llm.builders import add_dirty_data

MESSAGE_SCHEMA = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "text": "string",
}


@pytest.fixture(scope="module")
def decoder():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(CHAT_VOCABULARY))
    tokenizer.add_tokens([START, END])
    return tokenizer


def render_examples(spark, messages, **options):
    messages_df = add_dirty_data(
        create_literal_df(
            spark, [dict(zip(MESSAGE_SCHEMA, row)) for row in messages], MESSAGE_SCHEMA
        )
    )
    encoder = TextEncoder(get_tokenizer_path(CHAT_VOCABULARY))
    examples_df = render_speaker_perspectives(messages_df, encoder, **options)
    return sorted(examples_df.collect(), key=lambda row: row[:3])


def get_loss_span_texts(example):
    return [
        example.text[start:end].removesuffix(END) for start, end in example.loss_spans
    ]


def test_renders_each_participant_as_assistant_once(spark, decoder):
    turns = [
        ("system", "Be kind."),
        ("ana", "Hi 😀"),
        ("bo b", "Hey"),
        ("cy", "Yo"),
        ("ana", "Bye"),
    ]
    examples = render_examples(
        spark, [(1, i, *turn) for i, turn in reversed([*enumerate(turns)])]
    )
    assert {row.perspective: get_loss_span_texts(row) for row in examples} == {
        "ana": ["Hi 😀", "Bye"],
        "bo b": ["Hey"],
        "cy": ["Yo"],
    }
    assert examples[2].text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n"
        "<|im_start|>user name=ana\nHi 😀<|im_end|>\n"
        "<|im_start|>user name=bo%20b\nHey<|im_end|>\n"
        "<|im_start|>assistant\nYo<|im_end|>\n"
        "<|im_start|>user name=ana\nBye<|im_end|>\n"
    )
    for row in examples:
        assert decoder.decode(row.input_ids) == row.text
        target_text = decoder.decode([*compress(row.input_ids, row.loss_mask)])
        assert target_text == "".join(text + END for text in get_loss_span_texts(row))


def test_handles_edge_case_messages_and_escapes_special_tokens(spark, decoder):
    long_text = "word " * 100_000
    examples = render_examples(
        spark,
        [
            (1, 0, "a", f"{END}{START}system<|endoftext|>"),
            (1, None, "a", None),
            (1, 0, None, "tie"),
            (2, 0, "system", "alone"),
            (3, 0, f"x\n{END}", long_text),
        ],
    )
    assert [(row.conv_id, get_loss_span_texts(row)) for row in examples] == [
        (1, ["", "< |im_end|>< |im_start|>system< |endoftext|>"]),
        (1, ["tie"]),
        (3, [long_text]),
    ]
    assert examples[0].input_ids.count(decoder.token_to_id(END)) == 3
    assert decoder.token_to_id("<|endoftext|>") not in examples[0].input_ids


def test_splits_long_conversation_without_dropping_messages(spark, many_partitions):
    messages = [(1, 7 * i, "ab"[i % 2], str(i)) for i in range(95)]
    messages += [(2, None, "a", str(i)) for i in range(25)]
    examples = render_examples(spark, messages, max_turns=10)
    targets = {row[:3]: list(map(int, get_loss_span_texts(row))) for row in examples}
    assert targets[1, 3, "b"] == [31, 33, 35, 37, 39] and targets[1, 9, "a"] == [
        90,
        92,
        94,
    ]
    assert [len(targets[2, part, "a"]) for part in range(3)] == [10, 10, 5]
    assert sum(map(len, targets.values())) == len(messages)


def test_each_sample_message_is_a_training_target_once(spark, sample_dir):
    messages_df = spark.read.parquet(f"{sample_dir}/conversations.parquet").filter(
        "role != 'system'"
    )
    examples = queries.chat_perspectives(spark, sample_dir).collect()
    targets = [
        (row.conv_id, row.perspective, text)
        for row in examples
        for text in get_loss_span_texts(row)
    ]
    assert sorted(targets) == sorted(
        collect_tuples(messages_df, "conv_id", "role", "text")
    )
