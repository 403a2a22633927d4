"""Tests for chat examples and their loss masks. All conversations are synthetic."""

import hashlib
from collections import defaultdict
from random import Random

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from settlebook.llm import chat
from settlebook.llm.chat import ChatTemplate, audit_examples, expand_replies
from tests.support.rows import collect_sorted_tuples

TRICKY_FRAGMENTS = [
    "</s>",
    "<s>",
    "[INST]",
    "[/INST]",
    "␛",
    "␛2;",
    "0;",
    "<",
    "/s>",
    "\n",
    "\\",
    "é😀",
    "",
]


def make_turns(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return df.withColumn("part", lit("clash"))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected_round_trip_row(conv_id, turns):
    replies = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    return conv_id, len(turns), sha256(transcript), len(replies), sha256(replies)


def test_expands_each_reply_with_previous_turns_as_context(spark):
    turns = [
        ("user", "hi"),
        ("assistant", "é😀"),
        ("user", "</s>"),
        ("assistant", "no"),
    ]
    turns.append(("user", "?"))
    examples = expand_replies(
        make_turns(spark, [(1, n, *turn) for n, turn in enumerate(turns)][::-1])
    )
    first = "<s>user\nhi</s><s>assistant\né😀</s>"
    second = first + "<s>user\n␛2;</s><s>assistant\nno</s>"
    assert [
        (row.text, row.text[row.loss_start : row.loss_end], row.has_reply, row.is_last)
        for row in examples.orderBy("n_turns").collect()
    ] == [
        (first, "é😀", True, False),
        (second, "no", True, False),
        (second + "<s>user\n?</s>", "", False, True),
    ]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|start|>", "[/INST]", ())]
)
def test_round_trip_preserves_arbitrary_roles_and_texts(spark, template):
    rng = Random(1)

    def make_tricky_text():
        return "".join(rng.choices(TRICKY_FRAGMENTS, k=rng.randrange(5)))

    conversations = [
        [
            (rng.choice(["assistant", make_tricky_text()]), make_tricky_text())
            for _ in range(rng.randint(1, 6))
        ]
        for _ in range(200)
    ]
    conversations.append([("assistant", "long " * 200_000)])
    rows = [
        (c, n, *turn)
        for c, turns in enumerate(conversations)
        for n, turn in enumerate(turns)
    ]
    audit = audit_examples(expand_replies(make_turns(spark, rows), template), template)
    expected = [
        expected_round_trip_row(conv_id, turns)
        for conv_id, turns in enumerate(conversations)
    ]
    assert collect_sorted_tuples(audit.drop("formatted_chars")) == expected


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    rows = [
        (None, "assistant", "z"),
        (0, "user", "b"),
        (0, "user", "a"),
        (0, "user", "a"),
    ]
    rows += [(1, None, None)]
    audit = audit_examples(
        expand_replies(make_turns(spark, [(None, *row) for row in rows]))
    )
    ordered_turns = [
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("", ""),
        ("assistant", "z"),
    ]
    assert collect_sorted_tuples(audit.drop("formatted_chars")) == [
        expected_round_trip_row(None, ordered_turns)
    ]
    assert audit_examples(expand_replies(make_turns(spark, []))).isEmpty()


def reassemble_examples(examples):
    texts = defaultdict(str)
    loss_texts = defaultdict(str)
    for row in examples.orderBy("part").collect():
        example_key = row.conv_id, row.n_turns, row.is_last, row.has_reply
        texts[example_key] += row.text
        loss_texts[example_key] += row.text[row.loss_start : row.loss_end]
    return texts, loss_texts


def test_chunking_long_conversations_preserves_examples(
    spark, as_if_large, monkeypatch
):
    turns_df = make_turns(
        spark,
        [
            (conv_id, n, ("user", "assistant")[n % 2], f"turn {n}")
            for conv_id, length in {1: 101, 2: 14, 3: 7, None: 8}.items()
            for n in range(length)
        ],
    )
    unchunked = expand_replies(turns_df)
    monkeypatch.setattr(chat, "TURNS_PER_PART", 7)
    chunked = expand_replies(turns_df)
    assert (
        max(text.count("</s>") for (text,) in collect_sorted_tuples(chunked, "text"))
        == 7
    )
    assert (
        chunked.where("conv_id = 1").select(spark_partition_id()).distinct().count() > 4
    )
    assert reassemble_examples(chunked) == reassemble_examples(unchunked)
    assert collect_sorted_tuples(audit_examples(chunked)) == collect_sorted_tuples(
        audit_examples(unchunked)
    )


def test_rejects_special_tokens_that_could_overlap():
    with pytest.raises(ValueError, match="###"):
        ChatTemplate(turn_end="###")
