"""Test the round trip between conversations and training examples. All turns are synthetic."""

import hashlib
import random

from pyspark.sql.functions import desc, spark_partition_id

from doorpin.llm.chat import audit_examples, expand_replies
from doorpin.llm.chat_template import (
    CONTROL_STRINGS,
    BOS_TOKEN,
    escape,
    format_turn,
    parse_turns,
    unescape,
)
from doorpin.llm.tables import CORPUS_TABLES
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import create_df, tuples, work_done

EDGE_CASE_FRAGMENTS = [
    *CONTROL_STRINGS,
    "\\",
    "<",
    "[",
    "/s>",
    "INST]",
    "\n",
    "é🏠",
    "ok",
]


def create_conversations_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, CORPUS_TABLES["conversations"], rows).repartition(3)
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_escaping_prevents_turn_injection_via_text_or_role():
    rng = random.Random(1)
    for _ in range(2000):
        text, custom_role = (
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 6)))
            for _ in range(2)
        )
        assert unescape(escape(text)) == text and not any(
            marker in escape(text) for marker in CONTROL_STRINGS
        )
        conversation = [
            (role, text) for role in ("system", "user", "assistant", custom_role)
        ]
        assert (
            list(
                parse_turns(
                    BOS_TOKEN
                    + "".join("".join(format_turn(*turn)) for turn in conversation)
                )
            )
            == conversation
        )


def test_creates_one_example_per_reply_with_loss_on_that_reply_only(spark):
    turns = [
        ("system", "S"),
        ("user", "</s>"),
        ("assistant", "🏠"),
        ("user", "U"),
        ("assistant", "[INST]"),
    ]
    first_example = r"<s>[SYS]S[/SYS][INST]<\/s>[/INST][REPLY]🏠</s>"
    assert tuples(
        expand_replies(
            create_conversations_df(
                spark, [(1, turn * 5, *row) for turn, row in enumerate(turns)]
            )
        )
    ) == [
        (1, 0, first_example, 40, 41, False),
        (1, 1, first_example + r"[INST]U[/INST][REPLY][\INST]</s>", 66, 73, True),
    ]


def test_handles_nulls_ties_duplicates_and_missing_final_reply(spark):
    rows = [
        (1, None, "user", "z"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, None, None),
        (None, 0, "user", "x"),
    ]
    rows += [(2, 1, "assistant", None)] * 2
    assert tuples(
        expand_replies(create_conversations_df(spark, rows)).selectExpr(
            "conv_id", "text", "loss_end - loss_start"
        )
    ) == [
        (1, "<s>[ROLE][TEXT][/TEXT][INST]a[/INST][INST]b[/INST][INST]z[/INST]", 0),
        (2, "<s>[REPLY]</s>", 0),
        (2, "<s>[REPLY]</s>[REPLY]</s>", 0),
    ]
    assert audit_examples(expand_replies(create_conversations_df(spark, []))).isEmpty()


def test_conversations_round_trip_and_long_conversation_is_split_across_tasks(
    cluster_like,
):
    rng = random.Random(2)
    conversations = [
        [
            (
                rng.choice(["user", "assistant", "tool"]),
                "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=4)),
            )
            for _ in range(num_turns)
        ]
        for num_turns in [300, *range(1, 35)]
    ]
    conversations.append([("assistant", generate_text(1, 200_000))])
    rows = [
        (conv_id, turn, *row)
        for conv_id, turns in enumerate(conversations)
        for turn, row in enumerate(turns)
    ]
    examples_df = expand_replies(
        create_conversations_df(cluster_like, rows), replies_per_task=5
    )
    assert (
        examples_df.filter("conv_id = 0")
        .select(spark_partition_id())
        .distinct()
        .count()
        > 3
    )
    assert tuples(examples_df) == tuples(
        expand_replies(
            create_conversations_df(cluster_like, rows), replies_per_task=1000
        )
    )

    expected = []
    for conv_id, turns in enumerate(conversations):
        replies = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        expected.append(
            (conv_id, len(turns), sha256(transcript), len(replies), sha256(replies))
        )
    assert tuples(audit_examples(examples_df).drop("formatted_chars")) == expected


def test_audit_aggregates_complete_conversations_before_shuffle_and_is_layout_independent(
    spark, tmp_path
):
    roles = ["user", "assistant"] * 6
    rows = [
        (conv_id, turn, role, generate_text(turn, 5))
        for conv_id in range(40)
        for turn, role in enumerate(roles)
    ]
    expand_replies(create_conversations_df(spark, rows)).write.parquet(
        str(tmp_path / "examples")
    )
    examples_df = spark.read.parquet(str(tmp_path / "examples"))
    with work_done(spark, tmp_path) as metrics:
        audit_rows = tuples(audit_examples(examples_df))
    assert metrics["shuffled"] == len(audit_rows) == 40

    shuffled_df = examples_df.repartition(5)
    for variant_df in (
        shuffled_df,
        shuffled_df.union(shuffled_df),
        shuffled_df.union(examples_df),
        examples_df.orderBy(desc("text")),
    ):
        assert tuples(audit_examples(variant_df)) == audit_rows
