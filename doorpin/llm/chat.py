"""Expand conversations into training examples: one per assistant reply, with all earlier turns as context."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    ceil,
    col,
    count,
    explode,
    expr,
    length,
    lit,
    sequence,
    when,
)

from doorpin.llm import chat_template
from doorpin.llm.tasks import map_rows, text_or_empty
from doorpin.operators.joins import lookup, repartition_for_parallelism
from doorpin.sources.scratch import materialize

_EXAMPLES_SCHEMA = "conv_id bigint, example int, text string, loss_start int, loss_end int, is_last boolean"
_TOTALS_SCHEMA = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
_PARTIAL_AUDIT_SCHEMA = f"conv_id bigint, example int, chars int, trainable string, whole string, totals struct<{_TOTALS_SCHEMA}>"


def expand_replies(turns: DataFrame, replies_per_task: int = 64) -> DataFrame:
    """Build a training example for every assistant row in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    An example's ``text`` is the conversation through the end of that reply, formatted with ``chat_template``. The
    loss mask covers only the reply text: the code points in ``[loss_start, loss_end)``. ``example`` is a 0-based
    index, and the example flagged ``is_last`` contains every turn. To preserve trailing turns, a conversation that
    does not end in a reply gets a final example with an empty loss mask, which a trainer can filter out.

    Turns are sorted by ``turn`` (nulls last), then by role and text. A null role or text is treated as empty, and
    duplicate rows count as separate turns. Rows with a null ``conv_id`` are dropped. Extra columns are ignored,
    and empty input produces empty output.

    Output size is quadratic in conversation length, so the examples of a long conversation are sharded round-robin,
    with up to ``replies_per_task`` replies per shard. Each task streams its sorted turns and keeps only the
    accumulated context in memory.
    """
    message_columns = [text_or_empty(name).alias(name) for name in ("role", "text")]
    turns = turns.filter("conv_id IS NOT NULL").select(
        col("conv_id").cast("bigint"), "turn", *message_columns
    )
    long_conversations = (
        turns.filter("role = 'assistant'")
        .groupBy("conv_id")
        .agg(ceil(count("*") / replies_per_task).alias("shares"))
        .filter("shares > 1")
    )
    replicated_turns = (
        lookup(turns, materialize(long_conversations), "conv_id")
        .fillna(1, "shares")
        .withColumn("share", explode(sequence(lit(0), col("shares") - 1)))
    )
    sort_keys = "conv_id", "share", asc_nulls_last("turn"), "role", "text"
    sorted_turns = repartition_for_parallelism(
        replicated_turns, "conv_id", "share"
    ).sortWithinPartitions(*sort_keys)
    return map_rows(sorted_turns.drop("turn"), _expand_conversations, _EXAMPLES_SCHEMA)


def audit_examples(examples: DataFrame) -> DataFrame:
    """Compute per-conversation counts and checksums from the examples, for reconciliation with the source.

    ``n_turns`` and ``turns_sha256`` come from parsing the last example; the hash covers each turn's role and text,
    both newline-terminated. ``loss_chars`` and ``loss_sha256`` cover the unescaped text under all loss masks, in
    order, and ``formatted_chars`` is the total length of all examples. Duplicate examples are counted once.

    Conversations whose examples are contiguous and in order (the common case) are aggregated before the shuffle.
    For the rest, the only text shuffled is the replies and the last example.
    """
    projected = examples.select(
        "conv_id",
        "example",
        length("text").alias("chars"),
        expr("substring(text, loss_start + 1, loss_end - loss_start)").alias(
            "trainable"
        ),
        when(col("is_last"), col("text")).otherwise("").alias("whole"),
    )
    partial_audits = map_rows(
        projected, _audit_in_place, _PARTIAL_AUDIT_SCHEMA
    ).repartition("conv_id")
    sorted_audits = partial_audits.sortWithinPartitions(
        "conv_id", asc_nulls_first("example")
    )
    return map_rows(sorted_audits, _audit_gathered, f"conv_id bigint, {_TOTALS_SCHEMA}")


def _expand_conversations(turns: Iterator[dict]) -> Iterator[dict]:
    for (conv_id, shard_index, shard_count), conversation in groupby(
        turns, itemgetter("conv_id", "share", "shares")
    ):
        context = [chat_template.BOS_TOKEN]
        context_length = len(chat_template.BOS_TOKEN)
        example_index = 0
        turn = next(conversation)
        while turn:
            prefix, text, suffix = parts = chat_template.format_turn(
                turn["role"], turn["text"]
            )
            context += parts
            context_length += len(prefix) + len(text) + len(suffix)
            is_reply = turn["role"] == "assistant"
            turn = next(conversation, None)
            if (is_reply or not turn) and example_index % shard_count == shard_index:
                loss_end = context_length - len(suffix)
                yield {
                    "conv_id": conv_id,
                    "example": example_index,
                    "text": "".join(context),
                    "loss_start": loss_end - len(text) if is_reply else loss_end,
                    "loss_end": loss_end,
                    "is_last": not turn,
                }
            example_index += is_reply


def _audit_in_place(examples: Iterator[dict]) -> Iterator[dict]:
    """Yield ``totals`` for each contiguous run of examples that forms a full conversation; pass other rows through."""
    for conv_id, group in groupby(examples, itemgetter("conv_id")):
        buffer = []
        for example in group:
            buffer.append(example)
            if example["example"] != len(buffer) - 1:
                yield from buffer
                buffer = []
            elif example["whole"]:
                yield {"conv_id": conv_id, "totals": _compute_totals(buffer)}
                buffer = []
        yield from buffer


def _audit_gathered(rows: Iterator[dict]) -> Iterator[dict]:
    for conv_id, conversation in groupby(rows, itemgetter("conv_id")):
        first_row = next(conversation)
        yield {"conv_id": conv_id} | (
            first_row["totals"] or _compute_totals(chain([first_row], conversation))
        )


def _compute_totals(examples: Iterable[dict]) -> dict:
    totals = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    for _, duplicates in groupby(examples, itemgetter("example")):
        example = next(duplicates)
        loss_text = chat_template.unescape(example["trainable"])
        loss_hash.update(loss_text.encode())
        totals["loss_chars"] += len(loss_text)
        totals["formatted_chars"] += example["chars"]
        for role, text in chat_template.parse_turns(example["whole"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            totals["n_turns"] += 1
    return totals | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
