"""Build training texts from chat logs that contain multiple snapshots of each conversation.

A service that logs the full history with every request produces snapshots, each a prefix of the
next. Training on all of them would overweight the early turns, so only the longest are rendered.

The log has one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``. Turns are ordered by
turn number, nulls first, with ties broken by role and a hash of the text. Duplicate rows count
once. Null text is treated as empty and a null role as ``unknown``. Other columns are ignored, and
rows with a null ``conv_id`` are dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingflow.llm.columns import or_empty, hash128
from filingflow.llm.ordering import with_running_totals
from filingflow.llm.steps import stored_steps
from filingflow.storage.scratch import materialize

TURNS_PER_PART = 1024

_PART_KEY = ["conv_id", "part"]
_TURN_ORDER = ("turn", "role", "content")


@dataclass(frozen=True)
class ChatTemplate:
    """The delimiters around each turn's role and text, and the roles to train on."""

    before_role: str = "<|im_start|>"
    before_text: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_roles: tuple[str, ...] = ("assistant",)


def find_maximal_conversations(
    log: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return the ``conv_id`` of every conversation that is not a proper prefix of another.

    Identical conversations are deduplicated, keeping the smallest id. The comparison uses roles,
    texts and their order, not turn numbers. Each prefix gets a rolling 128-bit hash, and full
    conversations are anti-joined with the distinct proper prefixes. No text is shuffled.
    """
    with stored_steps(log.sparkSession, "chat") as store:
        turns = store(_prepare_turns(log, turns_per_part).drop("text").distinct())
        turns = store(
            with_running_totals(turns, *_PART_KEY, _TURN_ORDER, {"place": F.lit(1)})
        )
        turn_hash = hash128("place", "content")
        halves = {"high": turn_hash["high"], "low": turn_hash["low"]}
        prefixes = store(
            with_running_totals(
                turns, *_PART_KEY, ["place"], halves, F.bit_xor, _xor
            ).select(
                "conv_id",
                "place",
                F.struct(*halves).alias("prefix"),
                F.struct(
                    *(_xor(F.col(k), v).alias(k) for k, v in halves.items())
                ).alias("before"),
            )
        )
        return materialize(
            prefixes.groupBy("conv_id")
            .agg(F.max_by("prefix", "place").alias("prefix"))
            .groupBy("prefix")
            .agg(F.min("conv_id").alias("conv_id"))
            .join(
                store(prefixes.select("before").distinct()).toDF("prefix"),
                "prefix",
                "left_anti",
            )
            .select("conv_id")
        )


def format_chats(
    log: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the maximal conversations as ``conv_id``, ``part``, ``n_turns`` and ``text``.

    ``trained_spans`` lists the ``begin`` and ``end`` of each trained turn's text and closing
    delimiter, as zero-based code point offsets. A conversation is one row (part 0) unless its turn
    numbers reach ``turns_per_part``, in which case it is split into parts so that no single row or
    task has to hold all of it.
    """
    header = F.concat(F.lit(template.before_role), "role", F.lit(template.before_text))
    rendered = F.concat(header, "text", F.lit(template.after_text))
    turn_window = Window.partitionBy(_PART_KEY).orderBy(*_TURN_ORDER)
    begin = F.col("end") - F.length("text") - len(template.after_text)
    is_trained = F.col("role").isin(*template.trained_roles)
    span = F.when(is_trained, F.struct(begin.alias("begin"), "end"))
    sorted_turns = F.sort_array(F.collect_list(F.struct("end", rendered.alias("text"))))
    turns = _prepare_turns(log, turns_per_part)
    maximal_ids = find_maximal_conversations(log, turns_per_part)
    return (
        turns.repartition(*_PART_KEY)
        .join(
            turns.select(_PART_KEY).distinct().join(maximal_ids, "conv_id"), _PART_KEY
        )
        .distinct()
        .withColumn("end", F.sum(F.length(rendered)).over(turn_window))
        .groupBy(_PART_KEY)
        .agg(
            F.count("*").alias("n_turns"),
            F.array_join(sorted_turns["text"], "").alias("text"),
            F.sort_array(F.collect_list(span)).alias("trained_spans"),
        )
    )


def _prepare_turns(log: DataFrame, turns_per_part: int) -> DataFrame:
    role = F.coalesce("role", F.lit("unknown"))
    text = or_empty("text")
    return log.dropna(subset=["conv_id"]).select(
        "conv_id",
        F.floor(F.greatest("turn", F.lit(0)) / turns_per_part).alias("part"),
        "turn",
        role.alias("role"),
        text.alias("text"),
        hash128(role, text).alias("content"),
    )


def _xor(left: Column, right: Column) -> Column:
    return left.bitwiseXOR(right)
