"""Deduplicate logged conversation snapshots and render the conversations for training.

A service that logs the whole history with every request records one conversation many times, each
record a prefix of the next. A rolling hash over the turns identifies every prefix, and an anti-join
keeps the conversations that are not a prefix of another. Deduplication uses only the hashes; the
texts are shuffled once, for rendering. This module uses only Spark's built-in functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.plans.lineage import MaterializedTable, store
from linkrank.plans.skew import RunningAggregate, with_running_aggregates

# Each turn counts as at least this many characters, which bounds the number of turns in a part.
_MIN_TURN_CHARS = 512
_HASH_COLUMNS = ("low", "high")


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is rendered as ``before_role + role + before_text + text + after_text``."""

    before_role: str = "<|im_start|>"
    before_text: str = "\n"
    after_text: str = "<|im_end|>\n"
    learned_role: str = "assistant"
    missing_role: str = "unknown"


CHATML = ChatTemplate()


def _clean_turns(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    role = F.coalesce(F.col("role").cast("string"), F.lit(template.missing_role)).alias(
        "role"
    )
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    valid_turns = turns.select("conv_id", "turn", role, text).filter(
        F.isnotnull("conv_id")
    )
    content_hashes = [
        F.xxhash64(F.lit(name), "role", "text").alias(name) for name in _HASH_COLUMNS
    ]
    sort_key = F.struct(F.isnull("turn").alias("unnumbered"), "turn", *content_hashes)
    return valid_turns.select("conv_id", sort_key.alias("place"), "role", "text")


def _turn_hash(hash_col: str) -> Column:
    """Hash a turn's position and content into its contribution to one half of the rolling hash."""
    return F.xxhash64("position", f"place.{hash_col}")


def _xor(left: Column, right: Column) -> Column:
    return F.zeroifnull(left).bitwiseXOR(F.zeroifnull(right))


def _with_prefix_hashes(turns: DataFrame, part_chars: int) -> MaterializedTable:
    """Compute each distinct turn's position, its part number and the hash of all earlier turns."""
    weight = F.greatest(F.length("text"), F.lit(_MIN_TURN_CHARS)).alias("weight")
    turn_sizes = store(turns.select("conv_id", "place", weight).distinct())
    offset_aggs = {
        "position": RunningAggregate.count(),
        "before": RunningAggregate.sum(F.col("weight")),
    }
    numbered = store(
        with_running_aggregates(turn_sizes.rows, ["conv_id"], ["place"], **offset_aggs)
    )
    hash_aggs = {
        name: RunningAggregate(_turn_hash(name), F.bit_xor, _xor)
        for name in _HASH_COLUMNS
    }
    hashed = with_running_aggregates(
        numbered.rows, ["conv_id"], ["position"], **hash_aggs
    )
    prefixes = store(hashed.withColumn("part", F.floor(F.col("before") / part_chars)))
    turn_sizes.release()
    numbered.release()
    return prefixes


def _maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Return ``(conv_id, n_copies)`` for distinct conversations that are not a prefix of another."""
    conversation_hashes = prefixes.groupBy("conv_id").agg(
        *[F.bit_xor(_turn_hash(name)).alias(name) for name in _HASH_COLUMNS]
    )
    deduplicated = conversation_hashes.groupBy(*_HASH_COLUMNS).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")
    )
    prefix_hashes = (
        prefixes.filter(F.col("position") > 0).select(*_HASH_COLUMNS).distinct()
    )
    return deduplicated.join(prefix_hashes, list(_HASH_COLUMNS), "left_anti").drop(
        *_HASH_COLUMNS
    )


def _render_turn(turn: Column, template: ChatTemplate) -> Column:
    header = [F.lit(template.before_role), turn.role, F.lit(template.before_text)]
    return F.concat(*header, turn.text, F.lit(template.after_text))


def _loss_mask_spans(turns: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        end = acc.end + F.length(_render_turn(turn, template))
        start = end - F.length(turn.text) - len(template.after_text)
        appended = F.array_append(
            acc.spans, F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn.role == template.learned_role, appended).otherwise(
            acc.spans
        )
        return F.struct(end.alias("end"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    initial = F.struct(F.lit(0).alias("end"), empty_spans.alias("spans"))
    return F.aggregate(turns, initial, accumulate_spans, lambda acc: acc.spans)


def format_conversations(
    turns: DataFrame, template: ChatTemplate = CHATML, part_chars: int = 1 << 21
) -> DataFrame:
    """Deduplicate conversations and render those that are not a prefix of a longer one.

    Returns ``(conv_id, first_turn, n_turns, n_copies, text, learned_spans)``.

    ``turns`` are ``(conv_id, turn, role, text)``. Conversations are compared by their roles and
    texts in order, not by turn numbers. Among ``n_copies`` duplicates, the smallest id is kept.
    ``learned_spans`` are the half-open character ranges to train on: the text of each
    ``learned_role`` turn, including its end marker. A conversation longer than about ``part_chars``
    characters is split into several rows at turn boundaries, and ``first_turn`` is the number of
    turns preceding each row.

    Duplicate rows count once. Turns without a number sort last, and ties on turn number are broken
    by content hash. A null text becomes an empty string, a null role becomes ``missing_role``, and
    rows with a null ``conv_id`` are dropped.
    """
    cleaned = _clean_turns(turns, template)
    prefixes = _with_prefix_hashes(cleaned, part_chars)
    parts = prefixes.rows.groupBy("conv_id", "part").agg(
        F.min("position").alias("first_turn")
    )
    maximal_parts = store(parts.join(_maximal_conversations(prefixes.rows), "conv_id"))
    # Nearly all turns are in part 0. Storing only the rest lets Spark broadcast the table if small.
    overflow_turns = store(
        prefixes.rows.filter(F.col("part") > 0).select("conv_id", "place", "part")
    )
    prefixes.release()

    turns_with_part = cleaned.join(
        overflow_turns.rows, ["conv_id", "place"], "left"
    ).fillna(0, ["part"])
    sorted_turns = F.sort_array(F.collect_set(F.struct("place", "role", "text")))
    grouped_turns = turns_with_part.groupBy("conv_id", "part").agg(
        sorted_turns.alias("turns")
    )
    rendered = F.transform("turns", lambda turn: _render_turn(turn, template))
    return grouped_turns.join(maximal_parts.rows, ["conv_id", "part"]).select(
        "conv_id",
        "first_turn",
        F.size("turns").alias("n_turns"),
        "n_copies",
        F.array_join(rendered, "").alias("text"),
        _loss_mask_spans(F.col("turns"), template).alias("learned_spans"),
    )
