"""Format chat logs as deduplicated training texts.

A service that logs the full history on every request produces one snapshot per exchange, each a
prefix of the next. Rolling hashes over the turns identify these prefixes, and an anti join keeps the
conversations that are not a prefix of another. Everything runs in the JVM. Texts are shuffled twice,
and the turns of a conversation are collected only for rendering.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    floor,
    length,
    lit,
    replace,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from fundtally.operators.joins import lookup_join
from fundtally.operators.windows import (
    WindowAggregate,
    SlicedWindow,
    group_sum,
    sum_before,
)
from fundtally.session import materialize, release

TURN_KEY = ("conv_id", "turn", "digest")
PREFIX_HASH_COLUMNS = ("prefix_high", "prefix_low")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, newline, text, ``closing`` and newline."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"

    def defuse(self, text: Column) -> Column:
        """Escape the markers in ``text`` by inserting a space, so that a turn cannot inject extra turns."""
        for marker in (self.opening, self.closing):
            text = replace(text, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return text


def format_conversations(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int | None = None,
) -> DataFrame:
    """Render the maximal conversations from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``part``, the conversation's ``n_turns`` and ``n_copies``, the rendered
    ``text``, and the ``trained_spans`` within it (code point offsets, end exclusive) to train on.
    By default each conversation is a single row with part 0, regardless of length. If conversations
    are too long for a single value, set ``turns_per_part`` to split them every that many turns.

    Duplicate conversations keep the lowest id; turn numbers are compared only by relative order.
    Null turn numbers sort last, and distinct turns that share a number are all kept, in a
    deterministic order. Duplicate rows count once. A null role becomes ``unknown`` and a null text
    becomes empty. Rows with a null ``conv_id`` are dropped, extra columns are ignored, and empty
    input gives an empty result.
    """
    turns = conversations.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        "turn",
        coalesce("role", lit("unknown")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    turns = turns.withColumn(
        "digest", unhex(sha2(concat_ws(":", length("role"), "role", "text"), 256))
    )
    prefixes = _add_prefix_hashes(turns.select(*TURN_KEY).distinct())
    positions = lookup_join(
        prefixes.drop(*PREFIX_HASH_COLUMNS),
        _find_maximal_conversations(prefixes),
        "conv_id",
        "inner",
    )
    # A non-null join key lets the join reuse the deduplication shuffle.
    non_null_turn = coalesce(col("turn").cast("string"), lit(""))
    distinct_turns = turns.withColumn("turn", non_null_turn).dropDuplicates(
        list(TURN_KEY)
    )
    maximal_turns = distinct_turns.join(
        positions.withColumn("turn", non_null_turn), list(TURN_KEY)
    )
    part = (
        floor(col("position") / turns_per_part)
        if turns_per_part
        else lit(0).cast("long")
    )
    return _render_turns(maximal_turns.withColumn("part", part), template)


def _add_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Add each turn's ``position``, its conversation's ``n_turns``, and a 128-bit hash of the prefix it ends."""

    def rolling_hash(seed: str) -> WindowAggregate:
        turn_hash = xxhash64(lit(seed), "position", "digest")
        return WindowAggregate(
            turn_hash,
            bit_xor,
            lambda carry, local: _xor_hashes(carry, local, turn_hash),
            -1,
        )

    window = SlicedWindow(["conv_id"], [col("turn").asc_nulls_last(), "digest"])
    sliced = window.slice(turns)
    numbered = materialize(
        window.add(sliced, position=sum_before(lit(1)), n_turns=group_sum(lit(1)))
    )
    hashed = window.add(
        numbered, **{name: rolling_hash(name) for name in PREFIX_HASH_COLUMNS}
    )
    prefixes = materialize(
        hashed.select(*TURN_KEY, "position", "n_turns", *PREFIX_HASH_COLUMNS)
    )
    release(sliced, numbered)
    return prefixes


def _xor_hashes(carry_hash: Column, local_hash: Column, turn_hash: Column) -> Column:
    return (
        zeroifnull(carry_hash).bitwiseXOR(zeroifnull(local_hash)).bitwiseXOR(turn_hash)
    )


def _find_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    is_last_turn = col("position") == col("n_turns") - 1
    by_hash = prefixes.filter(is_last_turn).groupBy(*PREFIX_HASH_COLUMNS)
    conversations = by_hash.agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_copies")
    )
    proper_prefixes = (
        prefixes.filter(~is_last_turn).select(*PREFIX_HASH_COLUMNS).distinct()
    )
    return conversations.join(
        proper_prefixes, list(PREFIX_HASH_COLUMNS), "left_anti"
    ).select("conv_id", "n_copies")


def _render_turns(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    header = concat(lit(template.opening), template.defuse(col("role")), lit("\n"))
    rendered = concat(
        header, template.defuse(col("text")), lit(template.closing + "\n")
    )
    running_window = Window.partitionBy("conv_id", "part").orderBy("position")
    turns = turns.withColumn("text", rendered).withColumn(
        "end", F.sum(length("text")).over(running_window)
    )
    start = col("end") - length("text") + length(header)
    span = struct(start.alias("start"), (col("end") - 1).alias("end"))
    return turns.groupBy("conv_id", "part", "n_turns", "n_copies").agg(
        array_join(
            sort_array(collect_list(struct("position", "text")))["text"], ""
        ).alias("text"),
        sort_array(
            collect_list(when(col("role") == template.trained_role, span))
        ).alias("trained_spans"),
    )
