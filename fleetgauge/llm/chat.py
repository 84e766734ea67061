"""Convert chat logs to training text, dropping conversations that are prefixes of longer ones.

Services often log a snapshot of the full history with each reply. A conversation is an earlier snapshot if the rolling
hash of all its turns equals the rolling hash of a prefix of a longer conversation.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.llm.frames import text_or_empty, with_exclusive_prefix_sum
from fleetgauge.workspace import stage

TURNS_PER_PART = 4096
UNKNOWN_ROLE = "unknown"

# Tie-break order for turns with the same number. Other roles sort last.
_ROLE_ORDER = ("system", "user", "assistant")
_PART_KEY_COLUMNS = ["conv_id", "part"]


@dataclass(frozen=True)
class ChatTemplate:
    """Template for a turn: before_role, role, after_role, text, end_of_turn, separator. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>"
    separator: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Deduplicate and render conversations given as (conv_id, turn, role, text) rows.

    Returns conv_id, part, num_turns, text and trained_spans. A conversation is dropped if its roles and texts are a
    prefix of a longer one, regardless of turn numbering. Among duplicates, the smallest conv_id is kept.
    ``trained_spans`` holds the start and end character offsets of each reply, including its end-of-turn marker, for
    loss masking. Conversations longer than ``turns_per_part`` turns are split into rows numbered by ``part``. Texts
    are never truncated or escaped.

    Duplicate rows count once. Distinct turns with the same number are all kept, ordered by role and then by hash; null
    turn numbers sort last. Null text is treated as empty and a null role as ``UNKNOWN_ROLE``. Turns with a null conv_id
    are dropped. Empty input returns no rows.
    """
    role = F.coalesce("role", F.lit(UNKNOWN_ROLE))
    text = text_or_empty()
    valid_turns = turns.filter(F.col("conv_id").isNotNull())
    valid_turns = valid_turns.select(
        "conv_id", F.col("turn").cast("bigint"), role.alias("role"), text.alias("text")
    )
    turn_positions = _assign_turn_positions(
        valid_turns.select("conv_id", _turn_key()), turns_per_part
    )
    maximal_parts = (
        turn_positions.select(*_PART_KEY_COLUMNS)
        .distinct()
        .join(_find_maximal_conversations(turn_positions), "conv_id", "left_semi")
    )

    # Nearly all turns are in part 0. Look up only the rest, so the texts are usually shuffled just once.
    overflow_turns = stage(turn_positions.filter(F.col("part") > 0).drop("position"))
    turns_with_part = (
        valid_turns.withColumn("turn_key", _turn_key())
        .join(overflow_turns, ["conv_id", "turn_key"], "left")
        .fillna({"part": 0})
    )
    parts = turns_with_part.groupBy(*_PART_KEY_COLUMNS).agg(
        F.collect_set(F.struct("turn", "role", "text")).alias("turns")
    )
    return _render_turns(
        parts.join(stage(maximal_parts), _PART_KEY_COLUMNS).select(
            *_PART_KEY_COLUMNS, F.inline("turns")
        ),
        template,
    )


def _turn_key() -> Column:
    """Build a turn's sort and deduplication key within its conversation, with a 128-bit digest of role and text."""
    role_rank = F.nullif(
        F.array_position(F.lit(list(_ROLE_ORDER)), F.col("role")), F.lit(0)
    )
    return F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        F.coalesce("turn", F.lit(0)).alias("number"),
        F.coalesce(role_rank, F.lit(len(_ROLE_ORDER) + 1)).alias("rank"),
        F.struct(*[F.xxhash64(F.lit(seed), "role", "text") for seed in range(2)]).alias(
            "digest"
        ),
    ).alias("turn_key")


def _assign_turn_positions(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Deduplicate turns and add their zero-based position and part. Only digests are shuffled, not texts."""
    turn_key = F.col("turn_key")
    block = F.struct(
        turn_key["unnumbered"], F.floor(turn_key["number"] / turns_per_part)
    )
    turns_with_block = turns.distinct().withColumn("block", block)
    turn_positions = with_exclusive_prefix_sum(
        turns_with_block, "position", F.lit(1), "conv_id", "block", [turn_key]
    ).drop("block")
    return stage(
        turn_positions.withColumn("part", F.floor(F.col("position") / turns_per_part))
    )


def _find_maximal_conversations(turns: DataFrame) -> DataFrame:
    """Return the conv_ids that remain after dropping duplicates and prefixes of longer conversations.

    The rolling hash is a cumulative sum of 92-bit hashes of each turn and its position.
    """
    hashes = [
        F.xxhash64(F.lit(seed), "position", "turn_key.digest") for seed in range(2)
    ]
    term = hashes[0].cast("decimal(19)") * (1 << 28) + F.shiftrightunsigned(
        hashes[1], 36
    )
    turn_hashes = turns.select("conv_id", "part", "position", term.alias("term"))
    rolling_hashes = with_exclusive_prefix_sum(
        turn_hashes, "hash", F.col("term"), "conv_id", "part", ["position"]
    )
    # Deduplicate first, so a prefix shared by most conversations contributes only one row to the join.
    prefix_hashes = rolling_hashes.select(
        F.col("position").alias("num_turns"), "hash"
    ).distinct()
    conversation_hashes = turn_hashes.groupBy("conv_id").agg(
        F.count("*").alias("num_turns"), F.sum("term").alias("hash")
    )
    deduplicated = conversation_hashes.groupBy("num_turns", "hash").agg(
        F.min("conv_id").alias("conv_id")
    )
    return deduplicated.join(prefix_hashes, ["num_turns", "hash"], "left_anti")


def _render_turns(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    def char_length(text: Column) -> Column:
        return F.length(text).cast("bigint")

    header = F.concat(F.lit(template.before_role), "role", F.lit(template.after_role))
    body = F.concat("text", F.lit(template.end_of_turn))
    rendered = F.concat(header, body, F.lit(template.separator))
    cumulative_window = (
        Window.partitionBy(*_PART_KEY_COLUMNS)
        .orderBy("turn_key")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end_offset = F.sum(char_length(rendered)).over(cumulative_window) - len(
        template.separator
    )
    turns_with_offsets = turns.withColumn("turn_key", _turn_key()).withColumn(
        "end", end_offset
    )
    span = F.struct((F.col("end") - char_length(body)).alias("start"), "end")
    span = F.when(F.col("role").isin(*template.trained_roles), span)
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("turn_key", rendered.alias("text"), span.alias("span")))
    )
    return (
        turns_with_offsets.groupBy(*_PART_KEY_COLUMNS)
        .agg(sorted_turns.alias("turns"))
        .select(
            "conv_id",
            "part",
            F.size("turns").alias("num_turns"),
            F.array_join("turns.text", "").alias("text"),
            F.array_compact("turns.span").alias("trained_spans"),
        )
    )
