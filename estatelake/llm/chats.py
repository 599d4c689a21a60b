"""Format chat logs as training text, dropping conversations that are prefixes of longer ones.

A service that logs the full history on every request stores a conversation once per turn. Each
turn gets a rolling hash of all turns up to it. A conversation whose final hash matches an
intermediate hash of another is an earlier snapshot of that conversation.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelake.scaling.joins import salted_join
from estatelake.scaling.ordered import OrderedGroups
from estatelake.scaling.scratch import releasing_shuffles, scratch_table

TURN_KEY = ["conv_id", "turn", "digest"]
SLICE_ROWS = 200
# 94 bits per turn, so a sum over ten billion turns still fits in a 38-digit decimal.
TURN_HASH = """
    cast(xxhash64(digest, place) AS decimal(19)) * 1000000000
    + pmod(xxhash64(place, digest), 1000000000)
"""
TRAINING_SPANS_SQL = """
    aggregate(
        turns,
        struct(0 AS at, cast(array() AS array<struct<start: int, end: int>>) AS spans),
        (done, t) -> struct(
            done.at + length(t.rendered) AS at,
            if(
                t.is_trained,
                done.spans || array(struct(done.at + t.start AS start, done.at + t.end AS end)),
                done.spans
            ) AS spans
        ),
        done -> done.spans
    )
"""


class ChatTemplate(NamedTuple):
    """The delimiters around each turn and the role to train on. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_role: str = "assistant"


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int | None = None,
) -> DataFrame:
    """Deduplicate and render the conversations in `turns(conv_id, turn, role, text)`.

    A conversation is dropped if its roles and texts are a prefix of a longer one. Among exact
    duplicates the lowest `conv_id` is kept, and `n_copies` counts them. Only retained
    conversations are rendered. The result has one row per conversation, with `n_turns`, `text`,
    `trained_spans` (half-open code point ranges covering each response and its end-of-turn token)
    and `has_markup` (whether any turn already contains one of the template's special tokens). If
    conversations may be too long for one row, set `turns_per_part` to split them into rows
    numbered by `part`, which are rendered by separate tasks.

    Null roles become `unknown` and null texts become empty. Duplicate rows count once. Null turn
    numbers sort last, and ties on turn number are broken by digest. Rows with a null `conv_id` are
    dropped. Other columns are ignored, and empty input produces empty output.
    """
    turns = _normalize_turns(turns)
    with releasing_shuffles(turns.sparkSession):
        hashed_turns = _with_prefix_hashes(turns)
        maximal_conversations = scratch_table(
            _maximal_conversations(hashed_turns), "maximal"
        )
    if turns_per_part is None:
        retained_turns = turns.join(maximal_conversations, "conv_id").withColumn(
            "part", F.lit(0)
        )
    else:
        numbered_turns = salted_join(
            hashed_turns, maximal_conversations, ["conv_id"], "inner"
        )
        part_sql = f"int((place - 1) DIV {turns_per_part}) AS part"
        retained_turns = turns.join(
            numbered_turns.selectExpr(*TURN_KEY, "n_copies", part_sql), TURN_KEY
        )
    return _rendered(retained_turns, template)


def _rendered(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    return (
        turns.groupBy("conv_id", "part", "n_copies")
        .agg(F.sort_array(F.collect_set(_render_turn(template))).alias("turns"))
        .selectExpr(
            "conv_id",
            "part",
            "bigint(size(turns)) AS n_turns",
            "n_copies",
            "array_join(turns.rendered, '') AS text",
            f"{TRAINING_SPANS_SQL} AS trained_spans",
            "array_contains(turns.has_markup, true) AS has_markup",
        )
    )


def _normalize_turns(turns: DataFrame) -> DataFrame:
    normalized = turns.filter("conv_id IS NOT NULL").selectExpr(
        "conv_id",
        f"coalesce(bigint(turn), {2**63 - 1}L) AS turn",
        "coalesce(role, 'unknown') AS role",
        "coalesce(text, '') AS text",
    )
    return normalized.selectExpr(
        "*", "unhex(md5(concat(length(role), ':', role, text))) AS digest"
    )


def _with_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Return each turn's key, 1-based position (`place`) and inclusive prefix hash (`prefix`).

    The hash is a running sum of position-dependent hashes, so it can be computed across tasks.
    """

    def with_running_sum(
        df: DataFrame, order_by: list[str], output_column: str, value_sql: str
    ) -> DataFrame:
        conversations = OrderedGroups.of(df, ["conv_id"], order_by, SLICE_ROWS)
        return scratch_table(
            conversations.with_running_sum(output_column, value_sql).to_frame(),
            output_column,
        )

    distinct_turns = scratch_table(turns.select(*TURN_KEY).distinct(), "turns")
    numbered_turns = with_running_sum(distinct_turns, ["turn", "digest"], "place", "1")
    return with_running_sum(numbered_turns, ["place"], "prefix", TURN_HASH)


def _maximal_conversations(hashed_turns: DataFrame) -> DataFrame:
    """Return the distinct conversations that are not a prefix of a longer one, with `n_copies`."""
    proper_prefixes = hashed_turns.selectExpr(
        "place - 1 AS place", f"prefix - ({TURN_HASH}) AS prefix"
    )
    return (
        hashed_turns.groupBy("conv_id")
        .agg(F.expr("max(place) AS place"), F.expr("max_by(prefix, place) AS prefix"))
        .groupBy("place", "prefix")
        .agg(F.expr("min(conv_id) AS conv_id"), F.expr("count(*) AS n_copies"))
        .join(proper_prefixes.distinct(), ["place", "prefix"], "left_anti")
        .drop("place", "prefix")
    )


def _render_turn(template: ChatTemplate) -> Column:
    header = F.concat(F.lit(template.before_role), "role", F.lit(template.after_role))
    turn_text = F.concat(header, "text", F.lit(template.end_of_turn))
    special_tokens = F.array_remove(
        F.lit([template.before_role, template.end_of_turn]), ""
    )
    return F.struct(
        "turn",
        "digest",
        F.concat(turn_text, F.lit(template.after_turn)).alias("rendered"),
        (F.col("role") == template.trained_role).alias("is_trained"),
        F.length(header).alias("start"),
        F.length(turn_text).alias("end"),
        F.exists(
            special_tokens, lambda token: F.concat("role", "text").contains(token)
        ).alias("has_markup"),
    )
