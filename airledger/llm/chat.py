"""Chat formatting with loss masks, using only built-in Spark functions.

A template defines a finite-state machine over roles and the output of each transition. The state
after a turn is that turn's role, so each turn depends only on the previous one. This allows even a
single very large conversation to be validated and segmented in parallel.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    floor,
    isnull,
    length,
    lit,
    regexp_replace,
    sha2,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
)

from airledger.llm.corpus import text_or_empty
from airledger.operators.sequences import Sequences
from airledger.operators.skew import hot_key_condition

_TURN_SEQUENCES = Sequences(["conv_id"], ["unnumbered", "turn", "role", "text"])


@dataclass(frozen=True)
class ChatTemplate:
    """Allowed role transitions, turn markers and the roles that contribute to the training loss.

    A turn is rendered as ``turn_start``, its role, a newline, its text, ``turn_end`` and a newline.
    Both markers are control strings: each must have at least two characters, contain no backslash,
    and start with a character that appears at no later position in either marker.
    """

    turn_start: str
    turn_end: str
    opening_roles: Sequence[str]
    next_roles: Mapping[str, Sequence[str]]
    learned_roles: Sequence[str]
    learn_turn_end: bool = False

    def __post_init__(self) -> None:
        markers = (self.turn_start, self.turn_end)
        suffixes = "".join(marker[1:] for marker in markers)
        if any(
            len(marker) < 2 or "\\" in marker or marker[0] in suffixes
            for marker in markers
        ):
            raise ValueError(
                f"texts could not be kept from imitating the markers {markers}"
            )

    def allows(self, previous_role: Column, role: Column) -> Column:
        """Check whether ``role`` may follow ``previous_role``, which is null for the first turn."""
        allowed = when(previous_role.isNull(), role.isin(list(self.opening_roles)))
        for from_role, to_roles in self.next_roles.items():
            allowed = allowed.when(
                previous_role == from_role, role.isin(list(to_roles))
            )
        return allowed.otherwise(False)

    def segments(self, role: Column, text: Column) -> Column:
        """Build a turn's header, body and footer as structs of ``text`` and ``loss``."""
        has_loss = role.isin(list(self.learned_roles))
        parts = (
            (concat(lit(self.turn_start), url_encode(role), lit("\n")), lit(False)),
            (self.escape(text), has_loss),
            (lit(f"{self.turn_end}\n"), has_loss & lit(self.learn_turn_end)),
        )
        return array(
            *(struct(part.alias("text"), loss.alias("loss")) for part, loss in parts)
        )

    def escape(self, text: Column) -> Column:
        """Insert a backslash after the first character of each marker, even if already escaped."""
        return regexp_replace(text, self._marker_head(r"\\*"), r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Remove the backslashes inserted by :meth:`escape`."""
        return regexp_replace(text, self._marker_head(r"\\+") + r"\\", "$1")

    def read_turns(self, formatted_text: Column) -> Column:
        """Parse a formatted conversation into each turn's ``role`` and original ``text``."""

        def parse_turn(turn: Column) -> Column:
            role = substring_index(turn, "\n", 1)
            text_length = length(turn) - length(role) - len(f"\n{self.turn_end}\n")
            text = self.unescape(substring(turn, length(role) + 2, text_length))
            return struct(url_decode(role).alias("role"), text.alias("text"))

        parts = split(formatted_text, re.escape(self.turn_start))
        return transform(F.filter(parts, lambda _, index: index > 0), parse_turn)

    def _marker_head(self, backslash_pattern: str) -> str:
        patterns = (
            f"{re.escape(marker[0])}(?={backslash_pattern}{re.escape(marker[1:])})"
            for marker in (self.turn_start, self.turn_end)
        )
        return f"({'|'.join(patterns)})"


CHAT_ML = ChatTemplate(
    turn_start="<|im_start|>",
    turn_end="<|im_end|>",
    opening_roles=("system", "user"),
    next_roles={
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("assistant", "tool"),
    },
    learned_roles=("assistant",),
)


def format_turns(turns_df: DataFrame, template: ChatTemplate = CHAT_ML) -> DataFrame:
    """Format and validate each turn, returning ``conv_id, position, role, in_order, segments``.

    Positions start at 1, ordered by ``turn`` (nulls last), then role, then text. Ties and duplicate
    rows are kept. Null roles and texts are treated as empty, and rows with a null ``conv_id`` form
    one conversation. A turn with an invalid role transition is still formatted, with ``in_order``
    set to false, and validation continues from that turn's role.
    """
    normalized_df = turns_df.select(
        "conv_id",
        isnull("turn").alias("unnumbered"),
        "turn",
        coalesce("role", lit("")).alias("role"),
        text_or_empty(),
    )

    def add_window_columns(df: DataFrame) -> DataFrame:
        lagged_df = _TURN_SEQUENCES.with_previous(df, ["role"])
        return _TURN_SEQUENCES.with_running_count(lagged_df, lit(True), "position")

    return _TURN_SEQUENCES.apply(
        normalized_df,
        add_window_columns,
        hot_key_condition(normalized_df, _TURN_SEQUENCES.keys),
    ).select(
        "conv_id",
        "position",
        "role",
        template.allows(col("previous.role"), col("role")).alias("in_order"),
        template.segments(col("role"), col("text")).alias("segments"),
    )


def join_turns(formatted_df: DataFrame, turns_per_row: int | None = None) -> DataFrame:
    """Aggregate turns into training examples: ``conv_id, part, text, segments, first_fault``.

    ``first_fault`` is the position of the first out-of-order turn, if any. Each conversation becomes
    a single row and must fit in memory, unless ``turns_per_row`` splits it into parts.
    """
    part = floor((col("position") - 1) / turns_per_row) if turns_per_row else lit(0)
    sorted_turns = sort_array(collect_list(struct("position", "segments")))
    examples_df = formatted_df.groupBy("conv_id", part.cast("long").alias("part")).agg(
        flatten(sorted_turns["segments"]).alias("segments"),
        F.min(when(~col("in_order"), col("position"))).alias("first_fault"),
    )
    text = array_join("segments.text", "").alias("text")
    return examples_df.select("conv_id", "part", text, "segments", "first_fault")


def audit_examples(
    examples_df: DataFrame, template: ChatTemplate = CHAT_ML
) -> DataFrame:
    """Compute counts and checksums of each example's parsed turns and the text included in the loss.

    Reconcile these with the source to verify that formatting neither dropped nor added content.
    """
    loss_texts = F.filter("segments", lambda segment: segment["loss"])["text"]
    parsed_df = examples_df.select(
        "conv_id",
        template.read_turns(col("text")).alias("turns"),
        array_join(transform(loss_texts, template.unescape), "").alias("learned"),
        length("text").cast("long").alias("formatted_chars"),
        "first_fault",
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return parsed_df.select(
        "conv_id",
        array_size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("learned").cast("long").alias("loss_chars"),
        sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
        isnull("first_fault").alias("in_order"),
        "first_fault",
    )
