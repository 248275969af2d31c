"""Convert conversations to training examples by prefix-target expansion, using only Spark built-in functions.

Each assistant turn becomes a separate example: all earlier turns are its context, and only that reply is
trainable. A conversation is rendered once, and its examples are prefixes of the rendered string.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldtally.llm.corpus import valid_text

EXAMPLES_PER_BLOCK = 64


@dataclass(frozen=True)
class ChatTemplate:
    """Chat template that renders a turn as start, role, separator, text, end.

    A control string inside a role or text is escaped with a backslash after its first character. If it already has
    backslashes there, one more is added, so escaping is reversible. All other text is unchanged.
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    """Additional strings that tokenizers commonly treat as control tokens."""

    def __post_init__(self) -> None:
        forbidden = {control[:1] for control in self._controls} | {"\\"}
        if any(
            len(control) < 2 or control[0] == "\\" or forbidden & set(control[1:])
            for control in self._controls
        ):
            raise ValueError(
                "control strings need two characters, no backslash, and no opening character inside"
            )

    def render(self, role: Column, text: Column) -> Column:
        """Render a single turn."""
        return F.concat(
            F.lit(self.start),
            self.escape(role),
            F.lit(self.separator),
            self.escape(text),
            F.lit(self.end),
        )

    def parse(self, rendered: Column | str) -> Column:
        """Parse rendered text into an array of turns, each a struct of `role` and `text`."""
        inner = F.substring(
            rendered,
            F.lit(len(self.start) + 1),
            F.length(rendered) - len(self.start + self.end),
        )
        turns = F.split(inner, re.escape(self.end + self.start))
        pairs = F.transform(
            turns, lambda turn: F.split(turn, re.escape(self.separator))
        )
        return F.transform(
            pairs,
            lambda turn: F.struct(
                self.unescape(turn[0]).alias("role"),
                self.unescape(turn[1]).alias("text"),
            ),
        )

    def escape(self, text: Column) -> Column:
        """Escape all control strings in the text."""
        return F.regexp_replace(text, f"({self._opening})", r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Reverse `escape`."""
        return F.regexp_replace(text, rf"({self._opening})\\", "$1")

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.start, self.separator, self.end, *self.reserved

    @property
    def _opening(self) -> str:
        return "|".join(
            rf"{re.escape(control[0])}(?=\\*+{re.escape(control[1:])})"
            for control in self._controls
        )


def prefix_target_examples(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    keep_tails: bool = False,
) -> DataFrame:
    """Build one example for each `trained_role` turn in `turns` (`conv_id`, `turn`, `role`, `text`).

    Returns `conv_id`, `n_turns` (the example's turn count), `text`, `loss_start` and `loss_length` (the reply's
    zero-based span in code points), and `is_whole`, which flags an example that contains its entire conversation.
    With `keep_tails`, a conversation that does not end in a reply gets a final, full example with an empty loss mask.

    Null roles and texts are treated as empty. Turns are ordered by `turn` (nulls last), then by role and text.
    Duplicate rows are kept as separate turns. Rows with a null `conv_id` form one conversation. Other columns are
    ignored.

    Each example is a single value, so the longest conversation must fit in one task. The total size of its examples
    is quadratic in its length, so they are generated in blocks distributed across tasks.
    """
    conversations = _render_conversations(turns, template, trained_role, keep_tails)
    is_long = F.size("targets") > EXAMPLES_PER_BLOCK
    block_starts = F.explode(
        F.sequence(F.lit(1), F.size("targets"), F.lit(EXAMPLES_PER_BLOCK))
    )
    blocks = (
        conversations.filter(is_long)
        .withColumn("first", block_starts)
        .withColumn("targets", F.slice("targets", "first", EXAMPLES_PER_BLOCK))
        .withColumn("text", F.left("text", F.element_at("targets", -1)["end"]))
        .repartition("conv_id", "first")
        .drop("first")
    )
    examples = (
        conversations.filter(~is_long)
        .union(blocks)
        .select("conv_id", "text", F.inline("targets"))
    )
    return examples.select(
        "conv_id",
        "n_turns",
        F.left("text", "end").alias("text"),
        "loss_start",
        "loss_length",
        "is_whole",
    )


def trainable_text(template: ChatTemplate = ChatTemplate()) -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return template.unescape(
        F.substring("text", F.col("loss_start") + 1, "loss_length")
    )


def _render_conversations(
    turns: DataFrame, template: ChatTemplate, trained_role: str, keep_tails: bool
) -> DataFrame:
    """Return one row per conversation with its rendered `text` and `targets`, the offsets of each example and reply."""
    role = valid_text("role")
    text = valid_text("text")
    window = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), role, text)
    rendered = template.render(role, text)
    turns_with_offsets = turns.select(
        "conv_id",
        rendered.alias("piece"),
        (role == trained_role).alias("is_reply"),
        F.when(role == trained_role, F.length(template.escape(text)))
        .otherwise(0)
        .alias("loss_length"),
        F.row_number().over(window).alias("n_turns"),
        F.sum(F.length(rendered))
        .over(window.rowsBetween(Window.unboundedPreceding, 0))
        .cast("int")
        .alias("end"),
        F.lead(F.lit(False), default=True).over(window).alias("is_whole"),
    )
    loss_start = F.col("end") - len(template.end) - F.col("loss_length")
    target = F.struct(
        "n_turns", "end", loss_start.alias("loss_start"), "loss_length", "is_whole"
    )
    is_target = F.col("is_reply") | (F.col("is_whole") & F.lit(keep_tails))
    return turns_with_offsets.groupBy("conv_id").agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("n_turns", "piece")))["piece"], ""
        ).alias("text"),
        F.sort_array(F.collect_list(F.when(is_target, target))).alias("targets"),
    )
