"""Preference pairs for training: one prompt, a chosen and a rejected completion.

Two conversations share their first turns up to where they part. That common
prefix is rendered once as the prompt; what follows in either conversation
is its completion, of which only the assistant's turns are trained on.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlog.llm.storage import stored


@dataclass(frozen=True)
class ChatTemplate:
    """How a turn is written, and whose turns are trained on."""

    before_role: str = "<|start|>"
    after_role: str = "\n"
    after_text: str = "<|end|>\n"
    trained_role: str = "assistant"
    unnamed_role: str = "unknown"

    def render(self, turn: Column) -> Column:
        """A turn as text; a null role is written as ``unnamed_role``, a null text as empty."""
        return F.concat(F.lit(self.before_role), F.coalesce(turn["role"], F.lit(self.unnamed_role)), F.lit(self.after_role),
                        F.coalesce(turn["text"], F.lit("")), F.lit(self.after_text))


def format_preferences(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """The prompt and both completions of every pair, a row per turn.

    ``turns`` has ``pair_id``, ``side`` (``chosen`` or ``rejected``), ``turn``,
    ``role`` and ``text``. Returns ``pair_id``, ``part`` (``prompt``,
    ``chosen`` or ``rejected``), ``turn``, ``place``, ``text`` (the rendered
    turn) and ``trained`` (the loss mask). A part's text is its rows' text in
    the order of ``turn`` and ``place``; keeping a row per turn lets a conversation of any length
    stay spread over tasks.

    Turns are the same if role and text are, nulls included. If one side
    is the beginning of the other, or both are equal, the shorter one's
    completion is empty. Identical rows of one side count once. Different rows
    with the same turn number all stay, in order of role and text (nulls
    last), and ``place`` counts them; a null turn number stands after all
    others. Rows with another side or no pair_id are not part of any pair.
    """
    side = lambda name: F.min(F.when(F.col("side") == name, F.struct("role", "text"))).alias(name)
    order = Window.partitionBy("pair_id", "turn", "side").orderBy(F.col("role").asc_nulls_last(), F.col("text").asc_nulls_last())
    numbered = (turns.filter("side in ('chosen', 'rejected') and pair_id is not null")
                .select("pair_id", "side", F.coalesce(F.col("turn").cast("bigint"), F.lit(2**63 - 1)).alias("turn"), "role", "text")
                .repartition("pair_id", "turn").distinct().withColumn("place", F.row_number().over(order)))
    aligned = stored(numbered.groupBy("pair_id", "turn", "place").agg(side("chosen"), side("rejected")), "aligned-turns")
    parted = stored(aligned.filter(~F.col("chosen").eqNullSafe(F.col("rejected"))).groupBy("pair_id")
                    .agg(F.min(F.struct("turn", "place")).alias("parted_at")), "parted")

    def part(name: str, turn: str):
        trained = (F.lit(name != "prompt")) & F.coalesce(F.col(turn)["role"] == template.trained_role, F.lit(False))
        return F.struct(F.lit(name).alias("part"), template.render(F.col(turn)).alias("text"), trained.alias("trained"))

    common = F.col("parted_at").isNull() | (F.struct("turn", "place") < F.col("parted_at"))
    parts = F.when(common, F.array(part("prompt", "chosen"))).otherwise(F.filter(F.array(
        F.when(F.col("chosen").isNotNull(), part("chosen", "chosen")),
        F.when(F.col("rejected").isNotNull(), part("rejected", "rejected"))), lambda p: p.isNotNull()))
    return (aligned.join(parted, "pair_id", "left").select("pair_id", "turn", "place", F.explode(parts).alias("p"))
            .select("pair_id", "p.part", "turn", "place", "p.text", "p.trained"))
