"""Preference pairs: one prompt and two completions from two conversations.

The turns that the chosen and the rejected conversation have in common, from
the first on, are rendered once as the prompt.  What follows is rendered for
each, split into segments that say which text a model learns from.  All of it
is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
SEGMENTS = "array<struct<text:string,train:boolean>>"


def conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``id, turns``: the turns of each conversation in order, repeated rows once.

    A null role counts as ``user``, a null text as empty.  Rows without an id
    are left out; those without a turn number come first.
    """
    turn = F.struct(
        F.col(turn_col).cast("long").alias("turn"),
        F.coalesce(F.col(role_col), F.lit("user")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    return (
        turns.where(F.col(id_col).isNotNull())
        .groupBy(F.col(id_col).alias("id"))
        .agg(F.array_sort(F.collect_set(turn)).alias("turns"))
        .select("id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))
    )


def common_turns(chosen: Column, rejected: Column) -> Column:
    """How many turns two conversations share from the first on."""
    differs = F.array_position(F.zip_with(chosen, rejected, lambda a, b: a.eqNullSafe(b)), F.lit(False))
    return F.when(differs > 0, differs - 1).otherwise(F.size(chosen)).cast("int")


def _plain(text: Column) -> Column:
    """Text without the marks that bound turns, so that no turn can forge another."""
    return F.replace(F.replace(text, F.lit(OPEN), F.lit("")), F.lit(CLOSE), F.lit(""))


def _segments(turns: Column) -> Column:
    """Header and body of each turn; only what the assistant says is trained on."""
    parts = F.transform(
        turns,
        lambda t: F.array(
            F.struct(F.concat(F.lit(OPEN), _plain(t["role"]), F.lit("\n")).alias("text"), F.lit(False).alias("train")),
            F.struct(F.concat(_plain(t["text"]), F.lit(CLOSE + "\n")).alias("text"), (t["role"] == "assistant").alias("train")),
        ),
    )
    return F.flatten(parts).cast(SEGMENTS)


def _text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def preference_pairs(
    chosen: DataFrame, rejected: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """``<id_col>, shared_turns, prompt, chosen, rejected`` for ids with both conversations.

    Both inputs have one row for each turn.  ``chosen`` and ``rejected`` are
    arrays of ``text`` with a ``train`` flag.  Pairs that differ in nothing,
    or of which one conversation is the start of the other, prefer nothing and
    are left out.
    """
    args = (id_col, turn_col, role_col, text_col)
    both = conversations(chosen, *args).withColumnRenamed("turns", "c").join(
        conversations(rejected, *args).withColumnRenamed("turns", "r"), "id"
    )
    n = F.col("shared_turns")
    tail = lambda x: _segments(F.slice(x, n + 1, F.greatest(F.size(x) - n, F.lit(0))))
    return (
        both.withColumn("shared_turns", common_turns(F.col("c"), F.col("r")))
        .where((n < F.size("c")) & (n < F.size("r")))
        .select(
            F.col("id").alias(id_col),
            "shared_turns",
            _text(_segments(F.slice("c", 1, n))).alias("prompt"),
            tail(F.col("c")).alias("chosen"),
            tail(F.col("r")).alias("rejected"),
        )
    )
