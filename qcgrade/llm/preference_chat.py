"""Formats preference data for chat models: one prompt and two completions per pair.

A chosen and a rejected conversation usually start alike. Their longest common
prefix of turns is rendered once as the prompt; what follows becomes the two
completions, each a list of text segments marked as trained on or masked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

TURN_START, ROLE_END, TURN_END = "<|", "|>\n", "\n<|end|>\n"


def _header(turn: Column) -> Column:
    return F.concat(F.lit(TURN_START), F.coalesce(turn["role"], F.lit("user")), F.lit(ROLE_END))


def _body(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit(TURN_END))


def common_turns(left: Column, right: Column) -> Column:
    """Number of leading turns with the same role and text in both arrays."""
    same = F.zip_with(left, right, lambda a, b: a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"]))
    differs = F.array_position(same, False).cast("int")
    shorter = F.least(F.size(left), F.size(right))
    return F.when(differs > 0, F.least(differs - 1, shorter)).otherwise(shorter)


def completion(turns: Column, skipped: Column, trained_role: str) -> Column:
    """Segments (`text`, `trained`) of the turns after the first `skipped` ones."""
    rest = F.slice(turns, skipped + 1, F.size(turns))
    return F.flatten(F.transform(rest, lambda t: F.array(
        F.struct(_header(t).alias("text"), F.lit(False).alias("trained")),
        F.struct(_body(t).alias("text"), F.coalesce(t["role"] == trained_role, F.lit(False)).alias("trained")),
    )))


def preference_examples(turns: DataFrame, pair: str = "pair_id", trained_role: str = "assistant") -> DataFrame:
    """One row per preference pair: `pair`, `prompt_turns`, `prompt`, `chosen`, `rejected`.

    `turns` holds `side` ('chosen' or 'rejected'), `turn`, `role` and `text` for each
    pair. Turns are ordered by number, then role and text, nulls first; a turn
    stored twice counts once. A null role is rendered as user and a null text as
    empty. The prompt may be empty (nothing in common), and so may a completion
    (its conversation is a prefix of the other). Rows without a pair, pairs that
    lack one side, and rows with another `side` give nothing. Further columns of
    `turns` are ignored. A conversation is put together in one row, as its output is.
    """
    turn = F.struct("turn", "role", "text")
    side = lambda name: F.array_sort(F.collect_set(F.when(F.col("side") == name, turn))).alias(name)
    pairs = turns.where(F.col(pair).isNotNull()).groupBy(pair).agg(side("chosen"), side("rejected"))
    pairs = pairs.where((F.size("chosen") > 0) & (F.size("rejected") > 0)).withColumn(
        "prompt_turns", common_turns(F.col("chosen"), F.col("rejected")))
    shared = F.slice("chosen", F.lit(1), F.col("prompt_turns"))
    return pairs.select(
        pair, "prompt_turns",
        F.array_join(F.transform(shared, lambda t: F.concat(_header(t), _body(t))), "").alias("prompt"),
        completion(F.col("chosen"), F.col("prompt_turns"), trained_role).alias("chosen"),
        completion(F.col("rejected"), F.col("prompt_turns"), trained_role).alias("rejected"),
    )
