"""Preference pairs for training: one prompt and two completions.

A pair is a chosen and a rejected conversation.  The turns that both begin with
are the prompt and are rendered once; the turns after them are the completions, in segments marked
as learned (what the assistant says) or not (other roles and the markup around turns).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|{}|>\n", "<|end|>\n"


def _head(role: Column) -> Column:
    before, after = START.split("{}")
    return F.concat(F.lit(before), F.coalesce(role, F.lit("unknown")), F.lit(after))


def _segments(turns: Column) -> Column:
    """Two segments a turn: its head, and its text with the end mark."""
    return F.flatten(F.transform(turns, lambda t: F.array(
        F.struct(_head(t["role"]).alias("text"), F.lit(False).alias("learned")),
        F.struct(F.concat(F.coalesce(t["text"], F.lit("")), F.lit(END)).alias("text"), F.coalesce(t["role"] == "assistant", F.lit(False)).alias("learned")))))


def format_preferences(turns: DataFrame, pair_col: str = "pair_id", chosen_col: str = "chosen", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """(pair, ``n_common``, ``prompt``, ``chosen``, ``rejected``) for each pair of conversations.

    ``turns`` has one row per turn; ``chosen`` tells which of the pair's conversations it
    belongs to.  Turns go by number, nulls last, then by role and text; repeated turns stay.
    Roles and texts must be equal, or both null, to be common.  A null
    text is rendered as an empty one.  If one conversation continues the other, the shorter has no completion, and
    neither has one if they are equal or a side is missing from both; if only one side exists its turns are all completion.
    Rows without a pair or a side are left out.

    A pair's turns meet in one row, as a training example must.
    """
    rows = turns.select(F.col(pair_col).alias("pair"), F.col(chosen_col).cast("boolean").alias("side"), F.struct(
        F.col(turn_col).isNull().alias("last"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text")).alias("t")).where("pair is not null and side is not null")
    side = lambda wanted: F.array_sort(F.collect_list(F.when(F.col("side") == wanted, F.col("t"))))
    both = rows.groupBy("pair").agg(side(True).alias("a"), side(False).alias("b"))
    same = F.zip_with("a", "b", lambda x, y: x.isNotNull() & y.isNotNull() & x["role"].eqNullSafe(y["role"]) & x["text"].eqNullSafe(y["text"]))
    differs = F.array_position(same, False)
    common = F.when(differs > 0, differs - 1).otherwise(F.size("a")).cast("int")
    after = lambda c: F.slice(c, F.col("n_common") + 1, F.greatest(F.size(c) - F.col("n_common"), F.lit(0)))
    prompt = F.array_join(F.transform(_segments(F.slice("a", 1, F.col("n_common"))), lambda s: s["text"]), "")
    return both.withColumn("n_common", common).select(
        F.col("pair").alias(pair_col), "n_common", prompt.alias("prompt"), _segments(after("a")).alias("chosen"), _segments(after("b")).alias("rejected"))
