"""Turns of conversations in their order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def gather_turns(conversations: DataFrame) -> DataFrame:
    """conv_id and ``turns``, its (role, text) pairs in order of turn, null first.

    A null role or text becomes empty. Equal turn numbers go by role and text, and
    repeated rows stay. Rows without conv_id make one conversation.
    """
    said = F.struct(*(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    rows = conversations.select("conv_id", "turn", said.alias("said"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "said")
    numbered = rows.select("conv_id", F.struct(F.row_number().over(order).alias("at"), "said.*").alias("turn"))
    turns = F.transform(F.sort_array(F.collect_list("turn")), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return numbered.groupBy("conv_id").agg(turns.alias("turns"))
