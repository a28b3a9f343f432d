"""Conversations from trees of replies: the best branches from the opening message to a last reply.

Branches are found by self joins that double their reach. After k rounds every
message knows its ancestor 2^k steps up and the score of all messages between,
so a tree of depth d takes log d rounds. The same jumps, taken from the chosen
last replies in falling order, name each message of their branches once. Only
ids and scores take part; the texts are joined to the chosen branches at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from patronage.session import stage_table


def _jumps(messages: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Depth and score of every message that a root reaches, and its ancestors 1, 2, 4, ... steps up."""
    spark = messages.sparkSession
    score = F.coalesce(F.nanvl(F.col("score").cast("double"), F.lit(0.0)), F.lit(0.0))
    nodes = (messages.where("tree_id is not null and message_id is not null").groupBy("tree_id", "message_id")
             .agg(F.min("parent_id").alias("up"), F.max(score).alias("total")))
    known = nodes.select("tree_id", F.col("message_id").alias("up"), F.lit(True).alias("known"))
    state = stage_table(spark, nodes.join(known, ["tree_id", "up"], "left").select(
        "tree_id", "message_id", F.when(F.col("known") & (F.col("up") != F.col("message_id")), F.col("up")).alias("up"),
        "total", F.lit(1).cast("long").alias("length")), "replies")
    jumps, left = [], state.where("up is not null").count()
    while left:
        rising = state.where("up is not null")
        jumps.append(rising.select("tree_id", F.col("message_id").alias("at"), "up"))
        above = state.select("tree_id", F.col("message_id").alias("up"), F.col("up").alias("next"),
                             F.col("total").alias("more"), F.col("length").alias("further"))
        raised = rising.join(above, ["tree_id", "up"]).select(
            "tree_id", "message_id", F.col("next").alias("up"), (F.col("total") + F.col("more")).alias("total"),
            (F.col("length") + F.col("further")).alias("length"))
        state = stage_table(spark, state.where("up is null").unionByName(raised), "replies")
        before, left = left, state.where("up is not null").count()
        if left == before:  # Only circles of replies are left; no root leads to them.
            break
    return state.where("up is null").drop("up"), jumps


def best_branches(messages: DataFrame, best: int | None = 1) -> DataFrame:
    """The messages of each tree's best branches: ``tree_id, branch_id, rank, position, message_id``.

    ``messages`` has ``tree_id, message_id, parent_id, score``. A branch runs
    from a message without a known parent to one without replies, whose id
    names the branch. Branches rank by the mean score of their messages (null
    and NaN count as 0), ties by the smaller branch id; ``best`` of each tree
    are kept, all if None. Positions count from 0 at the root. Messages without
    an id, and those that answer each other in a circle, are in no branch. Of
    rows with the same id the smallest parent and the highest score count.
    """
    nodes, jumps = _jumps(messages)
    leaves = nodes
    if jumps:
        leaves = nodes.join(jumps[0].select("tree_id", F.col("up").alias("message_id")), ["tree_id", "message_id"], "left_anti")
    order = Window.partitionBy("tree_id").orderBy(F.desc(F.col("total") / F.col("length")), "message_id")
    rows = leaves.select("tree_id", F.col("message_id").alias("branch_id"), F.row_number().over(order).alias("rank"),
                         (F.col("length") - 1).alias("position"), F.col("message_id").alias("at"))
    if best is not None:
        rows = rows.where(F.col("rank") <= best)
    for k in reversed(range(len(jumps))):
        both = F.array(F.struct("at", "position"), F.struct(F.col("up").alias("at"), (F.col("position") - 2 ** k).alias("position")))
        rows = (rows.join(jumps[k], ["tree_id", "at"], "left")
                .select("tree_id", "branch_id", "rank", F.explode(both).alias("step"))
                .select("tree_id", "branch_id", "rank", "step.position", "step.at").where("at is not null"))
    return rows.withColumnRenamed("at", "message_id")


def branch_turns(messages: DataFrame, best: int | None = 1) -> DataFrame:
    """One conversation per chosen branch: ``tree_id, branch_id, rank, turns`` with (role, text) from the root on.

    ``messages`` also has ``role`` and ``text``, whose nulls become ''. Rows
    with the same id all stay, next to each other by role and text; other
    columns are ignored, and a table without rows gives none.
    """
    texts = messages.select("tree_id", "message_id", F.coalesce("role", F.lit("")).alias("role"),
                            F.coalesce("text", F.lit("")).alias("text"))
    turns = F.sort_array(F.collect_list(F.struct("position", "role", "text")))
    return (best_branches(messages, best).join(texts, ["tree_id", "message_id"])
            .groupBy("tree_id", "branch_id", "rank").agg(turns.alias("turns"))
            .withColumn("turns", F.transform("turns", lambda t: F.struct(t.role.alias("role"), t.text.alias("text")))))
