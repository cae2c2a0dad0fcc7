"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumbung.session import materialize

#: So many links are joined up by one task, which takes some 100 MB for them.
TASK_LINKS = 1_000_000


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node with a link to another.

    Each round moves every node to a neighbour of higher priority and keeps
    the links between the groups that form, which shrink fast.  Priorities are
    the ids in one round, which folds a star at once, and random in the next,
    which folds chains.  Once no more than ``TASK_LINKS`` links are left, one
    task joins up the rest.  Links and groups stay distributed, and every round
    is written to the shared checkpoint folder.
    """
    links = materialize(links.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a != b").distinct())
    moves, turn = [], 0
    while links.count() > TASK_LINKS:
        rank = (lambda node: node) if turn % 2 == 0 else (lambda node, turn=turn: F.xxhash64(F.lit(turn), node))
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        best = both.groupBy("a").agg(F.min_by("b", rank(F.col("b"))).alias("b"))
        move = materialize(
            best.select(F.col("a").alias("node"), F.when(rank(F.col("b")) < rank(F.col("a")), F.col("b")).otherwise(F.col("a")).alias("to"))
        )
        moves.append(move)
        for end in ("a", "b"):
            links = links.join(move.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("to", end)
        links = materialize(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
        turn += 1
    kind = links.schema["a"].dataType.simpleString()
    moves.append(materialize(links.coalesce(1).mapInArrow(_join_up, f"node {kind}, to {kind}")))
    if len(moves) == 1:
        return moves[0].withColumnRenamed("to", "component")
    found = moves[0]
    for move in moves[1:]:
        later = move.select(F.col("node").alias("to"), F.col("to").alias("_next"))
        found = found.join(later, "to", "left").select("node", F.coalesce("_next", "to").alias("to"))
    found = materialize(found)
    smallest = found.groupBy("to").agg(F.min("node").alias("component"))
    return found.join(smallest, "to").select("node", "component")


def _join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every node of the links with the smallest node reachable from it."""
    ends = [[column.to_numpy(zero_copy_only=False) for column in batch.columns] for batch in batches if batch.num_rows]
    if not ends:
        return
    count = sum(len(first) for first, _ in ends)
    nodes, place = np.unique(np.concatenate([column for side in zip(*ends, strict=True) for column in side]), return_inverse=True)
    first, second = place[:count], place[count:]
    root, before = np.arange(len(nodes)), None
    while before is None or (root != before).any():
        before = root.copy()
        # Both ends' groups move to the smaller of their roots, then every node follows its root.
        low = np.minimum(before[first], before[second])
        for end in (first, second):
            np.minimum.at(root, before[end], low)
        root = np.minimum(root, root[root])
        root = root[root]
    yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[root])], names=["node", "to"])
