"""Consistent-hash sharding with virtual nodes and bounded loads.

The hash ring is cut into equal cells.  Every shard owns some cells' ends
(its virtual nodes), and a row belongs to the next virtual node clockwise from
its key's cell.  A shard has a bounded capacity: what does not fit continues
clockwise to the next shard with room.  Only one count per cell travels to the
driver, whatever the number of rows.
"""

from __future__ import annotations

import hashlib
import json
from bisect import bisect_left

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The ring has 2 ** CELL_BITS cells; each is ranked by one task, so none should outgrow a task.
CELL_BITS = 14


def virtual_nodes(shards: int, replicas: int) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node in ring order.

    A node's place depends on its shard and replica alone, so one more shard
    leaves the others' nodes where they are.
    """
    nodes = []
    for shard in range(shards):
        for replica in range(replicas):
            place = int.from_bytes(hashlib.blake2b(f"{shard}/{replica}".encode(), digest_size=8).digest(), "big")
            nodes.append((place, shard))
    return [(place >> (64 - CELL_BITS), shard) for place, shard in sorted(nodes)]


def place_cells(counts: dict[int, int], shards: int, replicas: int, slack: float) -> list[dict]:
    """Runs of rows per cell with their shard and first slot: ``{cell, first, last, shard, slot}``.

    Every shard first takes the rows of its own arcs, in ring order, up to its
    capacity; the rest then moves clockwise to the next shard with room.  With
    ``slack`` 0 the capacities add up to the number of rows, so the shards' row
    counts differ by one at most.
    """
    nodes = virtual_nodes(shards, replicas)
    cells = [cell for cell, _ in nodes]
    total = sum(counts.values())
    free = [total // shards + (shard < total % shards) for shard in range(shards)]
    if slack > 0:
        free = [int(-(-total * (1 + slack) // shards))] * shards
    used = [0] * shards
    runs: list[dict] = []
    ahead = list(range(1, len(nodes) + 1))  # where the search for room goes on from a full node

    def take(cell: int, first: int, count: int, shard: int) -> int:
        taken = min(count, free[shard])
        if taken:
            runs.append({"cell": cell, "first": first, "last": first + taken - 1, "shard": shard, "slot": used[shard]})
            free[shard] -= taken
            used[shard] += taken
        return taken

    def with_room(node: int) -> int:
        passed = []
        while free[nodes[node % len(nodes)][1]] == 0:
            passed.append(node % len(nodes))
            node = ahead[node % len(nodes)] % len(nodes)
        for full in passed:
            ahead[full] = node
        return node % len(nodes)

    overflow = []
    for cell in sorted(counts):
        node = bisect_left(cells, cell) % len(nodes)
        taken = take(cell, 0, counts[cell], nodes[node][1])
        if taken < counts[cell]:
            overflow.append((cell, taken, counts[cell] - taken, node))
    for cell, first, left, node in overflow:
        while left:
            node = with_room(node)
            taken = take(cell, first, left, nodes[node][1])
            first, left = first + taken, left - taken
    return runs


def shard_rows(rows: DataFrame, keys: list[str], shards: int, replicas: int = 64, slack: float = 0.0) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 within the shard).

    ``keys`` place a row on the ring; rows with equal keys share a cell, so
    name enough columns that no key holds a large part of a huge table.  Null
    keys are keys like any other, repeated rows each get a slot of their own,
    and an empty table comes back empty.  Columns named ``shard`` or ``slot``
    are replaced.  Ranks within a cell follow the key's hash and then the
    whole row, so a rerun gives the same result.
    """
    if shards < 1 or shards * replicas > 2**CELL_BITS:
        raise ValueError(f"shards * replicas must be from 1 to {2**CELL_BITS}")
    spark = rows.sparkSession
    rows = rows.drop("shard", "slot")
    place = F.xxhash64(*[F.col(key) for key in keys])
    cell = F.shiftrightunsigned(place, 64 - CELL_BITS).cast("int")
    counts = {row[0]: row[1] for row in rows.groupBy(cell.alias("_cell")).count().collect()}
    runs = json.dumps(place_cells(counts, shards, replicas, slack)) if counts else "[]"
    run_type = "array<struct<cell:int,first:bigint,last:bigint,shard:int,slot:bigint>>"
    table = spark.range(1).select(F.inline(F.from_json(F.lit(runs), run_type)))
    in_cell = Window.partitionBy("_cell").orderBy("_place", F.xxhash64(*[F.col(name) for name in rows.columns]))
    ranked = rows.withColumns({"_cell": cell, "_place": place}).withColumn("_rank", F.row_number().over(in_cell) - 1)
    table = table.select(*[F.col(name).alias(f"_run_{name}") for name in ("cell", "first", "last", "shard", "slot")])
    here = (F.col("_cell") == F.col("_run_cell")) & F.col("_rank").between(F.col("_run_first"), F.col("_run_last"))
    return ranked.join(table, here).select(
        *rows.columns,
        F.col("_run_shard").alias("shard"),
        (F.col("_run_slot") + F.col("_rank") - F.col("_run_first")).alias("slot"),
    )
