"""Near duplicates among embedding vectors.

A rotation learnt from a sample turns vectors into balanced binary codes
(iterative quantisation).  The code is cut into pieces, one hash table each;
vectors that agree in a piece are compared by their exact cosine.  The number
of pieces follows from the wanted recall and the angle that vectors at the
threshold have after centring, their length from the number of vectors too, so
buckets keep their size as the table grows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumbung.llm.components import connected_components
from lumbung.session import materialize

#: The rotation is fitted on about so many vectors at most; all vectors are indexed.
SAMPLE = 10_000
#: Chance to find a pair that lies right at the threshold; closer pairs are found more often.
RECALL = 0.98
#: Moving a vector to one more table costs about as much as so many comparisons.
ENTRY = 100
#: Vectors compared in one block; a larger bucket is compared block by block in many tasks.
BLOCK = 1024


def fit_codes(sample: np.ndarray, bits: int, rounds: int = 30, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Mean and projections (dimensions x bits) whose signs are the code.

    One learnt rotation gives a bit per dimension; further rotations from
    other starts give further bits.
    """
    mean = sample.mean(axis=0)
    centred = sample - mean
    _, axes = np.linalg.eigh(centred.T @ centred)
    reduced = centred @ axes
    random, parts = np.random.default_rng(seed), [axes[:, :0]]
    while sum(part.shape[1] for part in parts) < bits:
        turn, _ = np.linalg.qr(random.normal(size=axes.shape))
        for _ in range(rounds):
            left, _, right = np.linalg.svd(np.sign(reduced @ turn).T @ reduced)
            turn = (left @ right).T
        parts.append(axes @ turn)
    return mean, np.hstack(parts)[:, :bits]


def bit_agreement(sample: np.ndarray, threshold: float) -> np.ndarray:
    """For each sampled vector, the chance that it shares a bit with another right at the threshold.

    Bits are signs of centred vectors.  Where the vectors share a direction,
    centring shortens them but not the distance between two, so their angle widens.
    """
    lengths = ((sample - sample.mean(axis=0)) ** 2).sum(axis=1)
    cosine = 1 - (1 - threshold) / np.maximum(lengths, 1e-12)
    return 1 - np.arccos(np.clip(cosine, -1, 1)) / math.pi


def table_sizes(vectors: int, agreement: np.ndarray) -> tuple[int, int]:
    """Bits per table and number of tables for so many vectors, the cheapest that reach ``RECALL``.

    Wider angles need more tables; shorter codes need fewer, but their buckets
    are larger.  One table of no bits compares all vectors.
    """

    def tables(bits: int) -> int:
        missed = 1 - agreement**bits
        enough = 1
        while np.mean(missed**enough) > 1 - RECALL and enough * ENTRY <= ENTRY + vectors:
            enough = max(enough + 1, enough * 17 // 16)
        return enough

    most = min(31, max(6, math.ceil(math.log2(max(vectors, 2))) - 4))
    sizes = [(bits, tables(bits)) for bits in range(most + 1)]
    return min(sizes, key=lambda size: size[1] * (ENTRY + vectors / 2 ** size[0]))


def unit_rows(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors can be compared, and those as rows of length 1 in double precision."""
    rows = [np.array(row, float) if row is not None else np.zeros(0) for row in values.to_pylist()]
    norms = np.array([np.linalg.norm(row) if row.size else 0.0 for row in rows])
    usable = np.isfinite(norms) & (norms > 0)
    return usable, np.array([row / norm for row, norm, fine in zip(rows, norms, usable, strict=True) if fine])


def compare(
    near: np.ndarray, codes: np.ndarray, times: np.ndarray, table: int, blocks: np.ndarray, split: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Links per vector that no earlier table has found, and each vector's smallest index reachable here.

    A vector that stands for several equal ones (``times``) counts as many links.
    """
    if split:
        near = near & (blocks[:, None] != blocks[None, :])
    first, second = np.nonzero(np.triu(near, 1))
    new = ~(codes[first, :table] == codes[second, :table]).any(axis=1)
    first_new, second_new = first[new], second[new]
    count = np.bincount(first_new, times[second_new], len(near)) + np.bincount(second_new, times[first_new], len(near))
    root, before = np.arange(len(near)), None
    while before is None or (root != before).any():
        before = root.copy()
        np.minimum.at(root, first, before[second])
        np.minimum.at(root, second, before[first])
        root = root[root]
    return count, root


def similar_vectors(
    vectors: DataFrame, threshold: float = 0.95, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """One row per vector: id, ``n_links``, ``component_id``, ``kept``.

    Vectors link when their cosine is at least ``threshold``.  A vector that is
    null, zero, or has a null or non-finite component links with nothing, and
    vectors link only with others of as many dimensions.  ``component_id`` is
    the smallest id reachable over links; that vector is the one kept.  Ids
    must be unique and not null.  An empty table gives no rows.
    """
    vectors = vectors.select(F.col(id_column).alias("_id"), F.col(vector_column).cast("array<double>").alias("_vector"))
    peak = F.array_max(F.transform("_vector", F.abs))
    fine = (peak > 0) & (peak < float("inf")) & ~F.exists("_vector", lambda x: x.isNull())
    # Scaled by a power of two, which rounds nothing, no vector is too long or too short to be measured.
    scale = F.pow(F.lit(2.0), -F.floor(F.log2("_peak")))
    scaled = F.get(F.transform(F.array(scale), lambda by: F.transform("_vector", lambda x: x * by)), F.lit(0))
    vectors = vectors.withColumn("_peak", F.when(fine, peak)).select("_id", F.when(F.col("_peak").isNotNull(), scaled).alias("_vector"))
    # Equal vectors have equal answers: one of them is compared for all.
    usable = vectors.where(F.col("_vector").isNotNull()).groupBy("_vector").agg(F.min("_id").alias("_id"), F.count("*").alias("_times"))
    usable = materialize(usable)
    sizes = usable.groupBy(F.size("_vector").alias("size")).count().where("count > 1").orderBy("size").collect()
    found = [_links(usable.where(F.size("_vector") == size), total, threshold) for size, total in sizes]
    nothing = usable.limit(0).select("_id", F.col("_id").alias("_root"), F.col("_times").alias("_links"))
    found = reduce(DataFrame.unionByName, found, nothing)
    counts = found.groupBy("_id").agg(F.sum("_links").alias("_links"))
    groups = connected_components(found, "_id", "_root").withColumnRenamed("node", "_id")
    answers = usable.join(counts, "_id", "left").join(groups, "_id", "left").select(
        "_vector", (F.coalesce("_links", F.lit(0)) + F.col("_times") - 1).alias("_links"), F.coalesce("component", "_id").alias("component")
    )
    joined = vectors.join(answers, "_vector", "left")
    component = F.coalesce("component", "_id")
    return joined.select(
        F.col("_id").alias(id_column),
        F.coalesce("_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        (component == F.col("_id")).alias("kept"),
    )


def _links(usable: DataFrame, total: int, threshold: float) -> DataFrame:
    """``_id``, ``_root`` and ``_links`` for each bucket's linked vectors; all ``total`` vectors differ and have one length."""
    drawn = F.pmod(F.xxhash64(F.lit("sample"), "_id"), F.lit(1 << 30)) < int(min(1.0, SAMPLE / total) * (1 << 30))
    sample = usable.where(drawn).select("_vector").toArrow().column(0).combine_chunks()
    if len(sample) < 2:
        sample = usable.limit(SAMPLE).select("_vector").toArrow().column(0).combine_chunks()
    drawn_units = unit_rows(sample)[1]
    bits, tables = table_sizes(total, bit_agreement(drawn_units, threshold))
    model = usable.sparkSession.sparkContext.broadcast(fit_codes(drawn_units, bits * tables))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mean, projections = model.value
        for batch in batches:
            fine, rows = unit_rows(batch.column(1))
            if len(rows):
                signs = ((rows - mean) @ projections > 0).reshape(len(rows), tables, bits)
                codes = (signs @ (1 << np.arange(bits))).astype(np.int32)
                yield pa.RecordBatch.from_pydict(
                    {
                        "_id": batch.column(0).filter(pa.array(fine)),
                        "_times": batch.column(2).filter(pa.array(fine)),
                        "_unit": pa.array([row.tobytes() for row in rows], pa.binary()),
                        "_codes": pa.array(codes.tolist(), pa.list_(pa.int32())),
                    }
                )

    id_type = usable.schema["_id"].dataType.simpleString()
    coded = materialize(usable.select("_id", "_vector", "_times").mapInArrow(encode, f"_id {id_type}, _times long, _unit binary, _codes array<int>"))
    entries = coded.select("*", F.posexplode("_codes").alias("_table", "_code"))
    # A bucket of more than BLOCK vectors is dealt out in blocks; each pair of blocks meets in one place.
    large = entries.groupBy("_table", "_code").count().where(F.col("count") > BLOCK)
    large = large.select("_table", "_code", F.ceil(F.col("count") / (BLOCK // 2)).cast("int").alias("_parts"))
    entries = entries.join(large, ["_table", "_code"], "left")
    parts = F.coalesce("_parts", F.lit(1))
    entries = entries.withColumn("_block", F.pmod(F.xxhash64("_id"), parts).cast("int"))
    entries = entries.withColumn("_other", F.explode(F.sequence(F.lit(0), parts - 1)))
    place = [F.col("_table"), F.col("_code"), F.least("_block", "_other").alias("_low"), F.greatest("_block", "_other").alias("_high")]
    placed = entries.select("_id", "_times", "_unit", "_codes", *place, "_block")
    keys = ["_table", "_code", "_low", "_high"]
    peers = placed.repartition(*keys).sortWithinPartitions(*keys, "_id")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if rest is None else pa.concat_tables([rest, table]).combine_chunks()
            starts = _group_starts(table, keys)
            rest = table.slice(starts[-1])
            if len(starts) > 1:
                yield from _links_in(table.slice(0, starts[-1]), starts, threshold, tables)
        if rest is not None and rest.num_rows:
            yield from _links_in(rest, np.array([0, rest.num_rows]), threshold, tables)

    return materialize(peers.mapInArrow(link, f"_id {id_type}, _root {id_type}, _links long"))


def _group_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Rows where a new group begins in a sorted table, the first included."""
    changed = np.zeros(table.num_rows, bool)
    changed[0] = True
    for key in keys:
        values = table.column(key).to_numpy()
        changed[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(changed)


def _links_in(table: pa.Table, starts: np.ndarray, threshold: float, tables: int) -> Iterator[pa.RecordBatch]:
    """Link counts and local roots for every group of the table that has links."""
    bounds = np.unique(np.append(starts[starts <= table.num_rows], table.num_rows))
    ids = table.column("_id").combine_chunks()
    units = np.frombuffer(b"".join(table.column("_unit").to_pylist())).reshape(table.num_rows, -1)
    codes = table.column("_codes").combine_chunks().flatten().to_numpy().reshape(-1, tables)
    number, low, high, block, times = (table.column(name).to_numpy() for name in ("_table", "_low", "_high", "_block", "_times"))
    rows, roots, links = [], [], []
    for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
        if end - begin > 1:
            near = units[begin:end] @ units[begin:end].T >= threshold
            if near.sum() > end - begin:
                split = low[begin] != high[begin]
                count, root = compare(near, codes[begin:end], times[begin:end], number[begin], block[begin:end], split)
                linked = np.flatnonzero((root != np.arange(len(root))) | (count > 0))
                rows.append(linked + begin)
                roots.append(root[linked] + begin)
                links.append(count[linked])
    if rows:
        arrays = [ids.take(pa.array(np.concatenate(rows))), ids.take(pa.array(np.concatenate(roots))), pa.array(np.concatenate(links).astype(np.int64))]
        yield pa.RecordBatch.from_arrays(arrays, names=["_id", "_root", "_links"])
