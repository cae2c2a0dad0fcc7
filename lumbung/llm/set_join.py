"""Exact similarity join of documents by the Jaccard coefficient of their word shingles.

Sets are indexed by their rarest shingles: two similar sets must share one of
those.  Two kinds of work are skipped.  Within an index list, sets stand in
order of size and position, and whole blocks are passed over when even full
agreement from there on could not make a pair similar.  Across lists, the
answers of one leading set are computed first, and what they imply for the
others is derived from them: sets that the leader already ties together need
no comparison, and the overlaps with the leader bound all other overlaps.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumbung.llm.components import connected_components
from lumbung.llm.words import mix, slices, words_of
from lumbung.session import materialize

#: So many of the most frequent shingles are ordered by their counts, the others by hash.  Any order
#: gives the same pairs; with this one, index lists stay short.
COUNTED_SHINGLES = 1 << 18
#: Sets of a run compared at a time.
BLOCK = 256

#: Documents that take part in a comparison are marked in a table of 2 ** MARK_BITS places, built in parts.
MARK_BITS, MARK_PART_BITS = 23, 17

_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes; a shorter text is one shingle, an empty one none."""
    words = words_of(texts)
    hashes, offsets = words.hashes, words.offsets
    joint = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for k in range(width):
        joint = joint * _STEP + hashes[k : k + len(joint)]
    joint = mix(joint).view(np.int64)
    sets = []
    for begin, end in zip(offsets[:-1], offsets[1:], strict=True):
        if end - begin >= width:
            sets.append(np.unique(joint[begin : end - width + 1]))
        elif end > begin:
            whole = np.array([end - begin], np.uint64)
            for k in range(begin, end):
                whole = mix(whole * _STEP + hashes[k : k + 1])
            sets.append(whole.view(np.int64))
        else:
            sets.append(np.zeros(0, np.int64))
    return sets


def frequent_shingles(docs: DataFrame, width: int) -> np.ndarray:
    """The most frequent shingles of all documents, rarest first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted(held: list[np.ndarray]) -> pa.RecordBatch:
            shingles, times = np.unique(np.concatenate(held), return_counts=True)
            often = times > 1
            return pa.RecordBatch.from_arrays([pa.array(shingles[often]), pa.array(times[often])], names=["shingle", "times"])

        held, size = [], 0
        for batch in slices(batches):
            held += shingle_sets(batch.column(0), width)
            size = sum(map(len, held))
            if size > 8_000_000:
                yield counted(held)
                held = []
        if held:
            yield counted(held)

    counts = docs.select("_text").mapInArrow(count, "shingle long, times long")
    counts = materialize(counts.groupBy("shingle").agg(F.sum("times").alias("times")))
    # How many shingles occur so often, from the most frequent on, tells where to cut.
    upto = Window.orderBy(F.desc("times")).rowsBetween(Window.unboundedPreceding, 0)
    sizes = counts.groupBy("times").agg(F.count("*").alias("n")).withColumn("n", F.sum("n").over(upto))
    least = sizes.where(F.col("n") <= COUNTED_SHINGLES).agg(F.min("times")).first()[0]
    top = counts.where(F.col("times") >= F.lit(least)).toArrow()
    return top.column("shingle").to_numpy()[np.lexsort((top.column("shingle").to_numpy(), top.column("times").to_numpy()))]


def needed_overlap(left, right, percent: int):
    """Least common shingles of similar sets of these sizes."""
    return -(-percent * (left + right) // (100 + percent))


def similar_documents(
    docs: DataFrame, percent: int = 80, width: int = 5, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: id, ``n_shingles``, ``component_id``.

    Documents link when the Jaccard coefficient of their shingle sets is at
    least ``percent`` hundredths.  ``component_id`` is the smallest id reachable
    over links.  Null texts and texts without words have no shingles and link
    with nothing.  Equal sets always link.  Ids must be unique and not null.
    """
    docs = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text"))
    id_type = docs.schema["_id"].dataType.simpleString()
    counted = frequent_shingles(docs, width)
    by_hash = np.argsort(counted)
    order = docs.sparkSession.sparkContext.broadcast((counted[by_hash], by_hash))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, place = order.value
        for batch in slices(batches):
            sets = shingle_sets(batch.column(1), width)
            firsts = []
            for shingles in sets:
                length = len(shingles) - -(-percent * len(shingles) // 100) + 1 if len(shingles) else 0
                if length and len(known):
                    at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
                    often = known[at] == shingles
                    late = np.argsort(place[at[often]])
                    shingles = np.concatenate([shingles[~often], shingles[often][late]])
                firsts.append(shingles[:length])
            yield pa.RecordBatch.from_pydict(
                {
                    "_id": batch.column(0),
                    "_size": pa.array([len(s) for s in sets], pa.int64()),
                    "_digest": pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    "_outline": pa.array([outline(s) for s in sets], pa.binary()),
                    "_firsts": pa.ListArray.from_arrays(
                        np.cumsum([0, *map(len, firsts)]).astype(np.int32), np.concatenate([np.zeros(0, np.int64), *firsts])
                    ),
                }
            )

    indexed = materialize(docs.mapInArrow(index, f"_id {id_type}, _size long, _digest binary, _outline binary, _firsts array<long>"))
    order.destroy()
    # Equal sets have equal answers: one of them is joined for all.
    equal = indexed.where("_size > 0").groupBy("_digest").agg(F.min("_id").alias("_same"), F.min_by("_firsts", "_id").alias("_firsts"), F.first("_size").alias("_size"))
    entries = equal.select(F.col("_same").alias("_id"), "_size", F.posexplode("_firsts").alias("_at", "_shingle"))
    lists = entries.repartition("_shingle").sortWithinPartitions("_shingle", "_size", "_id")
    kind = f"_shingle long, _id {id_type}, _size long, _at int, _lead {id_type}"
    runs = materialize(lists.mapInArrow(_leading(percent), kind))
    # The set with the fewest rarer shingles is most like the others of its run, so its answers settle the most.
    central = runs.groupBy("_shingle", F.col("_lead").alias("_first")).agg(F.min(F.struct("_at", "_size", "_id"))["_id"].alias("_lead"))
    shared = runs.withColumnRenamed("_lead", "_first").join(central, ["_shingle", "_first"]).drop("_first")
    shared = materialize(shared)
    outlines = indexed.select("_id", "_outline")

    def overlaps(pairs: DataFrame) -> DataFrame:
        """Sizes and common shingles of the pairs that can be similar at all."""
        drawn = pairs.join(outlines.withColumnsRenamed({"_id": "_lead", "_outline": "_lead_outline"}), "_lead")
        drawn = drawn.join(outlines, "_id").select("_lead", "_id", "_lead_outline", "_outline")
        possible = materialize(drawn.mapInArrow(_possible(percent), f"_lead {id_type}, _id {id_type}"))
        ids = possible.select("_id").union(possible.select("_lead"))
        wanted = docs.sparkSession.sparkContext.broadcast(_marked_ids(ids))

        def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                batch = batch.filter(pa.array(wanted.value[batch.column(2).to_numpy()] == 1))
                sets = shingle_sets(batch.column(1), width)
                ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                sets = pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int64), *sets]))
                yield pa.RecordBatch.from_arrays([batch.column(0), sets], names=["_id", "_set"])

        # Made from the few texts concerned, which is cheaper than to keep all sets.
        sets = docs.withColumn("_mark", _mark("_id")).mapInArrow(spell, f"_id {id_type}, _set array<long>")
        leads = sets.withColumnsRenamed({"_id": "_lead", "_set": "_lead_set"})
        both = possible.join(leads, "_lead").join(sets, "_id")
        common = F.size(F.array_intersect("_set", "_lead_set")).alias("_common")
        return both.select("_lead", "_id", F.size("_set").alias("_size"), F.size("_lead_set").alias("_lead_size"), common)

    similar = F.expr(f"100 * _common >= {percent} * (_size + _lead_size - _common)")
    answers = materialize(overlaps(shared.where("_id != _lead").select("_lead", "_id").distinct()))
    links = answers.where(similar).select("_lead", "_id")
    groups = connected_components(links, "_lead", "_id")
    rest = (
        shared.join(answers.select("_lead", "_id", "_common"), ["_lead", "_id"], "left")
        .join(groups.withColumnRenamed("node", "_id"), "_id", "left")
        .withColumn("_group", F.coalesce("component", "_id"))
    )
    run = ["_shingle", "_lead"]
    open_runs = rest.groupBy(*run).agg(F.min("_group").alias("_a"), F.max("_group").alias("_b")).where("_a != _b")
    rest = rest.join(open_runs.select(*run), run, "left_semi")
    known = F.when(F.col("_id") == F.col("_lead"), F.col("_size")).otherwise(F.coalesce("_common", F.lit(-1)))
    rest = rest.select(*run, "_size", "_at", "_id", "_group", known.alias("_common"))
    rest = rest.repartition(*run).sortWithinPartitions(*run, "_size", "_at")

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for members in _runs(batches):
            yield from _open_pairs(members, percent)

    others = rest.mapInArrow(pair, f"_lead {id_type}, _id {id_type}").distinct()
    more = materialize(overlaps(others).where(similar).select("_lead", "_id"))
    # The groups found so far stand for the links within them.
    known = groups.select(F.col("component").alias("_lead"), F.col("node").alias("_id"))
    groups = connected_components(known.unionByName(more), "_lead", "_id")
    linked = indexed.select("_id", "_size", "_digest").join(equal.select("_digest", "_same"), "_digest", "left")
    linked = linked.join(groups.withColumnRenamed("node", "_same"), "_same", "left")
    return linked.select(
        F.col("_id").alias(id_column),
        F.col("_size").alias("n_shingles"),
        F.coalesce("component", "_same", "_id").alias("component_id"),
    )


def outline(shingles: np.ndarray) -> bytes:
    """How many shingles fall into each part of the hash range, about one a part; a byte each."""
    bits = max(1, len(shingles).bit_length() - 1)
    parts = (shingles.view(np.uint64) >> np.uint64(64 - bits)).astype(np.int64)
    return np.minimum(np.bincount(parts, minlength=1 << bits), 255).astype(np.uint8).tobytes()


def most_common(left: bytes, right: bytes) -> int:
    """An upper bound of two sets' common shingles: part by part, the smaller count."""
    a, b = (np.frombuffer(counts, np.uint8).astype(np.int64) for counts in sorted((left, right), key=len))
    return int(np.minimum(a, b.reshape(len(a), -1).sum(axis=1)).sum())


def _possible(percent: int):
    """The task that drops pairs whose outlines rule out enough common shingles."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)
            fits = [most_common(a, b) >= needed_overlap(_count(a), _count(b), percent) for a, b in pairs]
            yield batch.select([0, 1]).filter(pa.array(fits, pa.bool_()))

    return keep


def _count(counts: bytes) -> int:
    return int(np.frombuffer(counts, np.uint8).sum(dtype=np.int64))


def _mark(column: str) -> Column:
    """A row's place in the table of marks."""
    return F.shiftrightunsigned(F.xxhash64(column), 64 - MARK_BITS)


def _marked_ids(rows: DataFrame) -> np.ndarray:
    """A byte per mark: 1 if one of the ids has it.  The table's size does not depend on the data.

    It lets all ids pass that occur in ``rows``, and some others, which do no harm.
    """

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, np.ndarray] = {}
        for batch in batches:
            part, at = np.divmod(batch.column(0).to_numpy(), 1 << MARK_PART_BITS)
            for number in np.unique(part).tolist():
                parts.setdefault(number, np.zeros(1 << MARK_PART_BITS, bool))[at[part == number]] = True
        for number, marks in parts.items():
            yield pa.RecordBatch.from_pydict({"part": [number], "marks": [np.packbits(marks).tobytes()]})

    marks = rows.select(_mark("_id").alias("mark")).distinct()
    parts = marks.repartition(F.shiftright("mark", MARK_PART_BITS)).mapInArrow(mark, "part long, marks binary")
    table = np.zeros((1 << (MARK_BITS - MARK_PART_BITS), 1 << MARK_PART_BITS), np.uint8)
    for number, marks in parts.collect():
        table[number] = np.unpackbits(np.frombuffer(marks, np.uint8))
    return table.ravel()


def _leading(percent: int):
    """The task that keeps the entries which share their shingle with a set of similar size.

    Sets stand in order of size, so a list falls into runs where each set is
    close enough in size to the one before; pairs lie within runs.  ``_lead``
    is the first set of the run and so names it.
    """
    names = ("_shingle", "_id", "_size", "_at")

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, leader, tied = None, None, False  # the entry held back, its leader, and whether it follows another
        for batch in batches:
            columns = [batch.column(name).to_numpy(zero_copy_only=False) for name in names]
            if last is not None:
                columns = [np.concatenate([held, column]) for held, column in zip(last, columns, strict=True)]
            shingle, ids, size, _ = columns
            follows = np.zeros(len(ids), bool)
            follows[1:] = (shingle[1:] == shingle[:-1]) & (size[1:] * percent <= size[:-1] * 100)
            starts = np.maximum.accumulate(np.where(follows, 0, np.arange(len(ids))))
            leaders = ids[starts]
            if leader is not None:
                leaders = np.where(starts == 0, leader, leaders)
                follows[0] = tied
            shared = follows[:-1] | follows[1:]
            if shared.any():
                arrays = [pa.array(column[:-1][shared]) for column in (*columns, leaders)]
                yield pa.RecordBatch.from_arrays(arrays, names=[*names, "_lead"])
            last, leader, tied = [column[-1:] for column in columns], leaders[-1], follows[-1]
        if tied:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*last, np.array([leader]))], names=[*names, "_lead"])

    return lead


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
    """The runs of a partition that is sorted by shingle and leader, one after the other."""
    rest = None
    for batch in batches:
        columns = {name: batch.column(name).to_numpy(zero_copy_only=False) for name in batch.schema.names}
        if rest is not None:
            columns = {name: np.concatenate([rest[name], values]) for name, values in columns.items()}
        shingle, lead = columns["_shingle"], columns["_lead"]
        starts = np.flatnonzero((shingle[1:] != shingle[:-1]) | (lead[1:] != lead[:-1])) + 1
        bounds = [0, *starts.tolist()]
        for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
            yield {name: values[begin:end] for name, values in columns.items()}
        rest = {name: values[bounds[-1] :] for name, values in columns.items()}
    if rest is not None:
        yield rest


def _open_pairs(members: dict[str, np.ndarray], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs of one run that could be similar and that the leader's answers leave open."""
    size, at, ids, group, common = (members[name] for name in ("_size", "_at", "_id", "_group", "_common"))
    for begin in range(0, len(ids), BLOCK):
        left = slice(begin, begin + BLOCK)
        # Sizes rise along the run: no set beyond this one is close enough in size.
        stop = int(np.searchsorted(size, size[left][-1] * 100 // percent, "right"))
        for start in range(begin, stop, BLOCK):
            right = slice(start, min(start + BLOCK, stop))
            after = np.minimum((size[left] - at[left]).max(), (size[right] - at[right]).max())
            if after < needed_overlap(size[left].min(), size[right].min(), percent):
                continue  # the whole block comes too late in its sets
            a, b = np.ix_(np.arange(left.start, min(left.stop, len(ids))), np.arange(right.start, right.stop))
            least = needed_overlap(size[a], size[b], percent)
            fits = (a < b) & (group[a] != group[b]) & (np.minimum(size[a] - at[a], size[b] - at[b]) >= least)
            # Common shingles lie inside or outside the leader; both parts are bounded by its answers.
            inside = np.minimum(common[a], common[b])
            outside = np.minimum(size[a] - common[a], size[b] - common[b])
            fits &= (common[a] < 0) | (common[b] < 0) | (inside + outside >= least)
            first, second = np.nonzero(fits)
            if len(first):
                one, two = ids[first + left.start], ids[second + right.start]
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(one, two)), pa.array(np.maximum(one, two))], names=["_lead", "_id"])
