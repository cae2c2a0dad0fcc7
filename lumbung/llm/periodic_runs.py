"""Find stretches in which a document repeats itself with a period, and collapse them.

Runs with large periods are found through string synchronising sets.  At scale
t, a power of two, a position is in the set if the smallest hash among the
t-word substrings that begin at it and at the next t positions belongs to the
first or the last of them.  That depends on the following 2t words alone, so a
run, which repeats itself, also repeats its set positions: two neighbouring
ones with equal contexts of 2t words lie one period apart.  Each such pair
proposes a period, which is then extended to both sides.  Scale t finds every
period from t to 2t - 1.

Positions within highly periodic regions, whose period is at most t / 4, are left
out of the hashes' comparison, as nearly all of them would enter the set.  Those
regions are known from the smaller scales; the smallest periods of all are found
by comparing every word with the ones right after it.

Substrings are compared by names: two halves' names together give the name of
the whole, so equal names mean equal words.  A word is known by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumbung.llm.words import Words, mix, slices, with_fields, words_of

#: A run holds its period at least so many times.
LEAST_REPEATS = 4
#: Shorter runs than this do not count, as a word may well stand twice in a row.
LEAST_WORDS = 6
#: Scales start at 2 ** FIRST_SCALE words; smaller periods are compared directly.
FIRST_SCALE = 2

RUNS = "array<struct<start: long, length: long, period: long>>"
_STEP = np.uint64(0x9E3779B97F4A7C15)
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


def substring_names(hashes: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Names of all substrings of 1, 2, 4 ... words; equal names mean equal substrings of one text.

    The list ends with the first length of which no substring occurs twice.
    Substrings that occur once get names of their own without being sorted.
    """
    size = len(hashes)
    text = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(offsets))
    _, names, counts = np.unique(mix(hashes + text * _STEP), return_inverse=True, return_counts=True)
    levels, again = [names], counts[names] > 1
    while again.any():
        half = 1 << (len(levels) - 1)
        at = np.flatnonzero(again[:-half] & again[half:]) if half < size else np.zeros(0, np.int64)
        pairs = levels[-1][at] * (2 * size) + levels[-1][at + half]
        _, found, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        names = np.arange(size, 2 * size)
        names[at] = found
        again = np.zeros(size, bool)
        again[at] = counts[found] > 1
        levels.append(names)
    return levels


def _extended(levels: list[np.ndarray], first: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Start, length and period of the longest stretches around ``first`` that keep the period."""
    size = len(levels[0])
    end, start = first.copy(), first.copy()
    for level in range(len(levels) - 1, -1, -1):
        names, step = levels[level], 1 << level
        fits = end + period + step <= size
        fits[fits] = names[end[fits]] == names[(end + period)[fits]]
        end[fits] += step
        fits = start >= step
        fits[fits] = names[start[fits] - step] == names[(start + period)[fits] - step]
        start[fits] -= step
    return np.stack([start, end + period - start, period])


def _distinct(runs: np.ndarray) -> np.ndarray:
    """Each stretch once, with its smallest period, and only those that hold the period often enough."""
    runs = runs[:, runs[1] >= LEAST_REPEATS * runs[2]]
    runs = runs[:, np.lexsort((runs[2], runs[1], runs[0]))]
    new = np.ones(runs.shape[1], bool)
    new[1:] = (runs[:2, 1:] != runs[:2, :-1]).any(axis=0)
    return runs[:, new]


def _small_periods(words: np.ndarray) -> np.ndarray:
    """The runs whose period is below the first scale."""
    found = []
    for period in range(1, 1 << FIRST_SCALE):
        same = np.zeros(max(len(words) - period, 0) + 2, np.int8)
        same[1:-1] = words[period:] == words[:-period]
        edges = np.diff(same)
        start, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        found.append(np.stack([start, end - start + period, np.full(len(start), period)]))
    return _distinct(np.concatenate(found, axis=1))


def _covered(begin: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    """Which positions lie in one of the ranges at least."""
    change = np.bincount(begin, minlength=size + 1) - np.bincount(end, minlength=size + 1)
    return np.cumsum(change)[:size] > 0


def synchronising_pairs(levels: list[np.ndarray], scale: int, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the set at ``2 ** scale`` whose context comes again, and the distance to its next place."""
    width, contexts = 1 << scale, levels[scale + 1]
    size = len(contexts)
    none = np.zeros(0, np.int64)
    at = np.flatnonzero(contexts < size)  # other contexts occur once in any case
    if not len(at):
        return none, none
    # Only the surroundings of such contexts are looked at.
    near = np.flatnonzero(_covered(at, np.minimum(at + width + 1, size), size))
    hashes = mix(levels[scale][near].astype(np.uint64) + np.uint64(scale << 40))
    dense = runs[:, (runs[2] * 4 <= width) & (runs[1] >= width)]
    hashes[_covered(dense[0], dense[0] + dense[1] - width + 1, size)[near]] = _NONE
    least = hashes
    for part in range(scale):
        least = np.minimum(least[: len(least) - (1 << part)], least[1 << part :])
    begin = np.searchsorted(near, at)
    ends = hashes[begin], hashes[begin + width]
    least = np.minimum(least[begin], ends[1])
    chosen = at[(least != _NONE) & ((least == ends[0]) | (least == ends[1]))]
    chosen = chosen[np.argsort(contexts[chosen], kind="stable")]
    first, second = chosen[:-1], chosen[1:]
    distance = second - first
    fits = (contexts[first] == contexts[second]) & (distance >= width) & (distance < 2 * width)
    return first[fits], distance[fits]


def runs_of(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Start, length and smallest period of all runs, in columns; text k has the words offsets[k] to offsets[k + 1]."""
    if not len(hashes):
        return np.zeros((3, 0), np.int64)
    levels = substring_names(hashes, offsets)
    runs = _small_periods(levels[0])
    for scale in range(FIRST_SCALE, len(levels) - 1):
        first, period = synchronising_pairs(levels, scale, runs)
        runs = _distinct(np.concatenate([runs, _extended(levels, first, period)], axis=1))
    runs = runs[:, runs[1] >= LEAST_WORDS]
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _joined(words: Words, kept: np.ndarray) -> pa.Array:
    """Every text's kept words with one space between them."""
    text = np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))[kept]
    starts, ends = words.starts[kept], words.ends[kept]
    inner = np.zeros(len(starts), bool)
    inner[:-1] = text[:-1] == text[1:]
    # A word that is followed by another one of its text also keeps the white space after it.
    inside = _covered(starts, ends + inner, len(words.data)) if len(starts) else np.zeros(len(words.data), bool)
    data = words.data.copy()
    data[ends[inner]] = 0x20
    sizes = np.bincount(text, ends - starts + inner, minlength=len(words.offsets) - 1).astype(np.int64)
    bounds = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.StringArray.from_buffers(len(sizes), pa.py_buffer(bounds), pa.py_buffer(data[inside]))


def collapse_runs(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with three more columns: ``n_words``, ``runs`` and ``collapsed``.

    A run is a longest stretch of words that repeats its first ``period``
    words, at least four times (and for six words at least); the period is the
    smallest one.  ``runs`` stand in order of start and period and count words
    from 0; runs may overlap.  ``collapsed`` is the text with every run cut to
    its first period and one space between words.

    Every row is handled by itself, so ids may be null or repeat.  A null text
    has no words and stays null.  Columns of these three names are replaced.
    """
    docs = docs.drop("n_words", "runs", "collapsed")
    at = docs.columns.index(text_column)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = words_of(batch.column(at), exact=True)
            start, length, period = runs = runs_of(words.hashes, words.offsets)
            text = np.searchsorted(words.offsets, start, "right") - 1
            parts = [pa.array(values) for values in (start - words.offsets[text], length, period)]
            bounds = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
            listed = pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays(parts, ["start", "length", "period"]))
            dropped = _covered(start + period, start + length, len(words.hashes)) if runs.size else np.zeros(len(words.hashes), bool)
            collapsed = _joined(words, np.flatnonzero(~dropped))
            null = batch.column(at).is_null()
            columns = [pa.array(np.diff(words.offsets)), listed, pa.compute.if_else(null, None, collapsed)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "n_words", "runs", "collapsed"])

    return docs.mapInArrow(find, with_fields(docs, f"n_words long, runs {RUNS}, collapsed string"))


def run_digests(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Per document of :func:`collapse_runs`: its longest run, and digests of all runs and of the collapsed text.

    The longest run is the first one of the greatest length, of equal ones that
    with the smallest period; without runs its columns are null.
    """
    def part(run: Column) -> Column:
        return F.struct(run["length"].alias("length"), (-run["start"]).alias("start"), (-run["period"]).alias("period"))

    def line(run: Column) -> Column:
        return F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))

    longest = F.array_max(F.transform("runs", part))
    listed = F.array_join(F.transform("runs", line), "")
    return docs.withColumn("_longest", longest).select(
        id_column,
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("_longest.start")).alias("start"),
        F.col("_longest.length").alias("length"),
        (-F.col("_longest.period")).alias("period"),
        F.expr("1000 * _longest.length div -_longest.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2(F.coalesce("collapsed", F.lit("")), 256).alias("collapsed_sha256"),
    )
