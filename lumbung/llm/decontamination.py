"""Find passages of benchmark items in documents, and remove the documents that hold any.

The documents of a partition are taken in shards.  A shard's suffixes, the
texts from each word on, are put in order; then every suffix of every item is
looked up by binary search.  All places that share enough words with it stand
next to each other.  Places where neighbouring suffixes of an item are found
one after the other make up its longest match there.

Only item words matter, and a match has no foreign word in it.  So a suffix
that begins with fewer item words than the shortest window is left out of the
order: no search could find it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumbung.llm.query_blocks import query_blocks
from lumbung.llm.words import IS_SYMBOL, slices, with_fields, words_of

#: Bytes of item texts that a task compares with its documents at a time.
BLOCK_BYTES = 1 << 23


@dataclass
class Passages:
    """The suffixes of some items that are long enough to be looked up."""

    ids: pa.Array
    vocabulary: np.ndarray  # hashes of all item words, sorted; a word's number is its place from 1
    words: np.ndarray  # suffix k begins with the word numbers words[k]; 0 beyond a short item
    item: np.ndarray
    at: np.ndarray  # where the suffix begins in its item
    needed: np.ndarray  # how many words a match needs: the window, or the whole of a shorter item


def index_items(items: pa.Table, window: int) -> Passages:
    """The suffixes of the items ``id``, ``text`` that begin a window."""
    items = items.combine_chunks()
    words = words_of(items.column("text"), IS_SYMBOL)
    vocabulary, numbers = np.unique(words.hashes, return_inverse=True)
    counts = np.diff(words.offsets)
    item = np.repeat(np.arange(len(counts)), np.where(counts > 0, np.maximum(counts - window, 0) + 1, 0))
    at = np.arange(len(item)) - np.searchsorted(item, item)
    needed = np.minimum(counts[item], window)
    numbers = np.concatenate([numbers + 1, np.zeros(window, np.int64)])
    heads = numbers[(words.offsets[item] + at)[:, None] + np.arange(window)]
    heads[np.arange(window) >= needed[:, None]] = 0
    ids = items.column("id").combine_chunks() if isinstance(items.column("id"), pa.ChunkedArray) else items.column("id")
    return Passages(ids, vocabulary, heads, item, at, needed)


def _keys(heads: np.ndarray, bits: int) -> list[np.ndarray]:
    """Rows of word numbers packed into integers that are ordered like the rows."""
    each = 62 // bits
    keys = []
    for first in range(0, heads.shape[1], each):
        key = np.zeros(len(heads), np.int64)
        for column in range(first, first + each):
            key <<= bits
            if column < heads.shape[1]:
                key |= heads[:, column]
        keys.append(key)
    return keys


def _search(ordered: list[np.ndarray], wanted: list[np.ndarray], masks: list[np.ndarray], after: bool) -> np.ndarray:
    """Where the wanted rows would stand among the ordered ones: before, or ``after``, all rows that begin like them."""
    low = np.zeros(len(wanted[0]), np.int64)
    high = np.full(len(wanted[0]), len(ordered[0]))
    while (open_ := low < high).any():
        middle = np.minimum((low + high) // 2, len(ordered[0]) - 1)
        less, equal = np.zeros(len(low), bool), np.ones(len(low), bool)
        for key, want, mask in zip(ordered, wanted, masks, strict=True):
            found = key[middle] & mask
            less |= equal & (found < want)
            equal &= found == want
        up = open_ & (less | equal if after else less)
        low = np.where(up, middle + 1, low)
        high = np.where(open_ & ~up, middle, high)
    return low


def matches(hashes: np.ndarray, offsets: np.ndarray, passages: Passages) -> tuple[np.ndarray, ...]:
    """Text, item, first word and number of words of all longest matches, in order of texts."""
    none = (np.zeros(0, np.int64),) * 4
    if not len(passages.item) or not len(hashes):
        return none
    # Word numbers of all texts, with a 0 after each text and for every word that no item has.
    place = np.minimum(np.searchsorted(passages.vocabulary, hashes), len(passages.vocabulary) - 1)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    numbers = np.zeros(len(hashes) + len(offsets), np.int64)
    numbers[np.arange(len(hashes)) + text] = np.where(passages.vocabulary[place] == hashes, place + 1, 0)
    foreign = np.flatnonzero(numbers == 0)
    known = np.repeat(foreign, np.diff(foreign, prepend=-1)) - np.arange(len(numbers))
    suffixes = np.flatnonzero(known >= passages.needed.min())
    if not len(suffixes):
        return none
    width = passages.words.shape[1]
    columns = np.arange(width)
    heads = numbers[np.minimum(suffixes[:, None] + columns, len(numbers) - 1)]
    heads[columns >= known[suffixes][:, None]] = 0
    bits = len(passages.vocabulary).bit_length()
    keys = _keys(heads, bits)
    order = np.lexsort(keys[::-1])
    ordered, suffixes = [key[order] for key in keys], suffixes[order]

    wanted = _keys(passages.words, bits)
    masks = _keys(np.where(columns < passages.needed[:, None], (1 << bits) - 1, 0), bits)
    first, last = (_search(ordered, wanted, masks, after) for after in (False, True))
    times = last - first
    suffix = np.repeat(np.arange(len(times)), times)
    found = suffixes[np.arange(len(suffix)) - np.repeat(np.cumsum(times) - times, times) + first[suffix]]

    # Neighbouring suffixes of one item at neighbouring places belong to one match.
    item, shift = passages.item[suffix], found - passages.at[suffix]
    order = np.lexsort((found, shift, item))
    item, shift, found, needed = item[order], shift[order], found[order], passages.needed[suffix][order]
    begins = np.ones(len(found), bool)
    begins[1:] = (item[1:] != item[:-1]) | (shift[1:] != shift[:-1]) | (found[1:] != found[:-1] + 1)
    begin = np.flatnonzero(begins)
    end = np.append(begin[1:], len(found))[: len(begin)] - 1
    start, size = found[begin], found[end] + needed[end] - found[begin]
    text = np.searchsorted(offsets[1:] + np.arange(1, len(offsets)), start, "right")
    order = np.lexsort((item[begin], start))
    result = text, item[begin], start - offsets[text] - text, size
    return tuple(values[order] for values in result)


def find_passages(
    docs: DataFrame, items: DataFrame, window: int = 10, text_column: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """``docs`` with two more columns: ``n_words`` and ``passages``, an array of ``start``, ``words``, ``item``.

    A word is a run of ASCII letters, digits and other than ASCII characters,
    with A-Z in lower case.  A passage is a longest stretch of at least
    ``window`` words that stands in the document and in the item alike, or the
    whole of an item that is shorter; ``start`` counts the document's words
    from 0.  Passages stand in order and may overlap.

    Null texts, and items without words, match nothing.  Every row is handled
    by itself, so ids may be null or repeat.  Columns of these two names are
    replaced.
    """
    docs = docs.drop("n_words", "passages")
    fields = docs.columns
    id_type = items.schema[item_id].dataType.simpleString()
    kind = f"array<struct<start: long, words: long, item: {id_type}>>"
    found = docs
    parts = []
    for block in query_blocks(items, item_id, item_text, BLOCK_BYTES):
        index = docs.sparkSession.sparkContext.broadcast(index_items(block, window))
        parts.append(f"_passages_{len(parts)}")
        found = found.drop("n_words")
        schema = with_fields(found, f"{parts[-1]} {kind}, n_words long")
        found = found.mapInArrow(_finder(index, found.columns.index(text_column), schema.names), schema)
    return found.select(*fields, "n_words", F.array_sort(F.concat(*parts)).alias("passages"))


def _finder(index, at: int, names: list[str]):
    """The task that adds the passages of one block of items to every document."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = index.value
        for batch in slices(batches):
            words = words_of(batch.column(at), IS_SYMBOL)
            text, item, start, size = matches(words.hashes, words.offsets, passages)
            parts = [pa.array(start), pa.array(size), passages.ids.take(pa.array(item))]
            bounds = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
            listed = pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays(parts, ["start", "words", "item"]))
            yield pa.RecordBatch.from_arrays([*batch.columns, listed, pa.array(np.diff(words.offsets))], names)

    return find


def without_passages(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """The documents that hold no passage of any item, with their own columns."""
    return find_passages(docs, items, window).where(F.size("passages") == 0).select(*docs.columns)


def covered_words(passages: str = "passages") -> Column:
    """How many words of the document lie in a passage at least."""
    start = F.struct(F.lit(0).cast("long").alias("covered"), F.lit(0).cast("long").alias("upto"))

    def add(total: Column, passage: Column) -> Column:
        end = passage["start"] + passage["words"]
        new = F.greatest(end - F.greatest(passage["start"], total["upto"]), F.lit(0))
        return F.struct((total["covered"] + new).alias("covered"), F.greatest(total["upto"], end).alias("upto"))

    return F.aggregate(passages, start, add, lambda total: total["covered"])
