"""Hashes of all words of many texts at once.

A word is a run of characters other than ASCII white space (or other than the
given separators), with A-Z in lower case.  The work is done on the column's UTF-8 bytes with numpy, so no Python
string is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Bytes hashed at a time; a word that is longer is hashed whole all the same.
BLOCK = 1 << 16

#: Texts handled at a time; arrays over their bytes take several times their size.
SLICE_ROWS = 500

_BYTES = np.arange(256)
IS_SPACE = (_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D))
#: All of ASCII but letters and digits: what separates terms, which hold no punctuation.
IS_SYMBOL = (_BYTES < 0x80) & ~np.isin(_BYTES, np.frombuffer(b"0123456789" + bytes(range(65, 91)) + bytes(range(97, 123)), np.uint8))
_LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 0x20, _BYTES)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


_EXACT_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_VALUE = _EXACT_VALUE[_LOWER]
_BASE = 0x9E3779B97F4A7C15 | 1


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers_up_to(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, kept for blocks of the usual size."""
    size = 2 * BLOCK
    if count > size:
        return _powers(_BASE, count), _powers(pow(_BASE, -1, 1 << 64), count)
    if size not in _POWERS:
        _POWERS[size] = _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)
    return _POWERS[size]


@dataclass
class Words:
    """Words of a column of texts: their hashes, where each text's words begin, and the texts' bytes."""

    hashes: np.ndarray  # uint64, all texts' words in order
    offsets: np.ndarray  # text k has the words offsets[k] to offsets[k + 1]
    data: np.ndarray  # uint8, all texts' bytes
    bounds: np.ndarray  # text k has the bytes bounds[k] to bounds[k + 1]
    ends: np.ndarray  # where each word ends in data
    starts: np.ndarray  # where each word begins in data


def words_of(texts: pa.Array, separators: np.ndarray = IS_SPACE, exact: bool = False) -> Words:
    """The words of every text; a null text has none, like an empty one.

    ``separators`` tells for every byte whether it stands between words.  With
    ``exact``, upper and lower case make different words.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"") if texts.null_count else texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = texts.buffers()
    bounds = np.frombuffer(offset_buffer, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer and data_buffer.size else np.zeros(0, np.uint8)
    data, bounds = data[bounds[0] : bounds[-1]], bounds - bounds[0]
    solid = ~separators[data]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    first[inner] = solid[inner]
    last[inner - 1] = solid[inner - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = np.empty(len(starts), np.uint64)
    values = _EXACT_VALUE if exact else _VALUE
    done = 0
    while done < len(starts):
        begin = starts[done]
        until = max(done + 1, int(np.searchsorted(ends, begin + BLOCK, "right")))
        stop = ends[until - 1]
        powers, inverse = _powers_up_to(stop - begin + 1)
        sums = np.zeros(stop - begin + 1, np.uint64)
        np.cumsum(values[data[begin:stop]] * powers[: stop - begin], out=sums[1:])
        s, e = starts[done:until] - begin, ends[done:until] - begin
        hashes[done:until] = (sums[e] - sums[s]) * inverse[s]
        done = until
    return Words(mix(hashes), np.searchsorted(starts, bounds), data, bounds, ends, starts)


def slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches."""
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def with_fields(docs: DataFrame, fields: str) -> StructType:
    """The schema of ``docs`` with more ``fields`` after its own."""
    return StructType([*docs.schema.fields, *StructType.fromDDL(fields).fields])


def per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` within each text; 0 where it has none."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.float64)])
    return sums[offsets[1:]] - sums[offsets[:-1]]
