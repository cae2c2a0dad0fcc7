"""Hashed maximum-entropy language model with class-factored softmax.

The chance of a token is the chance of its class in its context times its
chance within the class.  Classes are predicted by a log-linear model over
hashed n-gram and skip features; within a class, tokens go by their training
counts.  Every training partition runs gradient updates from the same start,
and each feature's weights are averaged over the partitions that saw it.  All
chances of a context add up to one, tokens never seen included.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumbung.llm.words import Words, mix, slices, words_of
from lumbung.session import materialize

#: The most frequent tokens have a class each; the others share classes by their last two bytes.
OWN_CLASSES = 32
SHARED_CLASSES = 32
CLASSES = OWN_CLASSES + SHARED_CLASSES

#: The weight table has a row for about so many distinct tokens; features are hashed into the rows.
TOKENS_A_ROW = 4
#: Its least and most rows; each task holds the table, 16 MB at most.
FEWEST_ROWS, MOST_ROWS = 1 << 10, 1 << 16
#: Words before the token that make up each feature: one, two, and the one before the last.
CONTEXTS = ((1,), (1, 2), (2,))
#: Tokens per gradient update, and the size of its step.
TOKENS_A_STEP = 8192
STEP = 0.1
#: Groups of at most so many gradients are added up row by row; numpy adds up to eight in plain order.
SHORT_GROUP = 8

#: Counts of so many most frequent tokens go to every executor; the rest are joined.
NEAR_COUNTS = 1 << 18

END = np.uint64(0x5DEECE66D1234567)


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and endings of all tokens, an end after every text included, and where each text begins."""
    words: Words = words_of(texts)
    ends = words.offsets[1:]
    last = words.data[words.ends - 1].astype(np.uint64)
    before = words.data[np.maximum(words.ends - 2, 0)].astype(np.uint64)
    ending = (mix(last * np.uint64(256) + before) % np.uint64(SHARED_CLASSES)).astype(np.int64)
    return (
        np.insert(words.hashes, ends, END),
        np.insert(ending, ends, 0) + OWN_CLASSES,
        words.offsets + np.arange(len(words.offsets)),
    )


def table_rows(distinct_tokens: int) -> int:
    """Rows of the weight table for so many distinct tokens, a power of two."""
    return min(max(FEWEST_ROWS, 1 << (distinct_tokens // TOKENS_A_ROW).bit_length()), MOST_ROWS)


def contexts_of(tokens: np.ndarray, offsets: np.ndarray, table: int) -> np.ndarray:
    """Rows of every token's features in a table of so many; what lies before a text counts as its end does."""
    place = np.arange(len(tokens)) - np.repeat(offsets[:-1], np.diff(offsets))
    lagged = {lag: np.where(place >= lag, np.roll(tokens, lag), END) for lag in (1, 2)}
    rows = []
    for k, lags in enumerate(CONTEXTS):
        joint = np.full(len(tokens), k + 1, np.uint64)
        for lag in lags:
            joint = mix(joint * np.uint64(0x9E3779B97F4A7C15) + lagged[lag])
        rows.append((joint % np.uint64(table)).astype(np.int64))
    return np.stack(rows)


def log_chances(weights: np.ndarray, bias: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Natural logarithms of every class's chance in the given contexts."""
    scores = weights.take(rows[0], axis=0)
    for more in rows[1:]:
        scores += weights.take(more, axis=0)
    scores += bias
    scores -= scores.max(axis=1, keepdims=True)
    scores -= np.log(np.exp(scores).sum(axis=1, keepdims=True))
    return scores


def group_sums(values: np.ndarray, order: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of the rows of ``values`` by group; ``order`` lists the rows by group, and groups begin at ``starts``.

    Most groups are short, and ``reduceat`` is slow on those: they are added up row by row, all groups at once.
    Both ways add in the same order, so the sums are those of ``reduceat`` to the last bit.
    """
    lengths = np.diff(starts, append=len(order))
    sums = values.take(order[starts], axis=0)
    short = np.flatnonzero((lengths > 1) & (lengths <= SHORT_GROUP))
    short = short[np.argsort(-lengths[short], kind="stable")]
    rest = values.take(order[starts[short] + 1], axis=0)
    for place in range(2, SHORT_GROUP):
        longer = np.count_nonzero(lengths[short] > place)
        rest[:longer] += values.take(order[starts[short[:longer]] + place], axis=0)
    sums[short] += rest
    long = lengths > SHORT_GROUP
    if long.any():
        rows = order[np.repeat(long, lengths)]
        sums[long] = np.add.reduceat(values.take(rows, axis=0), np.cumsum(lengths[long]) - lengths[long], axis=0)
    return sums


def update(weights: np.ndarray, seen: np.ndarray, bias: np.ndarray, rows: np.ndarray, classes: np.ndarray) -> None:
    """One gradient step; ``seen`` holds each row's squared gradients so far and shortens its steps."""
    gradient = log_chances(weights, bias, rows)
    np.exp(gradient, out=gradient)
    gradient[np.arange(len(classes)), classes] -= 1
    for feature in rows:
        order = np.argsort(feature.astype(np.uint16), kind="stable")
        ordered = feature[order]
        starts = np.flatnonzero(np.diff(ordered, prepend=-1))
        touched = ordered[starts]
        total = group_sums(gradient, order, starts)
        squares = seen[touched] + np.einsum("ij,ij->i", total, total)
        seen[touched] = squares
        total *= (STEP / np.sqrt(squares / CLASSES + 1e-2))[:, None]
        weights[touched] = weights.take(touched, axis=0) - total


@dataclass
class LanguageModel:
    """A trained model: what every executor needs, and the table of all token counts."""

    shared: Broadcast
    counts: DataFrame
    train_tokens: int
    distinct_tokens: int


def _class_of(tokens: np.ndarray, endings: np.ndarray, own: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(own, tokens), len(own) - 1)
    return np.where(own[at] == tokens, at, endings)


def count_tokens(docs: DataFrame) -> DataFrame:
    """``token``, ``ending`` and ``count`` of every distinct token of the texts in the first column."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted(held: list) -> pa.RecordBatch:
            tokens, first, times = np.unique(np.concatenate([t for t, _ in held]), return_index=True, return_counts=True)
            endings = np.concatenate([e for _, e in held])[first]
            return pa.RecordBatch.from_arrays([pa.array(tokens.view(np.int64)), pa.array(endings), pa.array(times)], names=["token", "ending", "count"])

        held, size = [], 0
        for piece in slices(batches):
            tokens, endings, _ = tokens_of(piece.column(0))
            held.append((tokens, endings))
            size += len(tokens)
            if size > 4_000_000:
                yield counted(held)
                held, size = [], 0
        if held:
            yield counted(held)

    partial = docs.mapInArrow(count, "token long, ending long, count long")
    return partial.groupBy("token").agg(F.first("ending").alias("ending"), F.sum("count").alias("count"))


def train(docs: DataFrame, text_column: str = "text") -> LanguageModel:
    """Learn from all texts of ``docs``; null texts are empty and consist of their end.

    One pass counts the tokens, a second trains the class model.
    """
    docs = docs.select(text_column)
    counts = materialize(count_tokens(docs))
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).head()
    frequent = counts.orderBy(F.desc("count"), "token").limit(NEAR_COUNTS).toArrow()
    known = frequent["token"].to_numpy().view(np.uint64)
    times = frequent["count"].to_numpy()
    own = np.sort(known[:OWN_CLASSES]) if len(known) else np.array([END])
    is_own = F.col("token").isin([int(token) for token in own.view(np.int64)])
    by_ending = counts.where(~is_own).groupBy("ending").agg(F.sum(F.col("count") + 1)).collect()
    # Each shared class keeps the share of one more token for those never seen; without any training, so does the end's.
    mass = np.where(np.arange(CLASSES) < (OWN_CLASSES if len(known) else 0), 0.0, 1.0)
    mass[np.searchsorted(own, known[:OWN_CLASSES])] += times[:OWN_CLASSES] + 1
    for ending, tokens in by_ending:
        mass[ending] += tokens
    with np.errstate(divide="ignore"):  # A small vocabulary leaves classes empty; their chance is 0.
        bias, mass = np.log(mass / mass.sum()).astype(np.float32), np.log10(mass)
    table = table_rows(distinct)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, seen, learnt = np.zeros((table, CLASSES), np.float32), np.zeros(table, np.float32), 0
        for piece in slices(batches):
            tokens, endings, offsets = tokens_of(piece.column(0))
            rows, classes = contexts_of(tokens, offsets, table), _class_of(tokens, endings, own)
            for first in range(0, len(tokens), TOKENS_A_STEP):
                part = slice(first, first + TOKENS_A_STEP)
                update(weights, seen, bias, rows[:, part], classes[part])
            learnt += len(tokens)
        for touched in np.array_split(np.flatnonzero(seen), 16):
            yield pa.RecordBatch.from_pydict(
                {"row": touched, "weights": [row.tobytes() for row in weights[touched]], "tokens": np.full(len(touched), learnt)}, schema=learnt_rows
            )

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, tokens = np.zeros((table, CLASSES)), np.zeros(table)
        for batch in batches:
            rows, share = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            np.add.at(sums, rows, np.frombuffer(b"".join(batch.column(1).to_pylist()), np.float32).reshape(-1, CLASSES) * share[:, None])
            np.add.at(tokens, rows, share)
        seen = np.flatnonzero(tokens)
        means = (sums[seen] / tokens[seen, None]).astype(np.float32)
        yield pa.RecordBatch.from_pydict({"row": seen, "weights": [row.tobytes() for row in means]}, schema=pa.schema(list(learnt_rows)[:2]))

    learnt_rows = pa.schema([("row", pa.int64()), ("weights", pa.binary()), ("tokens", pa.int64())])
    learnt = docs.mapInArrow(learn, "row long, weights binary, tokens long")
    means = learnt.repartition("row").mapInArrow(average, "row long, weights binary").toArrow()
    weights = np.zeros((table, CLASSES), np.float32)
    weights[means["row"].to_numpy()] = np.frombuffer(b"".join(means["weights"].to_pylist()), np.float32).reshape(-1, CLASSES)
    order = np.argsort(known)
    shared = docs.sparkSession.sparkContext.broadcast((weights, bias, own, mass, known[order], times[order]))
    return LanguageModel(shared, counts, total, distinct)


def score(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, ``n_tokens``, ``n_known``, ``base_score``, ``score``.

    Scores are log10 probabilities of the whole text and its end: ``score`` by
    the model, ``base_score`` by token counts alone, each plus one.  Null texts
    are empty.  Ids may be null or repeat.  Counts of tokens beyond the frequent ones
    come by a join over the token, so no executor holds the whole vocabulary.
    """
    docs = docs.select(F.col(id_column).alias("_id"), F.col(text_column))
    id_type = docs.schema["_id"].dataType.simpleString()
    shared = model.shared

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias, own, mass, known, times = shared.value
        for piece in slices(batches):
            tokens, endings, offsets = tokens_of(piece.column(1))
            rows, classes = contexts_of(tokens, offsets, len(weights)), _class_of(tokens, endings, own)
            chance = np.empty(len(tokens))
            for first in range(0, len(tokens), TOKENS_A_STEP):
                part = slice(first, first + TOKENS_A_STEP)
                chances = log_chances(weights, bias, rows[:, part])
                chance[part] = chances[np.arange(len(chances)), classes[part]]
            chance = chance / np.log(10) - mass[classes]
            at = np.minimum(np.searchsorted(known, tokens), max(len(known) - 1, 0))
            near = known[at] == tokens if len(known) else np.zeros(len(tokens), bool)
            count = np.where(near, np.log10(times[at] + 1.0), 0.0) if len(known) else np.zeros(len(tokens))
            far = np.split(tokens.view(np.int64)[~near], np.cumsum(np.add.reduceat(~near, offsets[:-1]))[:-1])
            yield pa.RecordBatch.from_arrays(
                [
                    piece.column(0),
                    pa.array(np.diff(offsets)),
                    pa.array(np.add.reduceat(near.astype(np.int64), offsets[:-1])),
                    pa.array(np.add.reduceat(count, offsets[:-1])),
                    pa.array(np.add.reduceat(chance, offsets[:-1])),
                    pa.ListArray.from_arrays(np.cumsum([0, *map(len, far)]).astype(np.int32), np.concatenate(far)),
                ],
                names=["_id", "_tokens", "_near", "_count", "_class", "_far"],
            )

    kind = f"_id {id_type}, _tokens long, _near long, _count double, _class double, _far array<long>"
    measured = materialize(docs.mapInArrow(measure, kind).withColumn("_row", F.monotonically_increasing_id()))
    far = measured.select("_row", F.explode("_far").alias("token")).groupBy("_row", "token").agg(F.count("*").alias("_times"))
    joined = far.join(model.counts.select("token", "count"), "token")
    sums = joined.groupBy("_row").agg(
        F.sum("_times").alias("_known"), F.sum(F.col("_times") * F.log10(F.col("count") + 1)).alias("_more")
    )
    count = F.col("_count") + F.coalesce("_more", F.lit(0.0))
    space = F.log10(F.lit(float(model.train_tokens + model.distinct_tokens + 1)))
    return measured.join(sums, "_row", "left").select(
        F.col("_id").alias(id_column),
        F.col("_tokens").alias("n_tokens"),
        (F.col("_near") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        (count - F.col("_tokens") * space).alias("base_score"),
        (count + F.col("_class")).alias("score"),
    )


def held_out(key: Column, parts: int = 7, part: int = 2) -> Column:
    """Whether the row belongs to the held-out part, by the checksum of its key as text."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % parts == part, F.lit(False))
