"""Quality classifier trained without labels.

Cheap heuristics vote good, bad or nothing on every document.  Expectation
maximisation estimates from the votes' agreement alone how far each heuristic
can be trusted, which gives every pattern of votes a probability of being
good.  A linear scorer over hashed words and text statistics learns these
probabilities and then judges all documents, those without votes too.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumbung.llm.words import SLICE_ROWS, Words, per_text, slices, words_of

#: The scorer is fitted on about so many documents at most, drawn by their id's hash; votes are counted on all.
TRAINING_DOCUMENTS = 5_000

#: Documents are rejected only if junk is this much more likely than not; a clean document costs more than junk.
LEAST_QUALITY = 0.25

#: Expected share of good documents in a corpus.
GOOD_SHARE = 0.8

WORD_BUCKETS = 1 << 16
LEVELS = 16
GOOD, BAD, NONE = 1, 0, -1

_BYTES = np.arange(256)
_CAPITAL = (_BYTES >= 0x41) & (_BYTES <= 0x5A)
_DIGIT = (_BYTES >= 0x30) & (_BYTES <= 0x39)
_STOP = np.isin(_BYTES, list(b".,;:?!"))
_SYMBOL = np.isin(_BYTES, list(b"#$%&*!|@^~<>=+_{}[]\\/"))
_LETTER = (_BYTES >= 0x80) | ((_BYTES | 0x20) >= 0x61) & ((_BYTES | 0x20) <= 0x7A)
_ODD_END = ~(_LETTER | _DIGIT | np.isin(_BYTES, list(b".,;:?)'\"")))

#: Each labeller reads one statistic: bad outside the first bounds, good within the second, else no vote.
#: Most only know a kind of junk when they see it; its absence says nothing about other kinds.
LABELLERS = {
    "repeats": ((0, 0.15), None),  # words equal to the word before
    "echoes": ((0, 0.3), None),  # words equal to one of the two words before
    "symbols": ((0, 0.04), None),  # symbols among the bytes
    "capitals": ((0, 0.2), None),  # A-Z among the bytes
    "digits": ((0, 0.3), None),
    "odd_ends": ((0, 0.2), None),  # words that end in a symbol
    "stops": ((0.03, 0.8), (0.05, 0.5)),  # words that end a clause or sentence
}


def text_statistics(words: Words) -> np.ndarray:
    """The labellers' statistics, a row per text; NaN for a text without words."""
    count = np.diff(words.offsets).astype(float)
    count[count == 0] = np.nan
    size = np.maximum(np.diff(words.bounds), 1)
    place = np.arange(len(words.hashes)) - np.repeat(words.offsets[:-1], np.diff(words.offsets))
    equal = {lag: (place >= lag) & (words.hashes == np.roll(words.hashes, lag)) for lag in (1, 2)}
    last = words.data[words.ends - 1]
    by_word = {"repeats": equal[1], "echoes": equal[1] | equal[2], "stops": _STOP[last], "odd_ends": _ODD_END[last]}
    by_byte = {"symbols": _SYMBOL, "capitals": _CAPITAL, "digits": _DIGIT}
    columns = [
        per_text(by_word[name], words.offsets) / count
        if name in by_word
        else per_text(by_byte[name][words.data], words.bounds) / size + 0 * count
        for name in LABELLERS
    ]
    return np.column_stack(columns)


def votes(statistics: np.ndarray) -> np.ndarray:
    """Every labeller's vote on every text."""
    found = np.full(statistics.shape, NONE)
    for k, (fair, good) in enumerate(LABELLERS.values()):
        value = statistics[:, k]
        found[(value < fair[0]) | (value > fair[1]), k] = BAD
        if good:
            found[(value >= good[0]) & (value <= good[1]), k] = GOOD
    return found


@dataclass
class LabelModel:
    """The log odds of a good document, and what each labeller's votes add to them."""

    prior: float
    weights: list[dict[int, float]]

    def posterior(self, pattern: tuple[int, ...]) -> float:
        """Probability that a document with these votes is good."""
        score = self.prior + sum(weight[vote] for vote, weight in zip(pattern, self.weights, strict=True))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, score))))


def fit_labellers(patterns: dict[tuple[int, ...], int], rounds: int = 200) -> LabelModel:
    """Accuracies of the labellers by expectation maximisation over counts of vote patterns.

    It starts from the share of good votes, which also settles which class is
    the good one.  Votes cannot tell how common good documents are, so that
    share stays at ``GOOD_SHARE``.  Labellers count as no worse than chance.  A
    missing vote is no evidence: junk of one kind lacks the marks of the others.
    """
    prior = math.log(GOOD_SHARE / (1 - GOOD_SHARE))
    belief = {p: (p.count(GOOD) + 1) / (p.count(GOOD) + 2 * p.count(BAD) + 1.2) for p in patterns}
    for _ in range(rounds):
        weights = []
        for k in range(len(next(iter(patterns)))):
            on_good, on_bad = Counter({GOOD: 1.0, BAD: 1.0}), Counter({GOOD: 1.0, BAD: 1.0})
            for p, n in patterns.items():
                on_good[p[k]] += belief[p] * n
                on_bad[p[k]] += (1 - belief[p]) * n
            scale = math.log(sum(on_bad.values()) / sum(on_good.values()))
            odds = {v: math.log(on_good[v] / on_bad[v]) + scale for v in (GOOD, BAD)}
            weights.append({GOOD: max(0.0, odds[GOOD]), BAD: min(0.0, odds[BAD]), NONE: 0.0})
        model = LabelModel(prior, weights)
        updated = {p: model.posterior(p) for p in patterns}
        moved = max(abs(updated[p] - belief[p]) for p in patterns)
        belief = updated
        if moved < 1e-6:
            break
    return model


def features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every word, and per text the buckets of its statistics' levels."""
    buckets = (words.hashes >> np.uint64(48)).astype(np.int64)
    levels = np.nan_to_num(np.ceil(np.sqrt(text_statistics(words)) * (LEVELS - 2)), nan=LEVELS - 1).astype(np.int64)
    return buckets, WORD_BUCKETS + np.arange(len(LABELLERS)) * LEVELS + np.minimum(levels, LEVELS - 1)


def linear_scores(weights: np.ndarray, buckets: np.ndarray, levels: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Log odds of good text: the mean weight of the words and the weights of the statistics."""
    count = np.maximum(np.diff(offsets), 1)
    return per_text(weights[buckets], offsets) / count + weights[levels].sum(axis=1) + weights[-1]


def train_scorer(words: Words, good: np.ndarray, steps: int = 60, rate: float = 0.1) -> np.ndarray:
    """Weights of the logistic scorer for texts that are good with the given probabilities (Adam, full batches)."""
    buckets, levels = features(words)
    count = np.diff(words.offsets)
    weights = np.zeros(WORD_BUCKETS + len(LABELLERS) * LEVELS + 1)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        scores = linear_scores(weights, buckets, levels, words.offsets)
        error = (1 / (1 + np.exp(-scores)) - good) / max(len(good), 1)
        gradient = np.bincount(buckets, np.repeat(error / np.maximum(count, 1), count), len(weights))
        gradient += np.bincount(levels.ravel(), np.repeat(error, levels.shape[1]), len(weights))
        gradient[-1] = error.sum()
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    return weights


def count_votes(docs: DataFrame, text_column: str = "text") -> dict[tuple[int, ...], int]:
    """How many of all documents got each pattern of votes; their number is bounded by the labellers'."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in slices(batches):
            patterns, times = np.unique(votes(text_statistics(words_of(batch.column(0)))), axis=0, return_counts=True)
            seen.update(dict(zip(map(tuple, patterns.tolist()), times.tolist(), strict=True)))
        if seen:
            yield pa.RecordBatch.from_pydict({"pattern": [list(p) for p in seen], "documents": list(seen.values())})

    counted = docs.select(text_column).mapInArrow(count, "pattern array<long>, documents long")
    return {tuple(row[0]): row[1] for row in counted.groupBy("pattern").agg(F.sum("documents")).collect()}


def fit_scorer(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> np.ndarray | None:
    """The scorer's weights, or None for a table without documents.

    Training runs in one task on the drawn sample, whose size is bounded.
    """
    patterns = count_votes(docs, text_column)
    if not patterns:
        return None
    labels = fit_labellers(patterns)
    part = min(1.0, TRAINING_DOCUMENTS / sum(patterns.values()))
    # Rows without an id are drawn by their place.
    chance = F.when(F.col(id_column).isNotNull(), F.xxhash64(F.lit("sample"), F.col(id_column)))
    chance = chance.otherwise(F.xxhash64(F.lit("sample"), F.monotonically_increasing_id()))
    drawn = F.pmod(chance, F.lit(1 << 30)) < int(part * (1 << 30))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = [batch.column(0).cast(pa.large_string()) for batch in batches]
        words = words_of(pa.chunked_array(texts, pa.large_string()).combine_chunks())
        given = votes(text_statistics(words)).tolist()
        good = np.array([labels.posterior(tuple(pattern)) for pattern in given])
        yield pa.RecordBatch.from_pydict({"weights": [train_scorer(words, good).tolist()]})

    sample = docs.where(drawn).select(text_column).repartition(1)
    return np.array(sample.mapInArrow(train, "weights array<double>").collect()[0][0])


def score_quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with ``quality``, the probability of good text, and ``good``, whether it is enough to stay.

    Null and empty texts get no votes and are judged by the scorer as texts
    without words.  Repeated rows get equal scores, and an empty table stays
    empty.  Columns named ``quality`` or ``good`` are replaced.
    """
    docs = docs.drop("quality", "good")
    weights = fit_scorer(docs, id_column, text_column)
    if weights is None:
        return docs.withColumns({"quality": F.lit(None).cast("double"), "good": F.lit(None).cast("boolean")})
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def quality(texts: pa.Array) -> pa.Array:
        scores = [np.zeros(0)]
        for first in range(0, len(texts), SLICE_ROWS):
            words = words_of(texts.slice(first, SLICE_ROWS))
            scores.append(linear_scores(shared.value, *features(words), words.offsets))
        return pa.array(1 / (1 + np.exp(-np.concatenate(scores))))

    return docs.withColumn("quality", quality(text_column)).withColumn("good", F.col("quality") >= LEAST_QUALITY)
