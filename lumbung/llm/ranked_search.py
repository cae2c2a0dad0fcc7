"""Rank all documents for every query text, exactly, by a search over two trees.

Documents and query texts are vectors over the query terms.  Both are grouped
into trees whose nodes hold the greatest value of every coordinate below them.
The product of two nodes therefore bounds the score of every pair below them.
Where it does not exceed the weakest of the best scores that any query of the
node has so far, the whole batch of pairs is passed over; no result is lost.

Each task searches the documents of its partition, and the partitions' best
documents are ranked together at the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lumbung.llm.query_blocks import query_blocks
from lumbung.llm.words import IS_SYMBOL, slices, words_of
from lumbung.session import store

#: Bytes of query texts that are searched for at a time.
BLOCK_BYTES = 1 << 19
#: Children of a node.
FAN = 16
#: Documents are searched in groups whose vectors take so many cells together.
CELLS = 1 << 23


@dataclass
class Node:
    """Some queries in a row: their terms, with the greatest weight of each."""

    first: int
    last: int
    terms: np.ndarray
    weights: np.ndarray
    children: list[Node] = field(default_factory=list)


def term_weight(documents: int, holding: int) -> int:
    """Weight of a term that so many of all documents hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def _joined(nodes: list[Node]) -> Node:
    terms, place = np.unique(np.concatenate([node.terms for node in nodes]), return_inverse=True)
    weights = np.zeros(len(terms), np.int64)
    np.maximum.at(weights, place, np.concatenate([node.weights for node in nodes]))
    return Node(nodes[0].first, nodes[-1].last, terms, weights, nodes)


def query_tree(terms: list[np.ndarray], weights: np.ndarray) -> Node:
    """A tree over queries in the given order; ``weights`` holds the weight of each term."""
    nodes = [Node(k, k + 1, found, weights[found]) for k, found in enumerate(terms)]
    while len(nodes) > 1:
        nodes = [_joined(nodes[k : k + FAN]) for k in range(0, len(nodes), FAN)]
    return nodes[0]


def document_tree(values: np.ndarray) -> list[np.ndarray]:
    """The greatest values of single documents, of groups of them, of groups of groups and so on.

    ``values`` has a row for each term and a column for each document, as have the levels above.
    """
    levels = [values]
    while levels[-1].shape[1] > FAN:
        below = levels[-1]
        spare = -below.shape[1] % FAN
        if spare:
            below = np.pad(below, ((0, 0), (0, spare)))
        levels.append(below.reshape(len(below), -1, FAN).max(axis=2))
    return levels


class BestDocuments:
    """The best documents of every query so far.  Of equal scores the documents seen first stay."""

    def __init__(self, queries: int, limit: int):
        self.limit = limit
        self.scores = [np.zeros(0, np.int64)] * queries
        self.places = [np.zeros(0, np.int64)] * queries
        self.weakest = np.zeros(queries, np.int64)

    def add(self, query: int, scores: np.ndarray, places: np.ndarray) -> None:
        """Offer documents that score above the weakest one; ``places`` rise with every group of documents."""
        scores, places = np.concatenate([self.scores[query], scores]), np.concatenate([self.places[query], places])
        best = np.lexsort((places, -scores))[: self.limit]
        self.scores[query], self.places[query] = scores[best], places[best]
        if len(best) == self.limit:
            self.weakest[query] = scores[best[-1]]


def search(node: Node, levels: list[np.ndarray], level: int, columns: np.ndarray, first: np.ndarray, best: BestDocuments) -> None:
    """Offer ``best`` all pairs below the two nodes' children that can matter.

    ``columns`` are the document nodes of this level; ``first`` gives the place of every single document.
    """
    bounds = node.weights @ levels[level][node.terms[:, None], columns].astype(np.int64)
    open_ = bounds > best.weakest[node.first : node.last].min()
    columns = columns[open_]
    if not len(columns):
        return
    if level == 0 and not node.children:
        best.add(node.first, bounds[open_], first[columns])
        return
    if level:
        level -= 1
        columns = (columns[:, None] * FAN + np.arange(FAN)).ravel()
        columns = columns[columns < levels[level].shape[1]]
    for child in node.children or [node]:
        search(child, levels, level, columns, first, best)


def term_vectors(docs: DataFrame, vocabulary, text_column: str) -> DataFrame:
    """``_id``, number of words ``_n``, and the query terms in each document with their counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        for batch in slices(batches):
            words = words_of(batch.column(1), IS_SYMBOL)
            text = np.repeat(np.arange(batch.num_rows), np.diff(words.offsets))
            place = np.minimum(np.searchsorted(known, words.hashes), max(len(known) - 1, 0))
            found = known[place] == words.hashes if len(known) else np.zeros(len(place), bool)
            pairs, times = np.unique(text[found] * len(known) + place[found], return_counts=True)
            owner, term = np.divmod(pairs, max(len(known), 1))
            bounds = np.searchsorted(owner, np.arange(batch.num_rows + 1)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(bounds, pa.array(part.astype(np.int32))) for part in (term, times)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(words.offsets)), *lists], ["_id", "_n", "_terms", "_times"])

    id_type = docs.schema["_id"].dataType.simpleString()
    return docs.select("_id", text_column).mapInArrow(count, f"_id {id_type}, _n long, _terms array<int>, _times array<int>")


def rank_documents(
    docs: DataFrame, items: DataFrame, limit: int = 50, id_column: str = "doc_id", text_column: str = "text",
    item_id: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """The ``limit`` best documents of every item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    A term is a run of ASCII letters, digits and other than ASCII characters,
    with A-Z in lower case, known by a 64-bit hash.  The score adds, for every
    term of the item, its weight times how much the document is about it, as
    in BM25, in whole numbers.  Only scores above 0 are ranked, equal ones by
    the smaller ``doc_id``.

    Items and documents without terms, null texts among them, are in no result.
    Every row of either table is ranked by itself, so repeated ids give
    repeated results; null ids come first among equal scores.
    """
    docs = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text"))
    item_type = items.schema[item_id].dataType.simpleString()
    found = [_rank_block(docs, block, item_type, limit) for block in query_blocks(items, item_id, item_text, BLOCK_BYTES)]
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result.select(F.col("_item").alias(item_id), "rank", F.col("_id").alias(id_column), "score")


def _rank_block(docs: DataFrame, items: pa.Table, item_type: str, limit: int) -> DataFrame:
    context = docs.sparkSession.sparkContext
    words = words_of(items.column("text"), IS_SYMBOL)
    vocabulary = np.unique(words.hashes)
    vectors = store(term_vectors(docs, context.broadcast(vocabulary), "_text"), "term-vectors")
    totals = vectors.agg(F.count_if(F.col("_n") > 0).alias("documents"), F.sum("_n").alias("words")).first()
    documents, all_words = totals.documents, totals.words or 0
    holding = vectors.select(F.explode("_terms").alias("term")).groupBy("term").agg(F.count("*").alias("n")).toArrow()
    weights = np.zeros(len(vocabulary), np.int64)
    weights[holding.column("term").to_numpy()] = [term_weight(documents, n) for n in holding.column("n").to_pylist()]

    terms = [np.unique(np.searchsorted(vocabulary, words.hashes[a:b])) for a, b in zip(words.offsets[:-1], words.offsets[1:], strict=True)]
    # Queries that share their weightiest term stand next to each other.
    order = sorted(range(len(terms)), key=lambda k: int(terms[k][weights[terms[k]].argmax()]) if len(terms[k]) else -1)
    tree = context.broadcast(query_tree([terms[k] for k in order], weights) if order else None)
    ids = items.column("id").combine_chunks()
    ids = context.broadcast(ids.take(pa.array(order, pa.int64())))
    weight_of = context.broadcast(weights)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tree.value is None:
            return
        best = BestDocuments(len(ids.value), limit)
        held = None  # ids of the documents that are among the best so far
        for batch in slices(batches, max(FAN, CELLS // len(weight_of.value))):
            seen = 0 if held is None else len(held)
            levels, first = _values(batch, weight_of.value, documents, all_words)
            top = len(levels) - 1
            search(tree.value, levels, top, np.arange(levels[top].shape[1]), first + seen, best)
            held = batch.column(0) if held is None else pa.concat_arrays([held, batch.column(0)])
            places = np.concatenate(best.places)
            used, again = np.unique(places, return_inverse=True)
            held = held.take(pa.array(used))
            best.places = np.split(again, np.cumsum([len(found) for found in best.places])[:-1])
        if held is None:
            return
        query = np.repeat(np.arange(len(best.places)), [len(found) for found in best.places])
        columns = [pa.array(query), ids.value.take(pa.array(query)), held.take(pa.array(np.concatenate(best.places))), pa.array(np.concatenate(best.scores))]
        yield pa.RecordBatch.from_arrays(columns, ["_query", "_item", "_id", "score"])

    id_type = docs.schema["_id"].dataType.simpleString()
    some = vectors.where(F.size("_terms") > 0).sortWithinPartitions("_id")
    local = some.mapInArrow(find, f"_query long, _item {item_type}, _id {id_type}, score long")
    place = F.row_number().over(Window.partitionBy("_query").orderBy(F.desc("score"), "_id"))
    return local.withColumn("rank", place).where(F.col("rank") <= limit)


def _values(batch: pa.RecordBatch, weights: np.ndarray, documents: int, words: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The tree over a batch of term vectors, and the place in the batch of each of its documents."""
    size = batch.column(1).to_numpy()
    terms, times = (batch.column(k).flatten().to_numpy().astype(np.int64) for k in (2, 3))
    counts = pa.compute.list_value_length(batch.column(2)).to_numpy()
    owner = np.repeat(np.arange(batch.num_rows), counts)
    length = 50 + 50 * size * documents // words
    value = 1_000_000_000 * times // (1000 * times + 20 * length[owner])
    # Documents that are mostly about the same term make tight groups.
    starts = np.cumsum(counts) - counts
    about = np.maximum.reduceat(weights[terms] * len(weights) + terms, starts) % len(weights)
    order = np.argsort(about, kind="stable")
    column = np.empty_like(order)
    column[order] = np.arange(len(order))
    cells = np.zeros((len(weights), batch.num_rows), np.int32)
    cells[terms, column[owner]] = value
    return document_tree(cells), order
