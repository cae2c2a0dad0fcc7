"""Remove passages of several lines that repeat anywhere in the corpus.

Texts are divided into chunks of lines where the content says so: a hash that
rolls over the line hashes, two at a time, chooses the boundaries.  Lines put
in or taken out thus move only the boundaries next to them, and copied text
falls into the same chunks wherever it stands.  Chunks that repeat are joined
to stretches as long as they follow each other in the earlier text as well.

A repeated passage seldom begins and ends at a boundary.  Its edges are found
line by line: the shortest passages that begin or end at each line are looked
up too, unless they lie within a repeated stretch.  Any longer repeated text is
the union of such passages and chunks.  The first occurrence of each stays.

Chunks and passages are compared by the hashes of all their lines, and the
lines behind equal hashes byte by byte.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumbung.session import store

#: A line of so many words is a passage by itself.
LONG_LINE = 40
#: Stretches of fewer words than this always stay: headings and short stock phrases are no passages.
LEAST_WORDS = 25

#: Lines in a chunk, on average.
CHUNK_LINES = 4

#: A line break before a line with words.
BREAK = r"\n(?=[\x20\x09\x0B-\x0D]*[^\x20\x09-\x0D])"


def line_chunks(text: Column) -> Column:
    """The text's lines in order, each with the blank lines after it, as ``array<struct<words int, text string>>``.

    Blank lines at the start of the text are a chunk of their own.  Joined by
    line breaks, the chunks give the text again.
    """
    words = F.lit(r"[^\x20\x09-\x0D]+")
    return F.transform(
        F.split(text, BREAK, -1), lambda chunk: F.struct(F.regexp_count(chunk, words).alias("words"), chunk.alias("text"))
    )


def _is_passage(lines: Column, words: Column) -> Column:
    return (words >= LEAST_WORDS) & ((lines > 1) | (words >= LONG_LINE))


def _passage_size(words: Column) -> Column:
    """How many of the chunks with these word counts, from the first on, make up a passage; 0 if all are too few."""
    start = F.struct(F.lit(0).alias("size"), F.lit(0).alias("lines"), F.lit(0).alias("words"))

    def grow(part: Column, more: Column) -> Column:
        longer = F.struct(
            (part["size"] + 1).alias("size"),
            (part["lines"] + F.when(more > 0, 1).otherwise(0)).alias("lines"),
            (part["words"] + more).alias("words"),
        )
        return F.when(_is_passage(part["lines"], part["words"]), part).otherwise(longer)

    return F.aggregate(words, start, grow, lambda part: F.when(_is_passage(part["lines"], part["words"]), part["size"]).otherwise(0))


def line_hash(line: Column) -> Column:
    """A hash of the line without the blank lines after it."""
    return F.xxhash64(F.substring_index(line, "\n", 1))


def _part(lines: Column, start: Column, size: Column) -> Column:
    """A stretch of lines with the hashes of its lines as its key."""
    return F.struct(start.alias("_start"), size.alias("_size"), F.slice(lines["marks"], start + 1, size).alias("_key"))


def _steps(value: Column, *steps: Callable[[Column], Column]) -> Column:
    """Apply the steps in turn; each result is bound to a lambda's variable, so that it is computed once and not per line."""
    bound = F.array(value)
    for step in steps:
        bound = F.transform(bound, step)
    return F.get(bound, F.lit(0))


def content_chunks(lines: Column) -> Column:
    """The chunks of a text with these ``words`` and ``marks`` per line, as ``array<struct<_start, _size, _key, _passage>>``.

    ``_passage`` says whether the chunk is long enough to be cut.
    """

    def boundaries(lines: Column) -> Column:
        def is_boundary(i: Column) -> Column:
            rolling = F.xxhash64(F.slice(lines["marks"], F.greatest(i, F.lit(1)), 2))
            return (i == 0) | (F.pmod(rolling, F.lit(CHUNK_LINES)) == 0)

        count = F.size(lines["marks"])
        starts = F.filter(F.sequence(F.lit(0), count - 1), is_boundary)
        return F.struct(lines.alias("lines"), F.concat(starts, F.array(count)).alias("edges"))

    def chunks(found: Column) -> Column:
        lines, edges = found["lines"], found["edges"]

        def chunk(start: Column, k: Column) -> Column:
            size = F.get(edges, k + 1) - start
            words = F.filter(F.slice(lines["words"], start + 1, size), lambda count: count > 0)
            total = F.aggregate(words, F.lit(0), lambda sum, count: sum + count)
            return _part(lines, start, size).withField("_passage", _is_passage(F.size(words), total))

        return F.transform(F.slice(edges, 1, F.size(edges) - 1), chunk)

    return _steps(lines, boundaries, chunks)


def shortest_passages(lines: Column, covered: Column) -> Column:
    """The shortest passages that begin or end at each line, as ``array<struct<_start, _size, _key>>``.

    ``covered`` holds for each line where the repeated stretch around it ends;
    passages within one are left out.
    """
    # All lines but a blank first one hold a word, so no passage needs more lines than this.
    most = LEAST_WORDS + 1

    def ahead(found: Column) -> Column:
        words = found["lines"]["words"]
        every = F.sequence(F.lit(0), F.size(words) - 1)
        sizes = F.transform(every, lambda i: _passage_size(F.slice(words, i + 1, most)))
        return found.withField("every", every).withField("ahead", sizes)

    def back(words: Column, i: Column) -> Column:
        before = F.greatest(i + 1 - most, F.lit(0))
        size = _passage_size(F.reverse(F.slice(words, before + 1, i + 1 - before)))
        return F.struct((i + 1 - size).alias("start"), size.alias("size"))

    def passages(found: Column) -> Column:
        begun = F.transform(found["every"], lambda i: F.struct(i.alias("start"), F.get(found["ahead"], i).alias("size")))
        ended = F.filter(
            F.transform(found["every"], lambda i: back(found["lines"]["words"], i)),
            lambda part: (part["size"] > 0) & (F.get(found["ahead"], part["start"]) != part["size"]),
        )
        is_open = lambda part: (part["size"] > 0) & (F.get(found["covered"], part["start"]) < part["start"] + part["size"])
        return F.transform(F.filter(F.concat(begun, ended), is_open), lambda part: _part(found["lines"], part["start"], part["size"]))

    return _steps(F.struct(lines.alias("lines"), covered.alias("covered")), ahead, passages)


def clashing_lines(docs: DataFrame, text_column: str) -> DataFrame:
    """``_mark``: the line hashes that stand for lines of different bytes."""
    lines = docs.select(F.explode(F.split(text_column, BREAK, -1)).alias("_line"))
    texts = lines.select(line_hash(F.col("_line")).alias("_mark"), F.substring_index("_line", "\n", 1).alias("_line")).distinct()
    return texts.groupBy("_mark").agg(F.count("*").alias("_texts")).where("_texts > 1").select("_mark")


def find_repeated(parts: DataFrame, clashes: DataFrame) -> DataFrame:
    """Those of ``parts`` that stand earlier too, each with its ``_first`` place.

    First places are found with a partial step in every task, however common a
    part is.  A part that overlaps its own first occurrence, as in a run of
    equal lines, is no second one.  Parts with a line in ``clashes`` are left out.
    """
    first = F.min(F.struct("_id", "_start")).alias("_first")
    firsts = parts.groupBy("_key").agg(first, F.count("*").alias("_times")).where("_times > 1").drop("_times")
    unsure = firsts.select("_key", F.explode("_key").alias("_mark")).join(clashes, "_mark", "left_semi").select("_key")
    firsts = firsts.join(unsure, "_key", "left_anti")
    apart = (F.col("_id") != F.col("_first._id")) | (F.col("_start") >= F.col("_first._start") + F.col("_size"))
    return parts.join(firsts, "_key").where(apart).select("_id", "_start", "_size", "_first")


def covered_lines(chunks: DataFrame, repeated: DataFrame) -> DataFrame:
    """Per text, ``_covered``: for each line the end of the repeated stretch around it, or 0.

    Repeated chunks that follow each other make up one stretch if they do so at
    their first places too: whatever lies within it stands earlier as a whole.
    """
    in_order = Window.partitionBy("_id").orderBy("_start")
    origin = F.struct(F.col("_first._id").alias("id"), (F.col("_first._start") - F.col("_start")).alias("shift"))
    placed = chunks.select("_id", "_start", "_size").join(repeated.drop("_size"), ["_id", "_start"], "left")
    placed = placed.withColumn("_origin", F.when(F.col("_first").isNotNull(), origin))
    is_new = ~F.col("_origin").eqNullSafe(F.lag("_origin").over(in_order))
    placed = placed.withColumn("_new", is_new.cast("int")).withColumn("_stretch", F.sum("_new").over(in_order))
    end = F.max(F.col("_start") + F.col("_size")).over(Window.partitionBy("_id", "_stretch"))
    placed = placed.withColumn("_end", F.when(F.col("_origin").isNotNull(), end).otherwise(0))
    ordered = F.sort_array(F.collect_list(F.struct("_start", "_size", "_end")))
    ends = F.flatten(F.transform(ordered, lambda chunk: F.array_repeat(chunk["_end"], chunk["_size"])))
    return placed.groupBy("_id").agg(ends.alias("_covered"))


def drop_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut out of the text, and ``removed_chunks``, the number of lines with words cut.

    A passage is a stretch of whole lines with ``LEAST_WORDS`` words or more:
    at least two lines, or one line of ``LONG_LINE`` words.  Repeated ones are
    cut from their first line to their last, with the blank lines after them.
    The occurrence in the smallest id stays, and there the first one.  A
    document made of nothing but repeated passages ends with an empty text;
    null texts stay null, and rows with a null id stay as they are.  Rows that
    share an id are told apart by their texts; if these are equal too, what is
    cut from one is cut from all.  Lines that share their 64-bit hash with a
    different line stay.  A column named ``removed_chunks`` is replaced.
    """
    docs = docs.drop("removed_chunks")
    key = F.when(F.col(id_column).isNotNull(), F.struct(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text")))

    def measured(chunks: Column) -> Column:
        words = F.transform(chunks, lambda chunk: chunk["words"])
        return F.struct(words.alias("words"), F.transform(chunks, lambda chunk: line_hash(chunk["text"])).alias("marks"))

    texts = docs.where(F.col(id_column).isNotNull() & F.col(text_column).isNotNull())
    lines = texts.select(key.alias("_id"), _steps(line_chunks(F.col(text_column)), measured).alias("_lines"))
    lines = store(lines.dropDuplicates(["_id"]), "lines")
    clashes = store(clashing_lines(texts, text_column), "clashing-lines")

    chunks = store(lines.select("_id", F.inline(content_chunks(F.col("_lines")))), "chunks")
    copied = store(find_repeated(chunks.where("_passage"), clashes), "repeated-chunks")
    edges = lines.join(covered_lines(chunks, copied), "_id")
    edges = store(edges.select("_id", F.inline(shortest_passages(F.col("_lines"), F.col("_covered")))), "passages")
    repeated = copied.unionByName(find_repeated(edges, clashes)).select("_id", "_start", (F.col("_start") + F.col("_size")).alias("_end"))
    before = Window.partitionBy("_id").orderBy("_start", "_end").rowsBetween(Window.unboundedPreceding, -1)
    cut = repeated.select("_id", "_start", "_end", F.coalesce(F.max("_end").over(before), F.lit(0)).alias("_cut_to"))
    gap = F.struct(F.col("_cut_to").alias("start"), (F.col("_start") - F.col("_cut_to")).alias("size"))
    removals = cut.groupBy("_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("_start") > F.col("_cut_to"), gap))).alias("_kept"),
        F.max("_end").alias("_rest"),
    )
    joined = docs.join(removals, key == F.col("_id"), "left")

    def keep(chunks: Column) -> Column:
        rest = F.struct(F.col("_rest").alias("start"), (F.size(chunks) - F.col("_rest")).alias("size"))
        parts = F.transform(F.concat("_kept", F.array(rest)), lambda part: F.slice(chunks, part["start"] + 1, part["size"]))
        kept = F.flatten(parts)
        return F.struct(F.array_join(kept, "\n").alias("text"), (F.size(chunks) - F.size(kept)).alias("removed"))

    left = F.when(F.col("_rest").isNotNull(), F.get(F.transform(F.array(F.split(text_column, BREAK, -1)), keep), F.lit(0)))
    joined = joined.withColumn("_left", left)
    return joined.select(
        *[F.when(F.col("_rest").isNull(), F.col(name)).otherwise(F.col("_left.text")).alias(name) if name == text_column else F.col(name) for name in docs.columns],
        F.coalesce("_left.removed", F.lit(0)).alias("removed_chunks"),
    )
