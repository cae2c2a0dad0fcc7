"""Mix document sources to target weights by exact length.

Each source gets a budget of words.  Whole passes over the source fill it as
far as they fit; the rest is filled by a subset of documents whose lengths add
up to the remaining budget.  The subset is planned on counts of documents per
exact length, and seeded ranks say which documents of a length are taken.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumbung.llm.ranking import rank_by_hash
from lumbung.session import materialize

#: Words of the budget that are left to the exact search.
EXACT_WORDS = 10_000


def count_words(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(
    sizes: dict[str | None, int], weights: Sequence[float], share: float, most: float
) -> dict[str | None, float]:
    """Words per source: ``share`` of all words by weight, none above ``most`` times its size.

    Weights repeat over the sources in code point order, null last.  What a
    source cannot take is shared by weight among the others.
    """
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[k % len(weights)] for k, name in enumerate(names)}
    left = min(share, most) * sum(sizes.values())
    open_weight = float(sum(weight.values()))
    targets = {}
    for name in sorted(names, key=lambda name: most * sizes[name] / weight[name]):
        targets[name] = min(most * sizes[name], left * weight[name] / open_weight if open_weight > 0 else 0.0)
        left -= targets[name]
        open_weight -= weight[name]
    return targets


def fit_lengths(lengths: list[int], counts: list[int], budget: int) -> list[int]:
    """How many documents of each length to take so that their words come to ``budget``.

    Takes every length in proportion, then longer documents first while much
    is left, and closes the last words by a bounded knapsack over what remains
    (the reachable sums are the bits of one integer).  If no subset hits the
    budget exactly, the nearest sum below it is taken.
    """
    total = sum(n * k for n, k in zip(lengths, counts, strict=True))
    if budget <= 0 or total == 0:
        return [0] * len(lengths)
    if budget >= total:
        return list(counts)
    take = [k * budget // total for k in counts]
    left = budget - sum(n * k for n, k in zip(lengths, take, strict=True))
    order = sorted(range(len(lengths)), key=lambda i: -lengths[i])
    for i in order:
        if lengths[i]:
            more = min(counts[i] - take[i], max(0, left - EXACT_WORDS) // lengths[i])
            take[i] += more
            left -= more * lengths[i]
    reach, mask, steps = 1, (1 << (left + 1)) - 1, []
    for i in order:
        spare, size = counts[i] - take[i], 1
        while lengths[i] and spare and lengths[i] * size <= left and not reach >> left & 1:
            size = min(size, spare)
            steps.append((i, size, reach))
            reach |= reach << (lengths[i] * size) & mask
            spare -= size
            size *= 2
    at = reach.bit_length() - 1
    for i, size, before in reversed(steps):
        if not before >> at & 1:
            take[i] += size
            at -= size * lengths[i]
    return take


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float],
    share: float,
    most: int = 2,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """One row per document: id, ``source``, ``size``, ``source_size``, ``target``, ``repeats``.

    ``repeats`` says how often the mix takes the document, ``most`` times at
    most.  Null texts have size 0, null sources form a source of their own,
    and documents without words are never taken.  The choice depends on the
    ids and ``seed`` alone, so reruns agree.  An empty table gives no rows.
    """
    sized = materialize(
        docs.select(
            F.col(id_column),
            F.col(source_column).alias("source"),
            count_words(F.col(text_column)).alias("size"),
        )
    )
    sizes = {row[0]: row[1] for row in sized.groupBy("source").agg(F.sum("size")).collect()}
    targets = source_targets(sizes, weights, share, most)

    def plan(source: pd.DataFrame) -> pd.DataFrame:
        source = source.sort_values("size")
        name = source["source"].iloc[0]
        name = None if pd.isna(name) else name
        passes = int(targets[name] // sizes[name]) if sizes[name] else 0
        extra = fit_lengths(
            [int(n) for n in source["size"]],
            [int(n) for n in source["documents"]],
            round(targets[name]) - passes * sizes[name],
        )
        return source[["source", "size"]].assign(
            source_size=sizes[name], target=float(targets[name]), passes=passes, extra=extra
        )

    lengths = sized.groupBy("source", "size").agg(F.count("*").alias("documents"))
    plans = lengths.groupBy("source").applyInPandas(
        plan, "source string, size long, source_size long, target double, passes long, extra long"
    )
    plans = plans.withColumnsRenamed({"source": "_source", "size": "_size"})
    ranked = rank_by_hash(
        sized.withColumn("_order", F.xxhash64(F.lit(seed), F.col(id_column))), ["source", "size"], "_order", "_rank"
    )
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size"))
    repeats = F.when(F.col("size") > 0, F.col("passes") + (F.col("_rank") < F.col("extra")).cast("long")).otherwise(0)
    return ranked.join(plans, same).select(
        id_column, "source", "size", "source_size", "target", repeats.alias("repeats")
    )
