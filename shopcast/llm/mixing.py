"""Mixing document sources to target weights by Sainte-Laguë apportionment."""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopcast.llm.common import free_name, saved, table

WORD = r"[^\x20\x09-\x0D]+"
#: Words in a block, the unit that is apportioned.
BLOCK = 64
#: Documents a shard holds at least, and the number of shards of the whole mix (beside
#: one for each source). Only a row for each shard comes to the driver.
SHARD_DOCUMENTS, SHARDS = 100, 1 << 16


def apportion(weights: Sequence[float], seats: int, limits: Sequence[int] | None = None) -> np.ndarray:
    """Give ``seats`` one by one to the highest quotient weight / (2 * given + 1).

    Nobody gets more than their limit; equal quotients go to the earlier one. A common
    divisor that gives nearly all seats at once is found by bisection, so the time
    does not depend on the number of seats.
    """
    weights = np.asarray(weights, dtype=float)
    limits = np.full(len(weights), seats) if limits is None else np.asarray(limits)
    limits = np.where(weights > 0, limits, 0).astype(np.int64)
    seats = min(int(seats), int(limits.sum()))
    if seats <= 0:
        return np.zeros(len(weights), dtype=np.int64)

    def given(quotient: float) -> np.ndarray:
        """Seats whose quotient exceeds ``quotient``."""
        return np.minimum(np.ceil((weights / quotient - 1) / 2).clip(0, 2.0 ** 62).astype(np.int64), limits)

    low, high = 0.0, float(weights.max()) * 2
    for _ in range(200):
        middle = (low + high) / 2
        if middle in (low, high):
            break
        low, high = (middle, high) if given(middle).sum() > seats else (low, middle)
    seat = given(high)
    waiting = [(-w / (2 * s + 1), i) for i, (w, s) in enumerate(zip(weights, seat)) if s < limits[i]]
    heapq.heapify(waiting)
    for _ in range(seats - int(seat.sum())):
        _, i = heapq.heappop(waiting)
        seat[i] += 1
        if seat[i] < limits[i]:
            heapq.heappush(waiting, (-weights[i] / (2 * seat[i] + 1), i))
    return seat


def capped_shares(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> np.ndarray:
    """Split ``total`` by weight; no share exceeds ``most`` times its size.

    What a capped share leaves is split by weight among the others, until none is above.
    """
    caps, weights = most * np.asarray(sizes, dtype=float), np.asarray(weights, dtype=float)
    shares, open_ = np.zeros(len(caps)), np.ones(len(caps), dtype=bool)
    while open_.any():
        shares[open_] = (total - caps[~open_].sum()) * weights[open_] / weights[open_].sum()
        above = open_ & (shares > caps)
        if not above.any():
            break
        shares[above] = caps[above]
        open_ &= ~above
    return shares


def mix_sources(docs: DataFrame, weights: Sequence[float], budget: float = 1.5, most: float = 2.0,
                size_col: str = "size", source_col: str = "source", id_col: str = "doc_id",
                seed: int = 11, block: int = BLOCK) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` to every row of ``docs``.

    The mix holds ``budget`` times all words (``size_col``: words of a document, null
    counts as 0). Sources sorted by code point, null last, get ``weights`` in turn; no
    source gives more than ``most`` times its words (see capped_shares). Equal blocks
    of words are apportioned to the sources by highest quotient, and each source's
    blocks to its shards of about equal size. A shard lines up its documents in a
    seeded order and takes its quota of blocks from the front, starting again at the
    end, so ``taken`` is some whole copies of a document, plus its first words if the
    last block ends in it.

    The same rows and seed give the same mix. Sources without words take nothing.
    Repeated rows count as rows of their own. Columns of ``docs`` named like the added
    ones are replaced; an empty table gives an empty table.
    """
    spark = docs.sparkSession
    docs = docs.drop("source_size", "target", "taken")
    columns = [F.col(f"`{c}`") for c in docs.columns]
    number, shards, place, shard, end, words, quota, known = (
        free_name(docs, f"mix_{x}") for x in (
            "number", "shards", "place", "shard", "end", "words", "quota", "source"))
    size = F.coalesce(F.col(size_col), F.lit(0)).cast("long")
    totals = docs.groupBy(F.col(source_col).cast("string").alias("source")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(size).alias("words")).collect()
    totals.sort(key=lambda r: (r.source is None, r.source or ""))
    sizes = [r.words for r in totals]
    turn = [weights[i % len(weights)] for i in range(len(totals))]
    targets = capped_shares(sizes, turn, budget * sum(sizes), most)
    fair = max(SHARD_DOCUMENTS, sum(r.rows for r in totals) / SHARDS)
    sources = spark.createDataFrame(
        [(r.source, i, max(1, round(r.rows / fair)), r.words, float(t))
         for i, (r, t) in enumerate(zip(totals, targets))],
        f"{known} string, {number} int, {shards} int, source_size long, target double")

    placed = (docs.join(F.broadcast(sources), F.col(source_col).cast("string").eqNullSafe(F.col(known)))
              .withColumn(place, F.xxhash64(F.col(id_col), size, F.lit(seed)))
              .withColumn(shard, F.pmod(F.xxhash64(place), F.col(shards)).cast("int")))
    lines = placed.groupBy(number, shard).agg(F.sum(size).alias(words)).orderBy(number, shard).toPandas()
    blocks = apportion(targets, round(targets.sum() / block), [-(-int(most * s) // block) for s in sizes])
    quotas = []
    for i, own in lines.groupby(number):
        limits = -(-(most * own[words]).astype("int64") // block)
        seats = apportion(own[words], blocks[i], limits)
        quotas += [(int(i), int(s), int(w), int(min(n * block, most * w)))
                   for s, w, n in zip(own[shard], own[words], seats)]
    quotas = spark.createDataFrame(quotas, f"{number} int, {shard} int, {words} long, {quota} long")

    line = Window.partitionBy(number, shard).orderBy(place, id_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    lined = placed.withColumn(end, F.sum(size).over(line)).join(F.broadcast(quotas), [number, shard])
    copies = F.floor(F.col(quota) / F.greatest(words, F.lit(1)))
    front = F.col(quota) - copies * F.col(words)
    taken = copies * size + F.greatest(F.lit(0), F.least(size, front - F.col(end) + size))
    return lined.select(*columns, "source_size", "target", taken.cast("long").alias("taken"))


def mixed_texts(mixed: DataFrame, size_col: str = "size", text_col: str = "text") -> DataFrame:
    """The documents that a mix takes: a row for each whole copy, and one with the text up
    to the last word taken, white space included, where it takes a part of a document.

    Null texts have no words and give no rows. Of other columns each row keeps all; an
    empty table gives an empty table.
    """
    size, part = F.col(size_col), F.expr(f"if(`{size_col}` > 0, taken % `{size_col}`, 0)").cast("int")

    def length(parts: Column) -> Column:
        return F.aggregate(F.slice(parts, 1, part), F.lit(0), lambda n, own: n + F.char_length(own))

    cut = F.substring(F.col(text_col), F.lit(1), length(F.split(text_col, WORD, -1)) + length(
        F.regexp_extract_all(text_col, F.lit(WORD), F.lit(0))))
    whole = F.array_repeat(F.col(text_col), F.when(size > 0, F.floor(F.col("taken") / size)).otherwise(0).cast("int"))
    texts = F.concat(whole, F.when(part > 0, F.array(cut)).otherwise(F.array().cast("array<string>")))
    name = free_name(mixed, "mixed_text")
    return mixed.withColumn(name, F.explode(texts)).withColumn(text_col, F.col(name)).drop(name)


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of one and a half times all words takes,
    with sources weighing 5, 2 and 1 in turn."""
    sizes = saved(table(spark, folder, "documents").select(
        "doc_id", "source", word_count("text").alias("size")), "document-sizes")
    return mix_sources(sizes, weights=(5, 2, 1)).select("doc_id", "size", "source_size", "target", "taken")
