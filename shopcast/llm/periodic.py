"""Detection of periodic runs: stretches of text that repeat the same words over and over."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopcast.llm.common import schema_with, text_slices
from shopcast.llm.ngram_model import MIX, scrambled
from shopcast.llm.winnowing import minimizers

#: Words of a run, and repetitions of its period, at least.
SHORTEST, REPEATS = 6, 4
#: Periods up to this one are found by comparing all words with those so many places later.
DIRECT = 16


def stretch(words: np.ndarray, at: int, lag: int) -> tuple[int, int]:
    """The places around ``at`` (first, last + 1) whose words equal those ``lag`` later."""
    end, step = at, lag
    while True:
        differ = np.flatnonzero(words[end:len(words) - lag][:step] != words[end + lag:end + lag + step])
        if len(differ) or end + step >= len(words) - lag:
            end = end + differ[0] if len(differ) else len(words) - lag
            break
        end, step = end + step, 2 * step
    start, step = at, lag
    while start:
        low = max(0, start - step)
        differ = np.flatnonzero(words[low:start] != words[low + lag:start + lag])
        if len(differ):
            return low + differ[-1] + 1, end
        start, step = low, 2 * step
    return start, end


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """Rows (start, length, period) of all runs in ``words``, by start and period.

    ``words`` are the numbers of the words of some texts, none longer than ``longest``, with
    a number of its own after each text, so that no run crosses it.

    Inside a run of period p, with k / 2 < p <= k, equal groups of k words stand a multiple
    of p apart. The smallest hashes of windows of k / 2 groups repeat there at that distance.
    So for each k a pair of equal neighbours gives the period and a place to extend from.
    """
    found = [np.empty((0, 3), dtype=np.int64)]
    for period in range(1, min(DIRECT, longest // REPEATS) + 1):
        edges = np.flatnonzero(np.diff(words[period:] == words[:-period], prepend=False, append=False))
        starts, lengths = edges[::2], edges[1::2] - edges[::2] + period
        kept = lengths >= max(SHORTEST, REPEATS * period)
        found.append(np.stack([starts[kept], lengths[kept], np.full(kept.sum(), period)], axis=1))

    hashes, size = scrambled(words.view(np.uint64), 1), 1
    while REPEATS * (size // 2 + 1) <= longest:
        if size > DIRECT:
            places = minimizers(hashes, size // 2)
            places = places[np.argsort(hashes[places], kind="stable")]
            gaps = np.diff(places)
            seeds = (hashes[places[1:]] == hashes[places[:-1]]) & (gaps > size // 2) & (gaps <= size)
            pairs = np.stack([gaps[seeds], places[:-1][seeds]], axis=1)
            last, end = 0, 0
            for period, at in pairs[np.lexsort((pairs[:, 1], pairs[:, 0]))].tolist():
                if period == last and at < end:
                    continue  # inside the stretch found before
                start, end = stretch(words, at, period)
                last = period
                if end - start >= (REPEATS - 1) * period:
                    found.append(np.array([[start, end - start + period, period]]))
        hashes = scrambled(hashes[:-size] * MIX[1] + hashes[size:], 1)
        size *= 2

    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    multiple = np.zeros(len(runs), dtype=bool)  # the same stretch with a multiple of its period
    multiple[1:] = (runs[1:, :2] == runs[:-1, :2]).all(axis=1)
    runs = runs[~multiple]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def text_runs(texts: list[bytes]) -> Iterator[tuple[np.ndarray, bytes]]:
    """(runs, text without repetitions) of every text."""
    numbers, words = {}, [text.split() for text in texts]
    lengths = np.array([len(own) for own in words])
    firsts = np.cumsum(lengths + 1) - lengths - 1
    every = np.empty(int(lengths.sum()) + len(texts), dtype=np.int64)
    for i, (own, first) in enumerate(zip(words, firsts)):
        every[first:first + len(own)] = np.fromiter(
            map(numbers.setdefault, own, count(int(first))), dtype=np.int64, count=len(own))
        every[first + len(own)] = -1 - i
    runs = find_runs(every, int(lengths.max(initial=0)))
    bounds = np.searchsorted(runs[:, 0], np.append(firsts, len(every)))
    for own, first, low, high in zip(words, firsts, bounds, bounds[1:]):
        found = runs[low:high] - [first, 0, 0]
        if len(found):
            change = np.zeros(len(own) + 1, dtype=np.int64)
            np.add.at(change, found[:, 0] + found[:, 2], 1)
            np.add.at(change, found[:, 0] + found[:, 1], -1)
            own = [word for word, repeated in zip(own, np.cumsum(change)) if not repeated]
        yield found, b" ".join(own)


def collapse_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``runs`` and ``collapsed`` to every row of ``docs``.

    ``runs``, array<struct<start, length, period>> in words, holds every longest stretch of at
    least SHORTEST words and REPEATS periods in which each word equals the one a period
    before, by start and period. Words are what white space (ASCII) separates. ``collapsed`` is
    the text with single spaces and of each run only the first period.

    Null, empty and blank texts have no runs and collapse to the empty text. Repeated rows
    give repeated rows, an empty table an empty one. Columns named like the added ones are
    replaced.
    """
    docs = docs.drop("runs", "collapsed")
    kind = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch, text_col):
                runs, collapsed = zip(*text_runs(texts))
                flat = np.concatenate(runs)
                spans = pa.StructArray.from_arrays([pa.array(flat[:, i]) for i in range(3)], fields=list(kind))
                ends = np.cumsum([0, *map(len, runs)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(start, len(texts)).columns, pa.ListArray.from_arrays(ends, spans),
                     pa.array(collapsed, pa.binary())], names=[*batch.schema.names, "runs", "collapsed"])

    return docs.mapInArrow(find, schema_with(
        docs, runs="array<struct<start:long,length:long,period:long>>", collapsed="binary")).withColumn(
        "collapsed", F.col("collapsed").cast("string"))


def run_report(docs: DataFrame) -> DataFrame:
    """For each document its number of runs, its longest run and digests of runs and collapsed text."""
    found = collapse_runs(docs.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.floor(F.col("longest.length") * 1000 / -F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
