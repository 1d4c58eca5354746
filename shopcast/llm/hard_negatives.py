"""Hard-negative mining with an inverted multi-index."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopcast.llm.common import saved

#: Rows that the codebooks are fitted on, about. All rows are indexed.
SAMPLE = 20_000
#: Rows for which a cell is made, and codes of half a vector at most.
CELL, CODES = 1024, 512
#: Rows in a block of a cell, and targets that visit a block together, at most.
BLOCK, TARGETS = 4096, 1024
#: Cells that a target visits before it knows how good the others have to be.
FIRST_CELLS = 4


def nearest_codes(halves: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(nearest code, distance to it) of every half vector."""
    nearest = np.empty(len(halves), dtype=np.int64)
    for at in range(0, len(halves), 4096):
        part = halves[at:at + 4096]
        nearest[at:at + 4096] = ((codes ** 2).sum(axis=1) - 2 * part @ codes.T).argmin(axis=1)
    return nearest, np.sqrt(((halves - codes[nearest]) ** 2).sum(axis=1))


def fit_codes(halves: np.ndarray, number: int) -> np.ndarray:
    """k-means centres of half vectors."""
    distinct = np.unique(halves, axis=0)
    codes = distinct[np.random.default_rng(7).permutation(len(distinct))[:number]]
    for _ in range(10):
        nearest, _ = nearest_codes(halves, codes)
        sums = np.zeros_like(codes)
        np.add.at(sums, nearest, halves)
        sizes = np.bincount(nearest, minlength=len(codes))[:, None]
        codes = np.where(sizes > 0, sums / np.maximum(sizes, 1), codes)
    return codes


def cells_by_bound(left: np.ndarray, right: np.ndarray) -> Iterator[tuple[float, int]]:
    """(sum, cell) of all pairs of half-scores from the highest sum down, by a heap that
    holds the best pair not visited yet for each left half in reach."""
    rows, columns = np.argsort(-left), np.argsort(-right)
    heap = [(-(left[rows[0]] + right[columns[0]]), 0, 0)]
    while heap:
        bound, i, j = heappop(heap)
        yield -bound, int(rows[i] * len(columns) + columns[j])
        if j + 1 < len(columns):
            heappush(heap, (-(left[rows[i]] + right[columns[j + 1]]), i, j + 1))
        if j == 0 and i + 1 < len(rows):
            heappush(heap, (-(left[rows[i + 1]] + right[columns[0]]), i + 1, 0))


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows, padded with zeros or cut to ``width``."""
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors):
        row[:len(vector)] = vector[:width]
    return rows


@dataclass
class MultiIndex:
    """Vectors in cells, one for each pair of a code of their first and one of their second half.

    ``blocks`` (cell, ids, labels, vectors) holds up to BLOCK rows of a cell in each row.
    ``codes`` broadcasts the codes of both halves and how far their vectors lie from them at most.
    """
    blocks: DataFrame
    codes: Broadcast
    width: int

    @classmethod
    def build(cls, rows: DataFrame) -> MultiIndex:
        """Index ``rows`` (id long, label long, vector array<double>)."""
        size, width = rows.agg(F.count("id"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
        width += width % 2 if width else 2
        half, number = width // 2, min(CODES, max(1, round((size / CELL) ** 0.5)))
        sample = matrix(rows.where(F.shiftrightunsigned(F.xxhash64("id", "vector"), 11) / 2.0 ** 53 < SAMPLE / max(size, 1))
                        .select("vector").limit(2 * SAMPLE).toPandas()["vector"], width)
        if not len(sample):
            sample = np.zeros((1, width))
        codes = fit_codes(sample[:, :half], number), fit_codes(sample[:, half:], number)

        def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                vectors = matrix(frame["vector"], width)
                left, left_gap = nearest_codes(vectors[:, :half], codes[0])
                right, right_gap = nearest_codes(vectors[:, half:], codes[1])
                yield frame.assign(left=left, right=right, left_gap=left_gap, right_gap=right_gap)

        placed = rows.mapInPandas(place, "id long, label long, vector array<double>, left int, right int, "
                                         "left_gap double, right_gap double")
        gaps = placed.select(F.inline(F.array(
            F.struct(F.lit(0).alias("half"), F.col("left").alias("code"), F.col("left_gap").alias("gap")),
            F.struct(F.lit(1).alias("half"), F.col("right").alias("code"), F.col("right_gap").alias("gap")))))
        reach = [np.zeros(len(c)) for c in codes]
        for r in gaps.groupBy("half", "code").agg(F.max("gap").alias("gap")).collect():  # 2 * CODES rows at most
            reach[r.half][r.code] = r.gap

        def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                for cell, own in frame.groupby("cell"):
                    for at in range(0, len(own), BLOCK):
                        part = own.iloc[at:at + BLOCK]
                        yield pd.DataFrame({"cell": [cell], "ids": [part["id"].to_numpy(dtype=np.int64).tobytes()],
                                            "labels": [part["label"].to_numpy(dtype=np.int64).tobytes()],
                                            "vectors": [matrix(part["vector"], width).tobytes()]})

        # In ranges of cells and ids, so that several tasks share a cell that holds many rows.
        blocks = placed.select((F.col("left").cast("long") * len(codes[1]) + F.col("right")).alias("cell"),
                               "id", "label", "vector").repartitionByRange(
            max(1, size // (4 * BLOCK)), "cell", "id").sortWithinPartitions("cell").mapInPandas(
            pack, "cell long, ids binary, labels binary, vectors binary")
        return cls(saved(blocks, "vector-cells"), rows.sparkSession.sparkContext.broadcast((codes, reach)), width)

    def search(self, targets: DataFrame, k: int, alike: bool) -> DataFrame:
        """(target, range, rank, id, score): the first ``k`` rows in each range of each target.

        ``targets`` has target long (its own id), label long, vector array<double>, and low and high,
        arrays of doubles: the ranges of scores, ends included. Rows have the target's label, or
        with ``alike`` false another one, and come by score from the highest and then by id.

        No row of a cell scores above the sum of what its two codes and their reach allow.
        Each target first visits its FIRST_CELLS best cells by that bound. Then the k-th score found in
        a range is the lowest still of use, and it goes on until all bounds are below.
        """
        start = saved(targets, "targets")
        first = saved(self.visited(start, k, alike, first=True), "first-cells")
        kth = first.where(F.col("rank") == k).groupBy("target").agg(
            F.map_from_entries(F.collect_list(F.struct("range", "score"))).alias("kth"))
        raised = start.join(kth, "target", "left").withColumn("need", F.transform(
            "low", lambda low, i: F.greatest(low, F.col("kth")[i])))
        rest = self.visited(raised, k, alike, first=False)
        best = Window.partitionBy("target", "range").orderBy(F.desc("score"), "id")
        return first.unionByName(rest).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    def visited(self, targets: DataFrame, k: int, alike: bool, first: bool) -> DataFrame:
        """Search the first cells of each target, or those after them that its ``need`` asks for."""
        shared, width, half = self.codes, self.width, self.width // 2

        def route(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            codes, reach = shared.value
            for whole in frames:
                for at in range(0, len(whole), TARGETS):
                    frame = whole.iloc[at:at + TARGETS]
                    vectors, visits = matrix(frame["vector"], width), defaultdict(list)
                    bounds = [part @ c.T + np.sqrt((part ** 2).sum(axis=1))[:, None] * r + 0.5  # for rounding
                              for part, c, r in zip((vectors[:, :half], vectors[:, half:]), codes, reach)]
                    for i, (left, right) in enumerate(zip(*bounds)):
                        need = -np.inf if first else min(frame["need"].iloc[i], default=np.inf)
                        for n, (bound, cell) in enumerate(cells_by_bound(left, right)):
                            if bound < need or first and n == FIRST_CELLS:
                                break
                            if first or n >= FIRST_CELLS:
                                visits[cell].append(i)
                    low, high = (np.array(frame[x].tolist(), dtype=float) for x in ("low", "high"))
                    ids, labels = (frame[x].to_numpy(dtype=np.int64) for x in ("target", "label"))
                    for cell, own in visits.items():
                        yield pd.DataFrame({"cell": [cell], "targets": [ids[own].tobytes()], "own": [labels[own].tobytes()],
                                            "asked": [vectors[own].tobytes()], "low": [low[own].tobytes()],
                                            "high": [high[own].tobytes()]})

        def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                for pair in frame.to_dict("records"):
                    targets, own, ids, labels = (np.frombuffer(pair[x], dtype=np.int64)
                                                 for x in ("targets", "own", "ids", "labels"))
                    asked, vectors = (np.frombuffer(pair[x]).reshape(-1, width) for x in ("asked", "vectors"))
                    low, high = (np.frombuffer(pair[x]).reshape(len(targets), -1) for x in ("low", "high"))
                    for at in range(0, len(targets), 128):
                        part = slice(at, at + 128)
                        scores = asked[part] @ vectors.T
                        fits = ((own[part, None] == labels) == alike) & (targets[part, None] != ids)
                        for number in range(low.shape[1]):
                            ranged = np.where(fits & (scores >= low[part, number, None]) &
                                              (scores <= high[part, number, None]), scores, -np.inf)
                            last = max(0, len(ids) - k)
                            kth = np.partition(ranged, last, axis=1)[:, last, None]
                            row, column = np.nonzero((ranged >= kth) & (ranged > -np.inf))
                            found = pd.DataFrame({"target": targets[part][row], "range": number, "id": ids[column],
                                                  "score": ranged[row, column].astype(np.int64)})
                            order = np.lexsort((found["id"], -found["score"], found["target"]))
                            yield found.iloc[order].groupby("target").head(k)

        visits = targets.mapInPandas(
            route, "cell long, targets binary, own binary, asked binary, low binary, high binary")
        # A target visits many cells, which Spark's size estimate leaves out: never broadcast the visits.
        found = self.blocks.join(visits.hint("merge"), "cell").mapInPandas(score, "target long, range int, id long, score long")
        best = Window.partitionBy("target", "range").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, percent: int = 80,
                   scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    The positives of an anchor (a row that ``anchors`` admits) are the ``positives`` other rows of its
    label with the highest inner product, ties by smaller id. For each, the ``negatives`` rows of other
    labels follow that come nearest to the positive's score without exceeding it and reach
    ``percent`` of it. Vectors count as whole numbers, floor(scale * x), so scores are exact.

    Rows without an id or label, and vectors that are null or hold null or non-finite
    components, take no part. Shorter vectors count as padded with zeros. Of anchors with
    equal ids one is answered; other repeated rows count as rows of their own. Empty tables,
    and anchors without positives or negatives, give no rows.
    """
    vector = F.col(vector_col).cast("array<double>")
    vectors = rows.where(
        F.col(id_col).isNotNull() & F.col(label_col).isNotNull() &
        F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))).select(
        F.col(id_col).cast("long").alias("id"), F.xxhash64(F.col(label_col).cast("string")).alias("label"),
        F.transform(vector, lambda x: F.floor(x * scale).cast("double")).alias("vector"), anchors.alias("anchor"))
    index = MultiIndex.build(vectors.drop("anchor"))
    asked = saved(vectors.where("anchor").dropDuplicates(["id"]).select(F.col("id").alias("target"), "label", "vector"),
                  "anchors")
    anywhere = F.array(F.lit(float("inf")))
    found = saved(index.search(asked.withColumn("low", F.transform(anywhere, lambda x: -x)).withColumn("high", anywhere),
                               positives, alike=True), "positives")
    ranges = found.groupBy("target").agg(F.array_sort(F.collect_list(F.struct("rank", "score"))).alias("by_rank"))

    def score_or_none(of) -> Column:
        """A range for each rank; those without a positive are empty."""
        return F.transform(F.sequence(F.lit(0), F.lit(positives - 1)), lambda i: of(F.get("by_rank", i)["score"]))

    windows = asked.join(ranges, "target").select(
        "target", "label", "vector",
        score_or_none(lambda s: F.coalesce(F.ceil(s * percent / 100).cast("double"), F.lit(float("inf")))).alias("low"),
        score_or_none(lambda s: F.coalesce(s.cast("double"), F.lit(float("-inf")))).alias("high"))
    mined = index.search(windows, negatives, alike=False)
    return mined.withColumnRenamed("rank", "place").join(found.select(
        "target", (F.col("rank") - 1).alias("range"), F.col("id").alias("positive_id"),
        F.col("score").alias("positive_score")), ["target", "range"]).select(
        F.col("target").alias("anchor_id"), "positive_id", F.col("place").alias("rank"), F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
