"""Exact top-k vector search by distributed histogram selection."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopcast.llm.common import saved, table

#: Vectors in a block, and the bins into which a pass divides each query's score range.
BLOCK, BINS = 4096, 256
#: Blocks of candidates that each block of queries meets in one task, at most.
GROUP = 16


def vector_blocks(vectors: DataFrame, name: str) -> DataFrame:
    """Pack rows (id long, vector array<double>) into blocks of up to BLOCK vectors.

    A block has a number, its ids in order and its vectors, zero-padded to the longest, as bytes,
    and the largest Euclidean length in it.
    """
    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), BLOCK):
                part = frame.iloc[at:at + BLOCK].sort_values("id")
                width = max(map(len, part["vector"]))
                matrix = np.zeros((len(part), width))
                for row, vector in zip(matrix, part["vector"]):
                    row[:len(vector)] = vector
                yield pd.DataFrame({"ids": [part["id"].to_numpy(dtype=np.int64).tobytes()],
                                    "matrix": [matrix.tobytes()],
                                    "reach": [float(np.sqrt((matrix ** 2).sum(axis=1)).max(initial=0))]})

    # Few full blocks: about one for each BLOCK rows.
    parts = max(1, round(vectors.count() / BLOCK))
    packed = vectors.repartition(parts).mapInPandas(
        pack, "ids binary, matrix binary, reach double")
    return saved(packed.withColumn("block", F.monotonically_increasing_id()), name)


def scored(pair: dict) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(which queries, their ids, their lower limits, candidate ids, scores) of a pair of blocks,
    some queries at a time. A query's score with itself is minus infinity."""
    asked, ids = (np.frombuffer(pair[x], dtype=np.int64) for x in ("asked", "ids"))
    left = np.frombuffer(pair["queries"]).reshape(len(asked), -1)
    right = np.frombuffer(pair["matrix"]).reshape(len(ids), -1)
    width = min(left.shape[1], right.shape[1])
    low = np.asarray(pair["low"], dtype=np.int64)
    for at in range(0, len(asked), 256):
        part = slice(at, at + 256)
        scores = left[part, :width] @ right[:, :width].T
        scores[asked[part, None] == ids[None, :]] = -np.inf
        yield part, asked[part], low[part], ids, scores


def top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` candidates of highest inner product.

    Both tables hold whole numbers: id long, vector array<double>. Blocks of queries meet
    all blocks of candidates, which are shuffled in groups, so that no machine holds a whole table. Each pass counts every query's scores in bins; the bin in
    which its k-th highest falls is divided further by the next pass, until it is one
    score wide. A last pass returns the scores above that one, and of the scores equal to
    it those with the smallest ids.

    A candidate with the query's id is the query itself and not returned. Of queries with
    equal ids one is answered; repeated candidates count as rows of their own. With fewer
    than ``k`` candidates all are returned. Shorter vectors count as padded with zeros.
    Scores are exact up to 2^53. Without queries or candidates the result is empty.
    """
    asked = vector_blocks(queries.dropDuplicates(["id"]), "query-blocks")
    rows = vector_blocks(candidates, "candidate-blocks")
    partition = F.shiftright("block", 33)  # each holds about one block
    (reach,), (farthest, last) = asked.agg(F.max("reach")).first(), rows.agg(F.max("reach"), F.max(partition)).first()
    top = int((reach or 0) * (farthest or 0)) + 1
    parts = (last or 0) + 1
    groups = max(-(-parts // GROUP), min(parts, 2 * queries.sparkSession.sparkContext.defaultParallelism))
    grouped = rows.select((partition % groups).alias("group"), "ids", "matrix")

    def pairs(state: DataFrame) -> DataFrame:
        """Each block of queries, with their ``low``, beside each block of candidates."""
        sent = asked.select(F.col("block").alias("part"), F.col("ids").alias("asked"), F.col("matrix").alias("queries")).join(
            packed(state), "part").withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)).cast("array<long>")))
        # Every group gets a copy of the queries, which Spark's size estimate leaves out: never broadcast them.
        return sent.hint("merge").join(grouped, "group")

    def count(width: int):
        def reached(part: int, asked_ids: np.ndarray, counts: np.ndarray) -> pd.DataFrame:
            # The k-th highest score of all is no lower than that of these candidates.
            higher = counts[:, ::-1].cumsum(axis=1)[:, ::-1] - counts
            row, column = np.nonzero((counts > 0) & (higher < k))
            return pd.DataFrame({"part": part, "query_id": asked_ids[row], "bin": column, "n": counts[row, column]})

        def bins(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            current = None  # a block of queries meets the candidates of a group one after another
            for frame in frames:
                for pair in frame.to_dict("records"):
                    if current is None or current[0] != pair["part"]:
                        if current:
                            yield reached(*current)
                        asked_ids = np.frombuffer(pair["asked"], dtype=np.int64)
                        current = pair["part"], asked_ids, np.zeros((len(asked_ids), BINS), dtype=np.int64)
                    for some, _, low, _, scores in scored(pair):
                        place = np.floor((scores - low[:, None]) / width)
                        row, column = np.nonzero((place >= 0) & (place < BINS))
                        current[2][some] += np.bincount(row * BINS + place[row, column].astype(np.int64),
                                                        minlength=len(low) * BINS).reshape(-1, BINS)
            if current:
                yield reached(*current)
        return bins

    def select(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for pair in frame.to_dict("records"):
                for _, asked_ids, low, ids, scores in scored(pair):
                    row, column = np.nonzero((scores >= low[:, None]) & (scores > -np.inf))
                    found = pd.DataFrame({"query_id": asked_ids[row], "vec_id": ids[column],
                                          "score": scores[row, column].astype(np.int64)})
                    order = np.lexsort((found["vec_id"], -found["score"], found["query_id"]))
                    yield found.iloc[order].groupby("query_id").head(k)

    width = 1
    while width * BINS <= 2 * top:
        width *= BINS

    def lowest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part, ids in zip(frame["block"], frame["ids"]):
                yield pd.DataFrame({"part": part, "query_id": np.frombuffer(ids, dtype=np.int64), "low": -top, "above": 0})

    # For each query, the bin of its k-th highest score starts at ``low``; ``above`` scores are higher.
    state = asked.select("block", "ids").mapInPandas(lowest, "part long, query_id long, low long, above long")
    while width:
        counted = pairs(state).mapInPandas(
            count(width), "part long, query_id long, bin int, n long").groupBy("part", "query_id", "bin").agg(
            F.sum("n").alias("n"))
        reached = F.sum("n").over(Window.partitionBy("part", "query_id").orderBy(F.desc("bin")))
        chosen = counted.withColumn("reached", reached).join(state, ["part", "query_id"]).where(
            (F.col("above") + F.col("reached") >= k) & (F.col("above") + F.col("reached") - F.col("n") < k)).select(
            "part", "query_id", (F.col("low") + F.col("bin") * width).alias("new_low"),
            (F.col("above") + F.col("reached") - F.col("n")).alias("new_above"))
        state = saved(state.join(chosen, ["part", "query_id"], "left").select(
            "part", "query_id", F.coalesce("new_low", "low").alias("low"),
            F.coalesce("new_above", "above").alias("above")), "top-k")
        width //= BINS
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs(state).mapInPandas(select, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def packed(state: DataFrame) -> DataFrame:
    """A row for each query block with the ``low`` of its queries in order of their ids."""
    return state.groupBy("part").agg(F.transform(
        F.array_sort(F.collect_list(F.struct("query_id", "low"))), lambda s: s["low"]).alias("low"))


def whole_vectors(rows: DataFrame, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) with components floor(scale * x); vectors that are null or hold null or
    non-finite components are left out."""
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))

    vector = F.col(vector_col).cast("array<double>")
    return rows.where(F.col(id_col).isNotNull() & F.forall(vector, finite)).select(
        F.col(id_col).cast("long").alias("id"),
        F.transform(vector, lambda x: F.floor(x * scale).cast("double")).alias("vector"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors of highest inner product for every twentieth vector."""
    vectors = whole_vectors(table(spark, folder, "embeddings"), 64, "vec_id", "embedding")
    return top_k(vectors.where("id % 20 = 0"), vectors, 20)
