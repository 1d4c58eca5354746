"""Near-duplicate documents by SimHash fingerprints in vantage-point trees."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcast.llm.common import saved, table, text_slices
from shopcast.llm.components import connected_components

#: Fingerprints sampled to choose vantage points and radii. All of them are indexed.
TREE_SAMPLE = 20_000
#: Fingerprints that a leaf holds on average, once its task has split it.
LEAF_SIZE = 400
#: Levels that tasks share, at most. Trees then stay small, however many fingerprints there are.
SHARED_DEPTH = 10
#: Runs of bits that the fingerprints are cut into. There is a tree for each pair of them.
BLOCKS = 6
#: Close fingerprints that one task compares with their leaf.
HOT_ROWS = 50_000


def simhash(texts: list[bytes], words: int) -> np.ndarray:
    """64-bit SimHash of each UTF-8 text over shingles of ``words`` words.

    A-Z are lower-cased and words end at ASCII white space. A text of fewer words is
    one shingle; a text without words has fingerprint 0.
    """
    prints = np.zeros(len(texts), dtype=np.uint64)
    hashes: list[int] = []
    rows, starts = [], []
    for row, text in enumerate(texts):
        parts = text.lower().split()
        if not parts:
            continue
        rows.append(row)
        starts.append(len(hashes))
        line = b" ".join(parts)
        if len(parts) <= words:
            hashes.append(xxhash.xxh64_intdigest(line, 42))
            continue
        ends = np.cumsum(np.fromiter(map(len, parts), dtype=np.int64, count=len(parts)) + 1) - 1
        begins = np.concatenate(([0], ends[:-words] + 1))
        hashes += [xxhash.xxh64_intdigest(line[a:b], 42)
                   for a, b in zip(begins.tolist(), ends[words - 1:].tolist())]
    if rows:
        values = np.array(hashes, dtype="<u8")
        bounds = [*starts, len(hashes)]
        for row, a, b in zip(rows, bounds, bounds[1:]):
            ones = np.zeros(64, dtype=np.int64)
            for at in range(a, b, 1 << 16):
                part = values[at:min(b, at + (1 << 16))]
                ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1,
                                      bitorder="little").sum(axis=0, dtype=np.int64)
            prints[row] = np.packbits(2 * ones > b - a, bitorder="little").view("<u8")[0]
    return prints


def fingerprints(docs: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    """(id, print) of every row; ``print`` holds the fingerprint's bits as a long."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(start, len(texts)),
                     pa.array(simhash(texts, words).view(np.int64))], names=["id", "print"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")
                       ).mapInArrow(of, "id long, print long")


@dataclass
class VantageTree:
    """A binary tree over the bits in ``mask``.

    Node i splits by the Hamming distance from ``points[i]``: up to ``radii[i]`` to
    child 2i + 1, beyond it to child 2i + 2. Leaves are numbered from left to right.
    """
    mask: np.uint64
    reach: int
    points: np.ndarray
    radii: np.ndarray
    depth: int

    @classmethod
    def grow(cls, sample: np.ndarray, mask: int, reach: int, depth: int,
             rng: np.random.Generator) -> VantageTree:
        mask = np.uint64(mask)
        points = np.zeros(2 ** depth - 1, dtype=np.uint64)
        radii = np.zeros(2 ** depth - 1, dtype=np.int64)
        members = {0: sample}
        for node in range(len(points)):
            own = members.pop(node)
            pool = own if len(own) else sample
            points[node] = pool[rng.integers(len(pool))]
            distance = np.bitwise_count((own ^ points[node]) & mask)
            radii[node] = int(np.median(distance)) if len(own) else 0
            members[2 * node + 1] = own[distance <= radii[node]]
            members[2 * node + 2] = own[distance > radii[node]]
        return cls(mask, reach, points, radii, depth)

    def leaves(self, prints: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) of each leaf that can hold points within ``reach`` of a row.

        By the triangle inequality a point within ``reach`` of a row lies within
        ``reach`` of the row's own distance from the vantage point; a branch that
        has no such distances is pruned. With reach 0 each row has its one home leaf.
        """
        rows, nodes = np.arange(len(prints)), np.zeros(len(prints), dtype=np.int64)
        for _ in range(self.depth):
            distance = np.bitwise_count((prints[rows] ^ self.points[nodes]) & self.mask).astype(np.int64)
            near, far = distance - reach <= self.radii[nodes], distance + reach > self.radii[nodes]
            rows, nodes = (np.concatenate((rows[near], rows[far])),
                           np.concatenate((2 * nodes[near] + 1, 2 * nodes[far] + 2)))
        return rows, nodes - (2 ** self.depth - 1)


def pair_masks(blocks: int) -> list[int]:
    """The bits of each pair out of ``blocks`` runs of nearly equal length."""
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    return [a | b for a, b in combinations([(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])], 2)]


def pair_reach(bits: int, blocks: int) -> int:
    """Bits that the two most similar blocks differ in, at most, if ``bits`` differ in all."""
    least = bits // blocks
    return least + (bits - least) // (blocks - 1)


def spanning_links(homes: np.ndarray, guests: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what ``guests`` within ``bits`` of ``homes`` join, one a node at most.

    Distances are computed in chunks, and the links found are cut down to a spanning
    forest after each, so a group of n copies takes memory for n links, not n * n.
    """
    nodes = np.unique(np.concatenate((homes, guests)))
    home_at, label = np.searchsorted(nodes, homes), np.arange(len(nodes))
    step = max(1, (1 << 21) // max(1, len(homes)))
    for at in range(0, len(guests), step):
        part = guests[at:at + step]
        i, j = np.nonzero(np.bitwise_count(part[:, None] ^ homes[None, :]) <= bits)
        a, b = label[np.searchsorted(nodes, part)[i]], label[home_at[j]]
        apart = a != b
        a, b = a[apart], b[apart]
        while len(a):
            high, low = np.maximum(a, b), np.minimum(a, b)
            np.minimum.at(label, high, low)
            while not np.array_equal(up := label[label], label):
                label = up
            a, b = label[high], label[low]
            apart = a != b
            a, b = a[apart], b[apart]
    linked = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[linked], nodes[label[linked]]


def leaf_links(homes: np.ndarray, guests: np.ndarray, bits: int, mask: np.uint64, reach: int
               ) -> tuple[np.ndarray, np.ndarray]:
    """Links between ``homes`` and ``guests`` that lie within ``reach`` on the bits of ``mask``.

    A large leaf is split further by a tree of its own, so few of its pairs are compared.
    """
    depth = int(np.log2(max(1, len(guests) // LEAF_SIZE)))
    tree = VantageTree.grow(guests, int(mask), reach, depth, np.random.default_rng(7))
    (at, leaf), (near, near_leaf) = tree.leaves(homes, 0), tree.leaves(guests, reach)
    own, other = np.argsort(leaf, kind="stable"), np.argsort(near_leaf, kind="stable")
    at, leaf, near, near_leaf = at[own], leaf[own], near[other], near_leaf[other]
    found = [spanning_links(homes[at[slice(*np.searchsorted(leaf, (one, one + 1)))]],
                            guests[near[slice(*np.searchsorted(near_leaf, (one, one + 1)))]], bits)
             for one in np.unique(leaf)]
    return tuple(np.concatenate(side) for side in zip(*found)) if found else (homes[:0], homes[:0])


def hot_parts(tree: VantageTree, sample: np.ndarray, count: int) -> np.ndarray:
    """Tasks for each leaf of ``tree``: several where many fingerprints agree on the tree's bits.

    No tree over these bits can split such a group of near copies.
    """
    parts = np.ones(2 ** tree.depth, dtype=np.int64)
    values, copies = np.unique(sample & tree.mask, return_counts=True)
    hot = copies >= 10  # fewer may be chance
    rows, leaf = tree.leaves(values[hot], 0)
    np.maximum.at(parts, leaf, np.ceil(copies[hot][rows] * (count / len(sample) / HOT_ROWS)).astype(np.int64))
    return parts


def near_links(prints: DataFrame, bits: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``bits`` of each other.

    ``prints`` has one distinct fingerprint a row in ``print``. Random fingerprints
    lie about 32 bits apart, give or take 4, so a tree over all 64 bits could hardly
    prune at a distance of 4. Each tree therefore covers two of BLOCKS blocks of the
    bits: fingerprints within ``bits`` differ by at most ``pair_reach`` in one such
    pair of blocks, and that tree, searched with this smaller reach, finds them. Every
    fingerprint goes to its home leaf and, as a guest, to the leaves whose boundary
    its reach overlaps; whole fingerprints are compared there. Up to 4 bits the reach
    is 0, so a fingerprint is sent once to each tree, however many there are. The
    homes of a leaf with a large group of near copies are dealt to several tasks.
    """
    count = prints.count()
    depth = min(SHARED_DEPTH, max(0, int(np.ceil(np.log2(max(1, count) / LEAF_SIZE)))))
    rate = min(1.0, 1.2 * TREE_SAMPLE / max(1, count))
    sample = prints.select("print").sample(rate, seed=7).limit(2 * TREE_SAMPLE).toPandas()["print"]
    sample = np.sort(sample.to_numpy(dtype=np.int64)).view(np.uint64)
    if not len(sample):
        depth, sample = 0, np.zeros(1, dtype=np.uint64)
    rng, reach = np.random.default_rng(7), pair_reach(bits, BLOCKS)
    trees = [VantageTree.grow(sample, mask, reach, depth, rng) for mask in pair_masks(BLOCKS)]
    parts = [hot_parts(tree, sample, count) for tree in trees]

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for at in range(0, len(values), 20_000):
                own = values[at:at + 20_000]
                for number, tree in enumerate(trees):
                    home = np.zeros(len(own), dtype=np.int64)
                    rows, leaf = tree.leaves(own, 0)
                    home[rows] = leaf
                    rows, leaf = tree.leaves(own, reach)
                    tasks = parts[number][leaf]
                    part = np.arange(tasks.sum()) - np.repeat(np.cumsum(tasks) - tasks, tasks)
                    rows, leaf, tasks = np.repeat(rows, tasks), np.repeat(leaf, tasks), np.repeat(tasks, tasks)
                    at_home = (home[rows] == leaf) & (own[rows] % tasks.astype(np.uint64) == part.astype(np.uint64))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(leaf * len(trees) + number), pa.array(part), pa.array(own[rows].view(np.int64)),
                         pa.array(at_home)], names=["leaf", "part", "print", "home"])

    def search(key: tuple, leaf: pd.DataFrame) -> pd.DataFrame:
        values = leaf["print"].to_numpy(dtype=np.int64).view(np.uint64)
        a, b = leaf_links(values[leaf["home"].to_numpy(dtype=bool)], values, bits,
                          trees[key[0] % len(trees)].mask, reach)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return (prints.select("print").mapInArrow(route, "leaf long, part long, print long, home boolean")
            .groupBy("leaf", "part").applyInPandas(search, "a long, b long"))


def near_duplicates(docs: DataFrame, words: int, bits: int, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs``.

    Documents whose SimHash fingerprints differ in at most ``bits`` bits are linked;
    ``component_id`` is the smallest id reachable over links. Copies share a
    fingerprint and are compared once. Null texts are empty and have fingerprint 0,
    as texts without words do. A row without an id takes part in linking and gets its
    group's smallest id (null if no row of the group has one). Repeated rows give
    repeated rows. Other columns of ``docs`` play no part.
    """
    rows = saved(fingerprints(docs, id_col, text_col, words), "fingerprints")
    distinct = saved(rows.groupBy("print").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(near_links(distinct, bits))
    rooted = distinct.join(groups, F.col("print") == F.col("node"), "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("root"))
    first = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = rooted.join(first, "root").select("print", "component_id")
    return rows.join(components, "print").select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        "component_id")


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint over 4-word shingles and the group of
    documents it is linked to at 4 differing bits or fewer."""
    return near_duplicates(table(spark, folder, "documents"), words=4, bits=4)
