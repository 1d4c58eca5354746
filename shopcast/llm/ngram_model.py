"""Language-model scores from n-gram counts in a log-frequency Bloom filter."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcast.llm.common import saved, table, text_slices

#: The filter grows with the corpus by segments of SEGMENT_BITS bits. It is broadcast in parts of
#: SEGMENTS segments, 32 MB, of which a worker holds one at a time.
SEGMENTS, SEGMENT_BITS = 1 << 10, 1 << 18
#: Tokens looked up together for each part of the filter, and for all parts at most.
PART_TOKENS, HELD_TOKENS = 1 << 18, 1 << 21
#: Most frequent words whose exact counts are broadcast beside the filter, at most.
FREQUENT = 1 << 18
#: Weight of the counts after the previous word; the rest goes to the word's own count.
TRUST = 0.15
MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def scrambled(keys: np.ndarray, salt: int) -> np.ndarray:
    keys = (keys ^ (keys >> np.uint64(31)) ^ np.uint64(salt)) * MIX[0]
    keys = (keys ^ (keys >> np.uint64(29))) * MIX[1]
    return keys ^ (keys >> np.uint64(32))


#: A word's key is the sum of code(byte) * BASE ** position, modulo 2 ** 64, moved to position 0.
#: White space has code 0 and A-Z have the codes of a-z.
BASE, STEP = 0xD1342543DE82EF95, 1 << 18
CODES = scrambled(np.frombuffer(bytes(range(256)).lower(), dtype=np.uint8).astype(np.uint64), 1) | np.uint64(1)
CODES[list(b" \t\n\v\f\r")] = 0
POWERS = np.multiply.accumulate(np.full(STEP, BASE, dtype=np.uint64))
INVERSES = np.multiply.accumulate(np.full(STEP, pow(BASE, -1, 1 << 64), dtype=np.uint64))
#: Stands for the end of a text; UTF-8 has no such byte.
END = b" \xff "


def word_keys(data: bytes) -> np.ndarray:
    """64-bit keys of the words in ``data``, computed for all bytes of a step at once."""
    found, open_, shift = [], False, 0  # whether the last word goes on; steps since it began
    for at in range(0, len(data), STEP):
        codes = CODES[np.frombuffer(data, dtype=np.uint8, count=min(STEP, len(data) - at), offset=at)]
        inside = codes != 0
        starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
        codes *= POWERS[:len(codes)]
        if inside[0]:
            starts = np.concatenate(([0], starts))
        if not len(starts):
            open_ = False
            continue
        sums = np.add.reduceat(codes, starts)
        own = sums * INVERSES[starts]
        if inside[0] and open_:  # the rest of a word that began in an earlier step
            shift += 1
            jump = pow(BASE, STEP * shift, 1 << 64)
            found[-1][-1:] += sums[:1] * first * np.uint64(jump)
            own = own[1:]
        if len(own):
            found.append(own)
            first, shift = INVERSES[starts[-1]], 0
        open_ = bool(inside[-1])
    return scrambled(np.concatenate(found), 2) if found else np.empty(0, dtype=np.uint64)


END_KEY = word_keys(END)[0]


def token_keys(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(keys, keys of pairs with the token before, tokens in each text), the ends included."""
    keys = word_keys(END.join([*(t.replace(b"\xff", b"?") for t in texts), b""]))
    ends = np.flatnonzero(keys == END_KEY)
    lengths = np.diff(ends, prepend=-1)
    before = np.roll(keys, 1)
    before[ends - lengths + 1] = 0
    return keys, scrambled(before, 1) + keys * MIX[1], lengths


def ngram_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(words, key, n): how often each word (words = 1) and pair of words (2) occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_slices(batch, text_col):
                keys, pairs, _ = token_keys(texts)
                for words, own in ((1, keys), (2, pairs)):
                    own, n = np.unique(own, return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(own), words, dtype=np.int8)), pa.array(own.view(np.int64)), pa.array(n)],
                        names=["words", "key", "n"])

    return docs.select(text_col).mapInArrow(count, "words byte, key long, n long").groupBy("words", "key").agg(
        F.sum("n").alias("n"))


@dataclass
class CountFilter:
    """A Bloom filter of n-grams and the powers of two that their counts reach.

    An n-gram seen n times is entered at each level from 0 to floor(log2(n)), so probing
    level after level until one is missing gives its count to a factor of two. Each of
    ``parts`` holds ``part_segments`` of the ``segments`` segments.
    """
    parts: list[Broadcast]
    segments: int
    part_segments: int

    @staticmethod
    def places(keys: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        """(block in the segment, four of its bits) of each key. A block is a 64-bit number,
        so that a membership probe reads memory once."""
        hashes, bits = scrambled(keys, level + 1), np.zeros(len(keys), dtype=np.uint64)
        for shift in (40, 46, 52, 58):
            bits |= np.uint64(1) << (hashes >> np.uint64(shift) & np.uint64(63))
        return hashes % np.uint64(SEGMENT_BITS // 64), bits

    def blocks(self, part: int) -> np.ndarray:
        """The blocks of a part. Of several parts none stays in memory after its use."""
        shared = self.parts[part]
        blocks = shared.value
        if len(self.parts) > 1 and hasattr(shared, "_path"):  # it can be read again from there
            vars(shared).pop("_value", None)
        return blocks

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """About how often each n-gram was seen; 0 if it isn't in the filter."""
        found = np.zeros(len(keys), dtype=np.float32)
        segments = ((keys >> np.uint64(32)) % np.uint64(self.segments)).astype(np.uint32)
        owners = (segments // np.uint32(self.part_segments)).astype(np.uint16)
        order = np.argsort(owners, kind="stable") if len(self.parts) > 1 else np.arange(len(keys))
        ends = np.cumsum(np.bincount(owners, minlength=len(self.parts)))
        for part, end in enumerate(ends):
            left, level = order[ends[part - 1] if part else 0:end], 0
            blocks = self.blocks(part) if len(left) else None
            while len(left):
                block, bits = self.places(keys[left], level)
                block += (segments[left] % np.uint32(self.part_segments)) * np.uint64(SEGMENT_BITS // 64)
                left = left[(blocks[block] & bits) == bits]
                found[left] = 1.4 * 2 ** level if level else 1  # the mean count of a level's n-grams
                level += 1
        return found


def build_filter(counts: DataFrame, levels: pd.DataFrame) -> CountFilter:
    """Enter all of ``counts`` (key, level) into a filter, a segment in each group.

    ``levels`` (level, size) tells how many n-grams have each level. There are as many
    segments as give each entry 8 bits. The driver holds one part at a time.
    """
    context = counts.sparkSession.sparkContext
    entries = int((levels["size"] * (levels["level"] + 1)).sum())
    segments, part_segments = max(SEGMENTS, -(-entries * 8 // SEGMENT_BITS)), SEGMENTS

    def segment(rows: pd.DataFrame) -> pd.DataFrame:
        blocks = np.zeros(SEGMENT_BITS // 64, dtype=np.uint64)
        keys, top = rows["key"].to_numpy(dtype=np.int64).view(np.uint64), rows["level"].to_numpy()
        for level in range(int(top.max()) + 1):
            np.bitwise_or.at(blocks, *CountFilter.places(keys[top >= level], level))
        return pd.DataFrame({"segment": [rows["segment"].iloc[0]], "blocks": [blocks.tobytes()]})

    built = saved(counts.select(
        (F.shiftrightunsigned("key", 32) % segments).cast("int").alias("segment"), "key", "level").groupBy(
        "segment").applyInPandas(segment, "segment int, blocks binary"), "ngram-filter")
    rows, parts = built.orderBy("segment").toLocalIterator(), []
    row = next(rows, None)
    for start in range(0, segments, part_segments):
        blocks = np.zeros((part_segments, SEGMENT_BITS // 64), dtype=np.uint64)
        while row and row.segment < start + part_segments:
            blocks[row.segment - start] = np.frombuffer(row.blocks, dtype=np.uint64)
            row = next(rows, None)
        parts.append(context.broadcast(blocks.reshape(-1)))
    return CountFilter(parts, segments, part_segments)


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probabilities of all texts under a model of the rows that ``training`` admits.

    Returns for every row its id, ``n_tokens`` (words and one end), ``n_known`` (those that
    training texts have), ``train_tokens`` (N), ``base_score`` and ``score``. The base adds one
    to each word's exact count: P(w) = (c + 1) / (N + V + 1), for V distinct training tokens.
    The score mixes this with how often the word followed the one before it. Those counts,
    and in ``score`` those of rare words, come from a filter that holds all of them (CountFilter).

    Counts of the FREQUENT most frequent words are broadcast; those of other words are joined. Null texts are empty: their only token is the end.
    Without training texts every token has probability 1. Repeated rows give repeated rows.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), training.alias("training"))
    counts = saved(ngram_counts(docs.where("training").select("text")), "ngram-counts")
    level = F.floor(F.log2("n") + 1e-9).cast("int")
    counts = counts.withColumn("level", level)
    levels = counts.groupBy("words", "level").agg(F.count(F.lit(1)).alias("size"), F.sum("n").alias("n")).toPandas()
    words = levels[levels["words"] == 1].sort_values("level", ascending=False)
    total, distinct = int(words["n"].sum()), int(words["size"].sum())
    often = min(words.loc[words["size"].cumsum() <= FREQUENT, "level"], default=words["level"].max() + 1) if total else 0
    ends = counts.where((F.col("words") == 1) & (F.col("key") == int(END_KEY.view(np.int64)))).select("n").first()
    texts = ends.n if ends else 0
    frequent = counts.where((F.col("words") == 1) & (F.col("level") >= often)).select("key", "n").toPandas()
    rare = (F.col("words") == 2) | (F.col("level") < often)
    left = levels[(levels["words"] == 2) | (levels["level"] < often)]
    keys = frequent["key"].to_numpy(dtype=np.int64).view(np.uint64)
    order = np.argsort(keys)
    shared = spark.sparkContext.broadcast((
        np.append(keys[order], np.uint64(2 ** 64 - 1)), np.append(frequent["n"].to_numpy(dtype=float)[order], 0)))
    rest = build_filter(counts.where(rare), left)
    most = min(HELD_TOKENS, PART_TOKENS * len(rest.parts))
    size = max(1, total + distinct + 1) if total else 1

    def score(ids: pa.Array, slices: list[tuple]) -> Iterator[pa.RecordBatch]:
        """Score slices of texts, (first row, keys, pairs, lengths) each."""
        common, common_n = shared.value
        places = []
        for _, keys, _, _ in slices:
            at = np.searchsorted(common, keys).astype(np.int32)
            at[common[at] != keys] = len(common) - 1  # the count there is 0
            places.append(at)
        rare = [keys[at == len(common) - 1] for at, (_, keys, _, _) in zip(places, slices)]
        seen = rest.counts(np.concatenate([*rare, *(pairs for _, _, pairs, _ in slices)]))
        words, after = 0, sum(map(len, rare))
        for at, others, (start, keys, _, lengths) in zip(places, rare, slices):
            firsts = np.cumsum(lengths) - lengths
            exact, unlisted = common_n[at], at == len(common) - 1
            own = exact.copy()
            own[unlisted] = seen[words:words + len(others)]
            before = np.roll(own, 1)
            before[firsts] = texts  # each began after an end
            follows = np.minimum(seen[after:after + len(keys)], before)
            words, after = words + len(others), after + len(keys)
            alone = (own + 1) / size
            chance = np.where(before > 0, TRUST * follows / np.maximum(before, 1) + (1 - TRUST) * alone, alone)
            ends = np.concatenate(([0], np.cumsum(unlisted)))[np.append(firsts, len(keys))]
            yield pa.RecordBatch.from_arrays([
                ids.slice(start, len(lengths)), pa.array(lengths),
                pa.array(np.add.reduceat((exact > 0).astype(np.int64), firsts)),
                pa.array(np.add.reduceat(np.log10(exact + 1), firsts)),
                pa.array(np.add.reduceat(np.log10(np.minimum(chance, 1)), firsts)),
                pa.ListArray.from_arrays(ends.astype(np.int32), others.view(np.int64))],
                names=["doc_id", "n_tokens", "known", "logs", "score", "others"])

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slices, held = [], 0
            for start, texts in text_slices(batch, "text", 1 << 20):
                slices.append((start, *token_keys(texts)))
                held += len(slices[-1][1])
                if held >= most:
                    yield from score(batch.column("doc_id"), slices)
                    slices, held = [], 0
            if slices:
                yield from score(batch.column("doc_id"), slices)

    scored = saved(docs.select("doc_id", "text").mapInArrow(
        score_batches, "doc_id long, n_tokens long, known long, logs double, score double, others array<long>").withColumn(
        "row", F.monotonically_increasing_id()), "scores")
    others = scored.select("row", F.explode("others").alias("key")).join(
        counts.where((F.col("words") == 1) & (F.col("level") < often)).select("key", "n"), "key").groupBy("row").agg(
        F.count(F.lit(1)).alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs"))
    return scored.join(others, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) - F.col("n_tokens") * float(np.log10(size))
         ).alias("base_score"), "score")


def held_out(column: str = "doc_id") -> Column:
    """One document in seven, by its id."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % 7 == 2, F.lit(False))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log probability under a model of six sevenths of them."""
    scored = score_texts(table(spark, folder, "documents"), ~held_out())
    return scored.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
