"""Benchmark decontamination: passages of test items found in documents by winnowing."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopcast.llm.common import saved, table, text_slices
from shopcast.llm.ngram_model import token_keys
from shopcast.llm.winnowing import gram_hashes, sliding

#: Words of a passage that counts as shared, and of the groups whose smallest hash stands for it.
PASSAGE, GRAM = 10, 5
#: Lower-cases A-Z and makes a space of every other ASCII character but digits and letters.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
#: 64-bit numbers in the bit set that tells documents which fingerprints test items have.
FILTER_NUMBERS_LOG2 = 20
KINDS = "array<struct<fingerprint:long,passage:long,start:int,size:int>>"


def passages(keys: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(fingerprint, hash of all words) of each ``size`` consecutive words.

    The fingerprint is the smallest hash of GRAM words in the passage; of a passage shorter
    than PASSAGE it is the hash of all its words.
    """
    whole = gram_hashes(keys, size)
    if size < PASSAGE or not len(whole):
        return whole, whole
    return sliding(np.minimum, gram_hashes(keys, GRAM), size - GRAM + 1), whole


def fingerprints(docs: DataFrame, sizes: Sequence[int], known: Broadcast | None = None) -> DataFrame:
    """``n_words`` and ``found`` for the texts of ``docs`` (id, text), beside their ids.

    ``found`` lists the passages of each text, or with ``known`` only those whose fingerprint
    is probably in that bit set. Passages have the given ``sizes``; without a bit set a text
    has those of the largest size, or a single one if it has fewer words.
    """
    kind = pa.struct([("fingerprint", pa.int64()), ("passage", pa.int64()), ("start", pa.int32()), ("size", pa.int32())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_slices(batch, "text"):
                keys, _, lengths = token_keys([text.translate(WORD_BYTES) for text in texts])
                firsts, words = np.cumsum(lengths) - lengths, lengths - 1  # the last token is the end
                owner = np.repeat(np.arange(len(texts)), lengths)
                parts = []
                for size in sizes:
                    marks, whole = passages(keys, size)
                    starts = np.arange(len(whole))
                    if known:
                        places = marks >> np.uint64(64 - FILTER_NUMBERS_LOG2)
                        bits = marks >> np.uint64(58 - FILTER_NUMBERS_LOG2) & np.uint64(63)
                        starts = starts[known.value[places] >> bits & np.uint64(1) == 1]
                    text = owner[starts]
                    starts = starts[starts + size <= firsts[text] + words[text]]
                    if not known and size < max(sizes):
                        starts = starts[words[owner[starts]] == size]
                    parts.append((owner[starts], starts - firsts[owner[starts]], marks[starts], whole[starts],
                                  np.full(len(starts), size)))
                text, start, marks, whole, size = map(np.concatenate, zip(*parts))
                order = np.argsort(text, kind="stable")
                found = pa.StructArray.from_arrays(
                    [pa.array(marks[order].view(np.int64)), pa.array(whole[order].view(np.int64)),
                     pa.array(start[order].astype(np.int32)), pa.array(size[order].astype(np.int32))], fields=list(kind))
                ends = np.searchsorted(text[order], np.arange(len(texts) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(at, len(texts)), pa.array(words), pa.ListArray.from_arrays(ends, found)],
                    names=["id", "n_words", "found"])

    return docs.mapInArrow(find, f"id {docs.schema['id'].dataType.simpleString()}, n_words long, found {KINDS}")


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(doc_id, n_words, spans, items) for every row of ``docs``.

    ``spans``, array<struct<start, end>> in words, end exclusive, covers every place where PASSAGE
    words in a row also stand in a row in a test item, or all words of an item that has fewer.
    ``items`` are the ids of these items. A-Z equal a-z; only ASCII digits and letters and all
    other characters beyond ASCII belong to words.

    Winnowing: a passage is looked up by the smallest hash of the groups of GRAM words in it,
    which neighbouring passages share. Documents drop the passages whose fingerprint no test
    item has (a bit set of fixed size tells; large benchmarks let more pass), the others are
    joined by fingerprint and the hash of all their words.

    Null texts have no words. Repeated documents give repeated rows; items without an id count
    for ``spans`` but are not listed. Empty tables give no rows or no spans. Other columns of
    both tables are ignored.
    """
    items = benchmark.select(F.col(item_col).alias("id"), F.col(item_text_col).alias("text"))
    listed = saved(fingerprints(items, range(1, PASSAGE + 1)).select("id", F.explode("found").alias("f")).groupBy(
        "f.fingerprint", "f.passage", "f.size").agg(F.collect_set("id").alias("items")), "benchmark-passages")
    place = F.shiftrightunsigned("fingerprint", 64 - FILTER_NUMBERS_LOG2).cast("int")
    bit = (F.shiftrightunsigned("fingerprint", 58 - FILTER_NUMBERS_LOG2) % 64).cast("int")
    numbers = listed.select(place.alias("place"), bit.alias("bit")).groupBy("place").agg(
        F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toPandas()
    known = np.zeros(1 << FILTER_NUMBERS_LOG2, dtype=np.uint64)
    known[numbers["place"]] = numbers["bits"].to_numpy(dtype=np.int64).view(np.uint64)
    sizes = sorted(r.size for r in listed.select("size").distinct().collect())  # ten at most
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    marked = saved(fingerprints(texts, sizes or [PASSAGE], spark.sparkContext.broadcast(known)).withColumn(
        "row", F.monotonically_increasing_id()), "document-passages")

    hits = marked.select("row", F.explode("found").alias("f")).select("row", "f.*").join(
        listed, ["fingerprint", "passage", "size"]).select(
        "row", "start", (F.col("start") + F.col("size")).alias("end"), "items")
    before = F.max("end").over(Window.partitionBy("row").orderBy("start", "end").rowsBetween(
        Window.unboundedPreceding, -1))
    opens = F.when(F.col("start") <= before, 0).otherwise(1)
    in_order = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, 0)
    spans = hits.withColumn("opens", opens).withColumn("span", F.sum("opens").over(in_order)).groupBy("row", "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.collect_set("items").alias("items"))
    found = spans.groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"),
        F.array_distinct(F.flatten(F.flatten(F.collect_list("items")))).alias("items"))
    return marked.select("row", F.col("id").alias("doc_id"), "n_words").join(found, "row", "left").select(
        "doc_id", "n_words", F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")).alias("spans"),
        F.coalesce("items", F.array().cast(listed.schema["items"].dataType)).alias("items"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document stand in passages of test items, and in which items."""
    found = find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
