"""Dividing documents among shards of nearly equal size."""

from __future__ import annotations

import heapq
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopcast.llm.common import free_name, saved, table

#: Bundles of small groups, and buckets in which the rows of a shard are numbered.
BUNDLES, BUCKETS = 1 << 15, 1 << 10


def longest_first(sizes: Iterable[tuple[int, int]], shards: int) -> list[tuple[int, int]]:
    """(item, shard) for each (item, size): the largest item left always goes to the
    shard with the least so far (of equals, the first), which a heap keeps on top."""
    loads = [(0, shard) for shard in range(shards)]
    placed = []
    for item, size in sorted(sizes, key=lambda x: (-x[1], x[0])):
        load, shard = loads[0]
        heapq.heapreplace(loads, (load + size, shard))
        placed.append((item, shard))
    return placed


def balanced_shards(docs: DataFrame, shards: int, size_col: str, group_col: str,
                    id_col: str = "doc_id") -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (the row's number in its shard, from 0).

    Rows with the same ``group_col`` (a long) stay together, and the shards' sums of
    ``size_col`` are nearly equal. Groups larger than a bundle's fair share, at most
    BUNDLES of them, are scheduled one by one, longest first; the small ones are first
    put into BUNDLES bundles by their key and scheduled as such. So the schedule takes
    at most 2 * BUNDLES rows however many groups there are, and a shard exceeds the
    mean by a bundle or so. A group larger than a fair shard fills one alone.

    Null sizes count as 0 and null groups are one group. Repeated rows get slots of
    their own. Columns of ``docs`` named like the added ones are replaced; an empty
    table gives an empty table.
    """
    spark = docs.sparkSession
    docs = docs.drop("shard", "slot")
    columns = [F.col(f"`{c}`") for c in docs.columns]
    item, bucket, before, place = (free_name(docs, f"shard_{x}") for x in ("item", "bucket", "before", "place"))
    large_item = free_name(docs, "shard_large")
    size, group = F.coalesce(F.col(size_col), F.lit(0)), F.coalesce(F.col(group_col), F.lit(0))
    groups = docs.groupBy(group.alias("group")).agg(F.sum(size).alias("size"))
    total = docs.agg(F.sum(size)).first()[0] or 0
    large = groups.where(F.col("size") > total / BUNDLES)
    large = [(r.group, r["size"]) for r in large.collect()]
    found = spark.createDataFrame([(g, BUNDLES + i) for i, (g, _) in enumerate(large)],
                                  f"{large_item}_group long, {large_item} int")
    bundled = docs.join(F.broadcast(found), group == F.col(f"{large_item}_group"), "left").withColumn(
        item, F.coalesce(large_item, F.pmod(F.xxhash64(group), F.lit(BUNDLES)).cast("int")))
    sizes = bundled.groupBy(item).agg(F.sum(size).alias("size")).collect()
    schedule = spark.createDataFrame(longest_first([(r[item], r["size"]) for r in sizes], shards),
                                     f"{item} int, shard int")
    sharded = bundled.join(F.broadcast(schedule), item).withColumn(
        bucket, F.pmod(F.xxhash64(F.col(id_col), group), F.lit(BUCKETS)))
    counts = sharded.groupBy("shard", bucket).agg(F.count(F.lit(1)).alias(place))
    earlier = Window.partitionBy("shard").orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("shard", bucket, F.coalesce(F.sum(place).over(earlier), F.lit(0)).alias(before))
    own = Window.partitionBy("shard", bucket).orderBy(id_col)
    return (sharded.withColumn(place, F.row_number().over(own)).join(F.broadcast(counts), ["shard", bucket])
            .select(*columns, "shard", (F.col(before) + F.col(place) - 1).alias("slot")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its place in one of eight shards of nearly equal bytes;
    equal texts share a shard."""
    text = F.coalesce("text", F.lit(""))
    rows = saved(table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("group")), "shard-sizes")
    return balanced_shards(rows, 8, "size", "group").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
