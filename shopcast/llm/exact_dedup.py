"""Exact deduplication by content sort."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopcast.llm.common import free_name, table

#: Characters of a text that the sampled splitters compare. A fixed length keeps
#: the sample small however long the texts are; whole texts are sorted and compared.
OPENING = 32


def content_sort_dedup(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       normalise: Callable[[Column], Column] = lambda text: text,
                       keep: str = "smallest") -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to every row of ``docs``.

    Rows are range-partitioned by their normalised text with splitters that Spark
    samples, sorted (on disk if need be) and compared whole with their neighbours.
    Of equal texts the row with the smallest id stays (``keep="largest"``: the
    largest). A text with more copies than a quarter of a partition's fair share is
    sorted in several runs, so that no task gets all of its copies; the survivors of
    the runs, a few small rows for each such text, are then merged.

    ``normalise`` maps the text column to what is compared. A null text equals the
    empty text. Of equal rows with the same id one stays; a row without an id stays
    only if no equal text has one. Columns of ``docs`` named like the added ones are
    replaced. An empty table gives an empty table.
    """
    docs = docs.drop("keep_id", "group_size", "kept")
    columns = [F.col(f"`{c}`") for c in docs.columns]
    opening, mark, run, common, place, best, count, digest, all_best, all_count, first_run = (
        free_name(docs, f"dedup_{x}") for x in (
            "opening", "mark", "run", "common", "place", "best", "count", "digest", "all_best",
            "all_count", "first_run"))
    content, row_id = F.coalesce(normalise(F.col(text_col)), F.lit("")), F.col(id_col)
    extreme, order = ((F.max, row_id.desc_nulls_last()) if keep == "largest"
                      else (F.min, row_id.asc_nulls_last()))

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = max(1, docs.count() // (4 * parts))
    marked = docs.withColumn(mark, F.xxhash64(content))
    often = (marked.groupBy(mark).agg(F.count(F.lit(1)).alias(common))
             .where(F.col(common) > share))  # fewer than 4 * parts rows
    split = F.pmod(F.xxhash64(row_id, F.lit(1)), F.lit(parts))
    spread = (marked.join(F.broadcast(often), mark, "left")
              .withColumn(run, F.when(F.col(common).isNotNull(), split).otherwise(0))
              .withColumn(opening, F.substring(content, 1, OPENING)))

    equal = Window.partitionBy(opening, mark, run, content)
    runs = (spread.repartitionByRange(parts, opening, mark, run)
            .withColumn(place, F.row_number().over(equal.orderBy(order)))
            .withColumn(best, extreme(row_id).over(equal))
            .withColumn(count, F.count(F.lit(1)).over(equal))
            .withColumn(digest, F.when(F.col(common).isNotNull(), F.sha2(content, 256))))
    merged = (runs.where(F.col(common).isNotNull() & (F.col(place) == 1)).groupBy(digest)
              .agg(extreme(best).alias(all_best), F.sum(count).alias(all_count),
                   F.min(run).alias(first_run)))
    found = runs.join(F.broadcast(merged), digest, "left")
    keep_id = F.coalesce(all_best, best)
    stays = F.when(keep_id.isNull(), F.col(run) == F.coalesce(first_run, run)).otherwise(
        row_id.eqNullSafe(keep_id))
    return found.select(*columns, keep_id.alias("keep_id"),
                        F.coalesce(all_count, count).alias("group_size"),
                        ((F.col(place) == 1) & stays).alias("kept"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the document that stays for its text: the largest id."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return content_sort_dedup(docs, keep="largest").select(
        "doc_id", "keep_id", "group_size", "kept",
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))
