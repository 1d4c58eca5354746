"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes (spark, docs, folder) and returns the documents that go on, with the
columns of ``docs``, also those that are named like columns of the operators; the last
returns token ids. Empty tables go through as empty tables. ``run`` writes each stage's result to the
shared checkpoint folder and reads it again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcast.llm.common import free_name, saved, table
from shopcast.llm.exact_dedup import content_sort_dedup
from shopcast.llm.language import UNDETERMINED, fit_language_model, identify_languages
from shopcast.llm.mixing import mix_sources, mixed_texts, word_count
from shopcast.llm.pieces import default_model, encode_texts
from shopcast.llm.simhash import near_duplicates

#: Share of a text's letters that its main language has at least.
MAIN_LANGUAGE = 0.4


def recognise_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters or a main language; fill in missing language labels.

    If no document has a label there is no language to learn. Then only documents without
    letters are dropped, and labels stay missing.
    """
    model = fit_language_model(docs, F.lit(True))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(docs, model)
    kept = found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("lang_score") >= MAIN_LANGUAGE))
    return kept.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of equal texts keep the document with the largest id, or any if none has an id.

    A null text equals the empty text.
    """
    return content_sort_dedup(docs, keep="largest").where("kept").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents linked by SimHash keep the one with the smallest id, or any if none has an id.

    Rows are told apart by a key of their own, as ids can be missing or repeated.
    """
    key = free_name(docs, "row_key")
    keyed = saved(docs.withColumn(key, F.monotonically_increasing_id()), "keyed-documents")
    groups = near_duplicates(keyed, words=4, bits=4, id_col=key).select(F.col("doc_id").alias(key), "component_id")
    found = keyed.select(key, F.col("doc_id").alias("id")).join(groups, key)
    first = found.groupBy("component_id").agg(F.min(F.struct(
        F.col("id").isNull().alias("missing"), "id", F.col(key).alias("key"))).alias("first")).select(
        F.col("first.key").alias(key))
    dropped = saved(found.select(key).join(first, key, "left_anti"), "near-copies")
    return keyed.join(dropped, key, "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take sources in proportion to their weights; documents can come twice or in part.

    Documents without words are not taken. Those without a source are one source, the last.
    """
    size = free_name(docs, "size")
    mixed = mix_sources(docs.withColumn(size, word_count("text")), weights=(5, 2, 1), size_col=size)
    return mixed_texts(mixed, size_col=size).withColumn(
        "n_chars", F.char_length("text").cast("long")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document; null and empty texts have none."""
    return encode_texts(docs, default_model()).select("doc_id", "lang", "source", "ids", "round_trip")


STAGES = [
    ("language identification", recognise_language),
    ("exact deduplication", drop_copies),
    ("near deduplication", drop_near_copies),
    ("source mixing", mix),
    ("tokenisation", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
