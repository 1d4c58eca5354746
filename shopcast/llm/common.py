"""Helpers the corpus operators share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shopcast.session import checkpoint_root


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Later steps then start from the written table, also after an executor is
    lost, instead of computing ``df`` again.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def schema_with(df: DataFrame, **kinds: str) -> StructType:
    """The schema of ``df`` with more columns; their types are given as DDL."""
    return StructType([*df.schema.fields,
                       *StructType.fromDDL(", ".join(f"{name} {kind}" for name, kind in kinds.items()))])


def text_slices(batch: pa.RecordBatch, column: str, limit: int = 1 << 20
                ) -> Iterator[tuple[int, list[bytes]]]:
    """The UTF-8 texts of an Arrow batch in slices of about ``limit`` bytes.

    What a worker makes of a slice takes up to fifty times its size, so slices are small.

    Yields (index of the first row, texts); a null text is empty. A text longer
    than the limit makes a slice of its own.
    """
    texts = batch.column(column).cast(pa.large_binary())
    start, size, part = 0, 0, []
    for i in range(len(texts)):
        text = texts[i].as_py() or b""
        if part and size + len(text) > limit:
            yield start, part
            start, size, part = i, 0, []
        part.append(text)
        size += len(text)
    if part:
        yield start, part
