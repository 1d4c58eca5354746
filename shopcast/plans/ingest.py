"""Loading and profiling the shop tables, and ingesting CSV exports.

Profiling is one aggregate pass per table (row count and one null count per
column, computed together), unpivoted to one row per column; the per-table
passes are unioned into a single plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcast.sources.schemas import SCHEMAS, SHOP_TABLES
from shopcast.sources.tables import load_csv_folder, load_tables


def profile(df: DataFrame, table_name: str) -> DataFrame:
    """Shape and null count of every column: one row per column."""
    cols = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"_n{i}")
                      for i, c in enumerate(cols)])
    parts = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"))
                      for i, c in enumerate(cols)])
    return counts.select(
        F.lit(table_name.lower()).alias("table_name"), F.explode(parts).alias("p"),
        F.col("_rows").cast("long").alias("row_count"),
        F.lit(len(cols)).cast("int").alias("column_count")
    ).select("table_name", "p.column_name", "row_count", "column_count",
             F.col("p.null_count").cast("long").alias("null_count"))


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    result = None
    for name, df in tables.items():
        part = profile(df, name)
        result = part if result is None else result.unionByName(part)
    return result


def load_and_profile_tables_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every shop table read with its declared schema, registered under its
    own name, and profiled."""
    tables = load_tables(spark, folder, SHOP_TABLES, register=True)
    return profile_tables({name: spark.table(name) for name in tables})


def ingest_csv_table(spark: SparkSession, csv_folder: str, name: str) -> DataFrame:
    """Read every CSV export in ``csv_folder`` (named by file stem, declared
    schemas, dates parsed) and return the table ``name``."""
    tables = load_csv_folder(spark, csv_folder, SCHEMAS, register=True)
    return tables[name]
