"""Readers and writers for the shop tables.

Tables are read lazily with their declared schema; nothing is collected.
Parquet is the working format (filters and column pruning reach the scan);
CSV exports are read with the same declared schema and parsed dates.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopcast.sources.schemas import SCHEMAS


# Timestamps in CSV exports: ISO 8601 with microseconds and a zone offset.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    return f"{folder.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of ``folder``, read with its declared schema when known."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def load_tables(spark: SparkSession, folder: str, names: Iterable[str],
                register: bool = False) -> dict[str, DataFrame]:
    """Several tables by name; optionally registered as temp views of that name."""
    tables = {name: read_table(spark, folder, name) for name in names}
    if register:
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
    return tables


def needs_whole_files(spark: SparkSession, path: str) -> bool:
    """Whether a CSV export can't be read line by line.

    Without a line of an odd number of quotes no quoted field goes on in the next line. Lines of
    nothing but white space count too, as reading by lines would drop them.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(
        (quotes % 2 == 1) | F.col("value").rlike(r"\A[\x00-\x20]+\z")).isEmpty()


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             date_cols: Iterable[str] = (), multi_line: bool | None = None) -> DataFrame:
    """A CSV export with a header: a file, or a folder of such files.

    Quoted fields may hold line breaks. A file that has any is read by one task; several share a
    large file that has none. By default a first pass over the lines finds out which it is.

    With a declared ``schema`` the reader parses every column directly (dates
    as ``yyyy-MM-dd``, timestamps as ISO text, empty fields as NULL). Without
    one, types are inferred and the named ``date_cols`` are parsed afterwards.
    """
    if multi_line is None:
        multi_line = needs_whole_files(spark, path)
    reader = (spark.read.option("header", True).option("multiLine", multi_line)
              .option("escape", '"').option("mode", "FAILFAST")
              .option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False)
              .option("dateFormat", "yyyy-MM-dd")
              .option("timestampFormat", CSV_TIMESTAMP_FORMAT))
    if schema is not None:
        return reader.schema(schema).csv(path)
    df = reader.option("inferSchema", True).csv(path)
    for name in date_cols:
        df = df.withColumn(name, F.to_date(F.col(name)))
    return df


def load_csv_folder(spark: SparkSession, folder: str,
                    schemas: dict[str, T.StructType] | None = None,
                    register: bool = True, multi_line: bool | None = None) -> dict[str, DataFrame]:
    """Every ``*.csv`` directly inside ``folder`` (not recursive), named by file stem.

    Each is a file, or a folder of part files as Spark writes it.

    Known tables use their declared schema; unknown files are inferred. Each
    table is registered as a temp view under its stem so SQL can address it.
    """
    schemas = SCHEMAS if schemas is None else schemas
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stems = sorted(
        status.getPath().getName()[:-4]
        for status in fs.listStatus(hadoop_path)
        if status.getPath().getName().endswith(".csv"))
    tables = {}
    for stem in stems:
        path = f"{folder.rstrip('/')}/{stem}.csv"
        tables[stem] = read_csv(spark, path, schemas.get(stem), multi_line=multi_line)
        if register:
            tables[stem].createOrReplaceTempView(stem)
    return tables


def files_version(spark: SparkSession, folder: str, names: Sequence[str]) -> tuple[str, str]:
    """The folder and a digest of the names, sizes and times of the tables' files.

    It changes when a table is written anew; no file is opened.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .load([f"{folder.rstrip('/')}/{name}.parquet" for name in names]))
    digest = F.sum(F.xxhash64("path", "modificationTime", "length").cast("decimal(20,0)"))
    return folder, str(files.agg(digest).first()[0])


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write a table as CSV with a header; NULL becomes an empty field."""
    (df.write.mode("overwrite").option("header", True)
     .option("dateFormat", "yyyy-MM-dd")
     .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
     .option("escape", '"').option("quoteAll", False)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("emptyValue", '""').csv(path))


def export_money(col: F.Column) -> F.Column:
    """Money rounded half-to-even on the binary value, kept with two decimals."""
    return (F.rint(col * 100) / 100).cast("decimal(18,2)")


def write_forecast(df: DataFrame, path: str, date_col: str = "sale_date",
                   revenue_col: str = "revenue", cogs_col: str = "cogs") -> None:
    """Write the forecast as CSV ``Date,Revenue,COGS`` with ISO dates and two decimals."""
    out = df.select(
        F.date_format(date_col, "yyyy-MM-dd").alias("Date"),
        export_money(F.col(revenue_col)).alias("Revenue"),
        export_money(F.col(cogs_col)).alias("COGS"))
    out.orderBy("Date").coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def write_report(df: DataFrame, path: str, fmt: str = "csv") -> None:
    """Write a small result table (metrics as CSV, parameters as JSON)."""
    writer = df.coalesce(1).write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", True).csv(path)
    elif fmt == "json":
        writer.json(path)
    else:
        raise ValueError(f"unknown report format {fmt!r}")
