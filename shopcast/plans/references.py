"""Rows whose keys find no match in the table that they point to."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcast.plans.forecasting import concurrently
from shopcast.plans.sql import statement
from shopcast.session import job_folder
from shopcast.sources.tables import load_tables


@dataclass(frozen=True)
class Reference:
    """``columns`` of ``table`` hold values of ``keys`` (by default the same columns) of ``target``."""
    table: str
    columns: tuple[str, ...]
    target: str
    keys: tuple[str, ...] = ()

    @property
    def column_name(self) -> str:
        return ",".join(self.columns)


REFERENCES = (
    Reference("shop_orders", ("shopper_id",), "shoppers"),
    Reference("shop_orders", ("zip",), "zip_regions"),
    Reference("shoppers", ("zip",), "zip_regions"),
    Reference("order_lines", ("order_id",), "shop_orders"),
    Reference("shipments", ("order_id",), "shop_orders"),
    Reference("order_lines", ("product_id",), "products"),
    Reference("stock_snapshots", ("product_id",), "products"),
    Reference("order_lines", ("promo_id",), "promos"),
    Reference("order_lines", ("promo_id_2",), "promos", ("promo_id",)),
    Reference("return_lines", ("order_id", "product_id"), "order_lines"),
    Reference("product_reviews", ("order_id", "product_id"), "order_lines"),
    Reference("product_reviews", ("shopper_id",), "shoppers"),
)


def check_references(tables: dict[str, DataFrame], quarantine: str,
                     references: Sequence[Reference] = REFERENCES) -> DataFrame:
    """One row per reference: all rows, rows without a value, and rows whose value the target lacks.

    The unmatched rows of each reference are written to the folder ``quarantine`` as
    ``<table>.<columns>``, also if there are none. Values are compared exactly. Rows are
    counted per value before the join, so a value on a large share of all rows is one row
    there; only the values without a match meet the table again.
    """
    spark = next(iter(tables.values())).sparkSession

    def check(reference: Reference) -> tuple:
        rows, columns = tables[reference.table], list(reference.columns)
        target = tables[reference.target].select(
            *[F.col(key).alias(c) for key, c in zip(reference.keys or columns, columns)]).distinct()
        path = f"{quarantine}/{reference.table}.{'.'.join(columns)}"
        values = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("rows"))
        missing = values.dropna(subset=columns).join(target, columns, "left_anti")
        missing.write.parquet(f"{path}.values")
        missing = spark.read.schema(missing.schema).parquet(f"{path}.values")
        rows.join(missing.select(*columns), columns, "left_semi").select(rows.columns).write.parquet(path)
        empty = reduce(or_, [F.col(c).isNull() for c in columns])
        total, nulls = rows.agg(F.count(F.lit(1)), F.count_if(empty)).first()
        return (reference.table, reference.column_name, reference.target, total, nulls,
                missing.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0])

    return spark.createDataFrame(
        concurrently(check, references, spark), "table_name string, column_name string, target_table string, "
                                                "row_count long, null_rows long, unmatched_rows long")


REFERENCE_CHECK_SQL = statement("reference_check")


def reference_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Check all references of the shop tables; unmatched rows go to a folder of this run."""
    names = sorted({name for r in REFERENCES for name in (r.table, r.target)})
    return check_references(load_tables(spark, folder, names), job_folder(spark, "quarantine"))
