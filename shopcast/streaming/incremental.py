"""Incremental daily statistics and order deduplication with Structured Streaming.

Fact rows arrive as files. Line revenue is summed per order within each
micro-batch and meets the orders' dates when the result is read, so a line may
arrive before its order. The other daily aggregates are stateful streaming
aggregations: the state store holds one row per day and the checkpoint folder
records which files each micro-batch consumed, so a restarted query resumes
where it stopped. Each micro-batch writes the complete current result to its
own folder named by batch id (a replayed batch rewrites the same folder), and
readers take the newest finished one: no line is lost or counted twice,
whatever the arrival order, batch sizes or restarts.

Deduplication keeps every order id seen in the state store (no watermark, so
late rows are still delivered) and appends new orders through the file sink,
whose commit log makes each output file visible exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopcast.plans.features import daily_return_totals, daily_review_stats
from shopcast.session import job_folder
from shopcast.sources.schemas import SCHEMAS

MONEY = "decimal(18,2)"


def table_stream(spark: SparkSession, source: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files matching ``source`` (a folder or a glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def table_glob(folder: str, name: str) -> str:
    """A pattern matching exactly the table file ``folder/name.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def _epoch_writer(result_folder: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{result_folder}/batch={batch_id:012d}")
    return write


def finished_batches(spark: SparkSession, result_folder: str) -> list[str]:
    """Folders of the micro-batches written in full, oldest first."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(result_folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = []
    if fs.exists(path):
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if name.startswith("batch=") and fs.exists(
                    jvm.org.apache.hadoop.fs.Path(f"{result_folder}/{name}/_SUCCESS")):
                done.append(f"{result_folder}/{name}")
    return sorted(done)


def latest_result(spark: SparkSession, result_folder: str, schema: T.StructType) -> DataFrame:
    """The newest complete result written by :func:`run_aggregation`."""
    done = finished_batches(spark, result_folder)
    return spark.read.schema(schema).parquet(done[-1]) if done else spark.createDataFrame([], schema)


def run_aggregation(aggregated: DataFrame, state_folder: str,
                    available_now: bool = True, processing_time: str | None = None):
    """Start a complete-mode streaming aggregation whose result is written per batch.

    ``state_folder`` holds the checkpoint and the results; reusing it resumes
    the query. With ``available_now`` the call processes everything present
    and returns once done; otherwise it returns the running query.
    """
    writer = (aggregated.writeStream.outputMode("complete")
              .option("checkpointLocation", f"{state_folder}/checkpoint")
              .foreachBatch(_epoch_writer(f"{state_folder}/result")))
    if available_now:
        writer.trigger(availableNow=True).start().awaitTermination()
        return None
    return writer.trigger(processingTime=processing_time or "1 minute").start()


# --------------------------------------------------------------------------
# The streams
# --------------------------------------------------------------------------

def order_sums(lines: DataFrame) -> DataFrame:
    """Exact net revenue and number of the lines of each order."""
    net = F.col("quantity") * F.col("unit_price").cast(MONEY) - F.col("discount_amount").cast(MONEY)
    return lines.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.sum(net).cast("decimal(38,2)").alias("net_revenue"), F.count(F.lit(1)).alias("lines"))


def daily_sums(sums: DataFrame, orders: DataFrame) -> DataFrame:
    """Per order date: net line revenue and line count from sums per order.

    Order rows repeat, so orders are reduced to one row per id first. Lines of
    unknown or undated orders are left out until the order is known.
    """
    dated = (orders.where(F.col("order_date").isNotNull())
             .select("order_id", "order_date").dropDuplicates(["order_id"]))
    return sums.join(dated, "order_id").groupBy("order_date").agg(
        F.sum("net_revenue").cast("decimal(38,2)").alias("net_revenue"), F.sum("lines").alias("lines"))


ORDER_SUMS_SCHEMA = T.StructType([T.StructField("order_id", T.LongType()),
                                  T.StructField("net_revenue", T.DecimalType(38, 2)),
                                  T.StructField("lines", T.LongType())])
RETURNS_SCHEMA = T.StructType([T.StructField("return_date", T.DateType()),
                               T.StructField("returns", T.LongType(), False),
                               T.StructField("refund", T.DecimalType(38, 2)),
                               T.StructField("quantity", T.LongType())])
REVIEWS_SCHEMA = T.StructType([T.StructField("review_date", T.DateType()),
                               T.StructField("avg_rating", T.DoubleType()),
                               T.StructField("ratings", T.LongType(), False),
                               T.StructField("low_rate", T.DoubleType())])

OPEN_SCHEMA = T.StructType([T.StructField("order_id", T.LongType()), T.StructField("shopper_id", T.LongType()),
                            T.StructField("order_date", T.DateType()), T.StructField("ship_date", T.DateType())])
LATEST_SCHEMA = T.StructType([T.StructField("latest", T.DateType())])


def streaming_daily_line_revenue(spark: SparkSession, lines_source: str, orders: DataFrame,
                                 state_folder: str) -> DataFrame:
    """Bring the per-day line revenue up to date with every line file present.

    Each micro-batch leaves its sums per order in a folder of its own; a batch
    replayed after a stop writes the same folder again.
    """
    writer = _epoch_writer(f"{state_folder}/order-sums")
    (table_stream(spark, lines_source, SCHEMAS["order_lines"]).writeStream
     .option("checkpointLocation", f"{state_folder}/checkpoint")
     .foreachBatch(lambda batch, batch_id: writer(order_sums(batch), batch_id))
     .trigger(availableNow=True).start().awaitTermination())
    done = finished_batches(spark, f"{state_folder}/order-sums")
    sums = (spark.read.schema(ORDER_SUMS_SCHEMA).parquet(*done) if done
            else spark.createDataFrame([], ORDER_SUMS_SCHEMA))
    return daily_sums(sums, orders)


def streaming_daily_returns(spark: SparkSession, returns_source: str,
                            state_folder: str) -> DataFrame:
    stream = table_stream(spark, returns_source, SCHEMAS["return_lines"])
    run_aggregation(daily_return_totals(stream), state_folder)
    return latest_result(spark, f"{state_folder}/result", RETURNS_SCHEMA)


def streaming_daily_review_stats(spark: SparkSession, reviews_source: str,
                                 state_folder: str) -> DataFrame:
    stream = table_stream(spark, reviews_source, SCHEMAS["product_reviews"])
    run_aggregation(daily_review_stats(stream), state_folder)
    return latest_result(spark, f"{state_folder}/result", REVIEWS_SCHEMA)


def streaming_order_dedup(spark: SparkSession, orders_source: str,
                          state_folder: str) -> DataFrame:
    """Append each order id once to ``state_folder/orders``; return all delivered."""
    schema = SCHEMAS["shop_orders"]
    stream = table_stream(spark, orders_source, schema).dropDuplicates(["order_id"])
    out = f"{state_folder}/orders"
    (stream.writeStream.format("parquet").outputMode("append")
     .option("path", out).option("checkpointLocation", f"{state_folder}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    return spark.read.schema(schema).parquet(out)


def parcel_progress(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Per order id of either stream: its order row, earliest parcel, and latest date seen."""
    ordered = orders.select("order_id", "shopper_id", "order_date", (F.col("order_status") == "cancelled").alias("cancelled"))
    return ordered.unionByName(shipments.select("order_id", "ship_date"), allowMissingColumns=True).groupBy("order_id").agg(
        F.max("shopper_id").alias("shopper_id"), F.max("order_date").alias("order_date"),
        F.max("cancelled").alias("cancelled"), F.min("ship_date").alias("ship_date"),
        F.max(F.greatest("order_date", "ship_date")).alias("latest"))


def streaming_late_shipments(spark: SparkSession, orders_source: str, shipments_source: str, state_folder: str,
                             days: int = 2) -> DataFrame:
    """Orders without a parcel within ``days`` days, after every file of both streams.

    The state store holds one row per order, so a parcel may arrive before its order. Each
    micro-batch passes on the orders that it changed; they are taken off the open list and put
    back if still without a timely parcel. The new list goes to a folder of its own, made from
    the list of the batch before, so a batch replayed after a stop writes the same list again.
    An order is late once any date in the streams lies beyond its due date.
    """
    def before(name: str, batch_id: int, schema: T.StructType) -> DataFrame:
        done = [path for path in finished_batches(spark, f"{state_folder}/{name}")
                if path < f"{path.rpartition('/')[0]}/batch={batch_id:012d}"]
        return spark.read.schema(schema).parquet(done[-1]) if done else spark.createDataFrame([], schema)

    def update(batch: DataFrame, batch_id: int) -> None:
        _epoch_writer(f"{state_folder}/changed")(batch, batch_id)
        changed = spark.read.schema(batch.schema).parquet(f"{state_folder}/changed/batch={batch_id:012d}")
        latest = changed.select("latest").unionByName(before("latest", batch_id, LATEST_SCHEMA))
        _epoch_writer(f"{state_folder}/latest")(latest.agg(F.max("latest").alias("latest")), batch_id)
        in_time = F.coalesce(F.col("ship_date") <= F.date_add("order_date", days), F.lit(False))
        waiting = changed.where(F.col("order_id").isNotNull() & F.col("order_date").isNotNull()
                                & ~F.coalesce("cancelled", F.lit(False)) & ~in_time)
        kept = before("open", batch_id, OPEN_SCHEMA).join(changed, "order_id", "left_anti")
        _epoch_writer(f"{state_folder}/open")(kept.unionByName(waiting.select(*OPEN_SCHEMA.names)), batch_id)

    progress = parcel_progress(table_stream(spark, orders_source, SCHEMAS["shop_orders"]),
                               table_stream(spark, shipments_source, SCHEMAS["shipments"]))
    (progress.writeStream.outputMode("update").option("checkpointLocation", f"{state_folder}/checkpoint")
     .foreachBatch(update).trigger(availableNow=True).start().awaitTermination())
    latest = latest_result(spark, f"{state_folder}/latest", LATEST_SCHEMA)
    return latest_result(spark, f"{state_folder}/open", OPEN_SCHEMA).where(
        F.date_add("order_date", days) < latest.agg(F.max("latest")).scalar())


# --------------------------------------------------------------------------
# Jobs over a folder of tables: the table file is the stream's source
# --------------------------------------------------------------------------

def streaming_daily_line_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    orders = spark.read.schema(SCHEMAS["shop_orders"]).parquet(f"{folder}/shop_orders.parquet")
    return streaming_daily_line_revenue(spark, table_glob(folder, "order_lines"), orders,
                                        job_folder(spark, "line-revenue-stream"))


def streaming_daily_returns_job(spark: SparkSession, folder: str) -> DataFrame:
    return streaming_daily_returns(spark, table_glob(folder, "return_lines"),
                                   job_folder(spark, "returns-stream"))


def streaming_daily_review_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return streaming_daily_review_stats(spark, table_glob(folder, "product_reviews"),
                                        job_folder(spark, "reviews-stream"))


def streaming_order_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    return streaming_order_dedup(spark, table_glob(folder, "shop_orders"),
                                 job_folder(spark, "order-dedup-stream"))


def streaming_late_shipments_job(spark: SparkSession, folder: str) -> DataFrame:
    """Orders not shipped within two days, for staff to chase."""
    return streaming_late_shipments(spark, table_glob(folder, "shop_orders"), table_glob(folder, "shipments"),
                                    job_folder(spark, "late-shipments-stream"))
