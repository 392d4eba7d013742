"""What users and customers do over time, told as soon as it is certain: visits that have ended,
first purchases, and customers who have stopped ordering.

The jobs take rows in the order of their time and append each result once. The watermark is the
latest time seen so far, so a row older than one of an earlier batch would come too late. State lives
in Spark's state store and survives restarts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starsight.session import SETTINGS
from starsight.sources import landing as ld
from starsight.streaming.batches import create_batches, read_batches, write_batch

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
#: A visit ends when its user has been quiet for this long; one microsecond less, as Spark joins
#: windows that touch.
PAUSE = "1799 seconds 999999 microseconds"
#: Orders less than 90 days apart belong together.
ACTIVE = "7775999 seconds 999999 microseconds"
ORDERS = pa.schema([("customer_key", pa.int64()), ("order_number", pa.string()),
                    ("arrived", pa.int64())])


def _of_interest(condition: str) -> Column:
    """A filter on rows that still lets the others move the watermark on: naming its column keeps
    Spark from filtering before the time of all rows is seen."""
    return F.when(F.col("at").isNotNull(), F.expr(condition))


def append_rows(rows: DataFrame, folder: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Append the rows of a stream to a folder of Parquet files, each exactly once."""
    return rows.writeStream.outputMode("append").format("parquet").option(
        "checkpointLocation", checkpoint).trigger(**trigger).start(folder)


def start_visits(events: DataFrame, folder: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Append each visit to ``folder`` once it has ended: the user, its first and last event, and how
    many events and purchases it had.

    An event 30 minutes or more after the user's previous one begins a new visit. Rows without a user
    move time on but belong to no visit. Events are counted by id; the ids of a visit are kept until
    it ends.
    """
    timed = events.withColumn("at", F.col("ts").cast("timestamp")).withWatermark("at", "0 seconds")
    bought = F.when(F.col("event_type") == "purchase", F.col("event_id"))
    visits = timed.where(_of_interest("user_id is not null")).groupBy("user_id", F.session_window("at", PAUSE)).agg(
        F.min("ts").alias("visit_start"), F.max("ts").alias("visit_end"),
        F.size(F.collect_set("event_id")).cast("bigint").alias("events"),
        F.size(F.collect_set(bought)).cast("bigint").alias("purchases"))
    return append_rows(visits.drop("session_window"), folder, checkpoint, trigger)


def _first_arrivals(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first arrival of each order among the rows of a task, and a row without a customer that
    holds the latest time of all."""
    rows = pa.Table.from_batches(parts, ORDERS)
    orders = rows.filter(pc.is_valid(rows["customer_key"])).group_by(
        ["customer_key", "order_number"]).aggregate([("arrived", "min")])
    latest = pa.table([[None], [None], [pc.max(rows["arrived"])]], schema=ORDERS)
    for found in (orders.select(["customer_key", "order_number", "arrived_min"]), latest):
        yield from found.rename_columns(ORDERS.names).to_batches()


def start_dormant_customers(landing: DataFrame, folder: str, checkpoint: str,
                            trigger: dict) -> StreamingQuery:
    """Append a row to ``folder`` when a customer has not ordered for 90 days: the arrival of the last
    order, the day 90 days later, and the number of orders since the customer's previous such pause.
    :func:`dormant_customers` reads them with the number of all orders until then.

    ``landing`` holds the web shop's lines as exported, in the order of ``ingested_at``, which every
    line moves on, valid or not. An order arrives with its first valid line; later ones of the same
    number are no new orders. Order numbers are kept in the state store on disk, also those of very
    busy customers. Of the lines that a micro-batch brings for an order, Spark would keep any one, so
    the earliest is picked before.
    """
    landing.sparkSession.conf.set(STATE_STORE, SETTINGS[STATE_STORE])  # others keep it in memory
    wanted = F.expr("is_valid and order_number is not null")
    lines = ld.parse_landing(landing).select(
        F.when(wanted, F.col("customer_key")).alias("customer_key"), "order_number",
        F.unix_micros(F.col("ingested_at").cast("timestamp")).alias("arrived"))
    firsts = lines.repartition("customer_key", "order_number").mapInArrow(
        _first_arrivals, lines.schema).withColumn("at", F.timestamp_micros("arrived"))
    orders = firsts.withWatermark("at", "0 seconds").where(
        _of_interest("customer_key is not null")).dropDuplicates(["customer_key", "order_number"])
    last = F.max("at").cast("timestamp_ntz")
    pauses = orders.groupBy("customer_key", F.session_window("at", ACTIVE)).agg(
        last.alias("last_order_at"), (last + F.expr("interval 90 days")).alias("dormant_at"),
        F.count("*").alias("new_orders"))
    return append_rows(pauses.drop("session_window"), folder, checkpoint, trigger)


def dormant_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The pauses that :func:`start_dormant_customers` has written so far, each with the number of all
    orders until then.

    A customer's pauses are written in the order of time, so later ones change no earlier row.
    """
    until = Window.partitionBy("customer_key").orderBy("last_order_at")
    return spark.read.schema(PAUSES).parquet(folder).select(
        "customer_key", "last_order_at", "dormant_at", F.sum("new_orders").over(until).alias("orders"))


def start_first_purchases(landing: DataFrame, folder: str, checkpoint: str,
                          trigger: dict) -> StreamingQuery:
    """Add each customer's first valid web-shop line to ``folder`` when it arrives: the earliest by
    ``ingested_at``, then the smaller source_file and line_no. It is never rewritten.

    Spark keeps one row per customer in its state store, with the time of the micro-batch that
    brought it. Of the customers a batch touches, only those that are new in it are passed on, so no
    batch reads what earlier ones have written. Read the result with :func:`first_purchases`.
    """
    create_batches(landing.sparkSession, folder, T.StructType.fromDDL(FIRST_PURCHASES))
    batch_time = F.current_timestamp()  # the same for all rows of a batch, also when it is repeated
    lines = ld.load_sales_landing(landing).where(F.col("customer_key").isNotNull()).withColumn(
        "batch", batch_time)
    firsts = lines.groupBy("customer_key").agg(F.min(F.struct(
        "batch", F.col("ingested_at").alias("first_seen_at"), "source_file", "line_no",
        "order_number", "order_date")).alias("first"))
    new = firsts.where(F.col("first.batch") == batch_time).select(
        "customer_key", "first.first_seen_at", "first.order_number", "first.order_date")
    return new.writeStream.outputMode("update").foreachBatch(
        lambda rows, batch_id: write_batch(rows, folder, batch_id)).option(
        "checkpointLocation", checkpoint).trigger(**trigger).start()


def first_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """The first purchases that :func:`start_first_purchases` has written so far."""
    return read_batches(spark, folder, T.StructType.fromDDL(FIRST_PURCHASES)).drop("batch_id")


FIRST_PURCHASES = ("customer_key bigint, first_seen_at timestamp_ntz, order_number string, "
                   "order_date date")
VISITS = ("user_id bigint, visit_start timestamp_ntz, visit_end timestamp_ntz, events bigint, "
          "purchases bigint")
PAUSES = ("customer_key bigint, last_order_at timestamp_ntz, dormant_at timestamp_ntz, "
          "new_orders bigint")
