"""Structured Streaming jobs that keep order tables current as exports arrive.

Every job reads a file stream, saves its progress in a checkpoint folder (so a stop
and restart resumes after the last committed micro-batch), and writes each micro-batch
through an idempotent sink. What a micro-batch writes can be combined with what others write, so results do
not depend on how arrivals were split: an export may come in several files and micro-batches, and a
replayed batch never counts twice. Tables can be read as views over the base table and the committed
batches, or saved, with each new batch folded in once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from orderwright.functions.dates import parse_export_time
from orderwright.operators import feed, scd
from orderwright.operators.cleaning import prepare_lines
from orderwright.operators.rollup import combine_rollups, finish_orders, rollup_orders
from orderwright.schemas import (
    EXPORT_TIME,
    ORDER_COLUMNS,
    ORDER_KEY,
    ORDER_KEY_LINE,
    ORDER_LINE_SCHEMA,
    ORDER_SCHEMA,
    ORDER_UPDATE_SCHEMA,
)
from orderwright.sources import export_files as ef
from orderwright.streaming.sinks import batch_writer, read_batches
from orderwright.streaming.tables import Rebuild, fold_batches, with_changes

# Columns of Spark's binary-file source: one row per whole file.
BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

STATUS_COUNTS_SCHEMA = T.StructType([
    T.StructField("event_day", T.DateType()),
    T.StructField("status", T.StringType()),
    T.StructField("lines", T.LongType()),
])

# Export files are small and many: a micro-batch for each would cost more than the work in it.
INGEST_BYTES = 256 << 20

# A state store that keeps per-order state on local disk instead of the executor heap.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _start(df: DataFrame, checkpoint: str, fn, output_mode: str = "append",
           max_files: int | None = None) -> StreamingQuery:
    writer = (df.writeStream.outputMode(output_mode).foreachBatch(fn)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    return writer.start()


def _file_stream(spark: SparkSession, path: str, schema, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(path)


def _latest_per_key(df: DataFrame, key: str, order: list) -> DataFrame:
    """One row per key: the one with the greatest ``order`` (a single aggregation)."""
    cols = [c for c in df.columns if c not in ("__order", key)]
    ranked = df.withColumn("__order", F.struct(*order))
    latest = ranked.groupBy(key).agg(F.max_by(F.struct(*cols), F.col("__order")).alias("__row"))
    return latest.select(key, *[F.col(f"__row.{c}").alias(c) for c in cols])


# --- order roll-up from a stream of order lines --------------------------------------

def run_order_rollup(spark: SparkSession, lines_path: str, checkpoint: str, out: str,
                     max_files: int | None = None) -> None:
    """Roll arriving order-line files into order rows until no file is left, then stop.

    Per-order sums and maxima live in the streaming state store; every micro-batch
    emits the orders it changed, finished into the 36 order columns.
    """
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    lines = _file_stream(spark, lines_path, ORDER_LINE_SCHEMA, max_files)
    rolled = rollup_orders(prepare_lines(lines))
    q = _start(rolled, checkpoint, batch_writer(out, finish_orders), "update")
    q.awaitTermination()


def _latest_emissions(_: DataFrame, changes: DataFrame) -> DataFrame:
    return _latest_per_key(changes, ORDER_KEY, [F.col("batch_id")])


def rolled_order_table(spark: SparkSession, out: str) -> DataFrame:
    """The order table maintained by :func:`run_order_rollup`: each order's latest emission."""
    return _view(spark.createDataFrame([], ORDER_SCHEMA), out, _latest_emissions)


def save_rolled_orders(spark: SparkSession, out: str, root: str) -> DataFrame:
    """The same, folded into the versioned table at ``root``."""
    return fold_batches(spark.createDataFrame([], ORDER_SCHEMA), out, root, ORDER_KEY, _latest_emissions, whole=True)


def _view(base: DataFrame, out: str, rebuild: Rebuild) -> DataFrame:
    changes = read_batches(base.sparkSession, out)
    return base if changes is None else with_changes(base, base, changes, ORDER_KEY, rebuild)


# --- the daily exports: type 1 upserts and the type 2 dimension -----------------------

def run_export_updates(spark: SparkSession, updates_path: str, checkpoint: str, out: str,
                       max_files: int | None = None) -> None:
    """Land each micro-batch of exports as sums and maxima per order and export.

    They serve both the order table and the type 2 dimension.
    """
    updates = _file_stream(spark, updates_path, ORDER_UPDATE_SCHEMA, max_files)
    q = _start(updates, checkpoint, batch_writer(out, _parts))
    q.awaitTermination()


def _parts(batch: DataFrame) -> DataFrame:
    """The share of each order's roll-up, per export, that a micro-batch holds."""
    return (rollup_orders(prepare_lines(batch), keys=(ORDER_KEY_LINE, EXPORT_TIME))
            .withColumn(ORDER_KEY, F.col(ORDER_KEY_LINE)))


def _export_orders(parts: DataFrame) -> DataFrame:
    """One order row per order and export, whatever micro-batches its lines came in."""
    parts = parts.withColumn(ORDER_KEY_LINE, F.col(ORDER_KEY))  # a fold has dealt them by that column
    return finish_orders(combine_rollups(parts, (ORDER_KEY_LINE, EXPORT_TIME)), keep=[EXPORT_TIME])


def _latest_states(_: DataFrame, parts: DataFrame) -> DataFrame:
    return feed.latest_of_exports(_export_orders(parts))


def upserted_order_table(base: DataFrame, out: str) -> DataFrame:
    """Base order table overwritten by each order's latest exported state."""
    return _view(base.select(*ORDER_COLUMNS), out, _latest_states)


def save_upserted_orders(base: DataFrame, out: str, root: str) -> DataFrame:
    """The same, folded into the versioned table at ``root``."""
    return fold_batches(base.select(*ORDER_COLUMNS), out, root, ORDER_KEY, _latest_states)


def _versions_with(compare: list[str]) -> Rebuild:
    return lambda first, parts: scd.scd2_apply(first, _export_orders(parts), ORDER_KEY, EXPORT_TIME, compare=compare)


def scd2_dimension(initial: DataFrame, out: str, compare: list[str]) -> DataFrame:
    """The type 2 dimension: the initial load with every committed export applied."""
    return _view(initial, out, _versions_with(compare))


def save_scd2_dimension(initial: DataFrame, out: str, root: str, compare: list[str]) -> DataFrame:
    """The same, folded into the versioned table at ``root``."""
    return fold_batches(initial, out, root, ORDER_KEY, _versions_with(compare))


# --- status counts with a watermark ---------------------------------------------------

def _events(updates: DataFrame) -> DataFrame:
    return (updates.withColumn("event_time", parse_export_time("updateTime"))
            .where(F.col("event_time").isNotNull()))


def run_status_counts_native(spark: SparkSession, updates_path: str, checkpoint: str, out: str,
                             delay: str = "7 days", max_files: int | None = 1) -> None:
    """Status counts with Spark's own event-time watermark (one export per micro-batch).

    The watermark before a micro-batch is the latest event time of earlier batches
    minus ``delay``. Spark drops rows at or below it; event times are whole minutes,
    so one extra millisecond of delay drops exactly the rows strictly below it.
    """
    events = _events(_file_stream(spark, updates_path, ORDER_UPDATE_SCHEMA, max_files))
    counts = (events.withWatermark("event_time", f"{delay} 1 millisecond")
              .groupBy("event_time", "status").agg(F.count(F.lit(1)).alias("lines")))
    q = _start(counts, checkpoint, batch_writer(out, lambda b: b), "update")
    q.awaitTermination()


def native_counts_per_day(spark: SparkSession, out: str) -> DataFrame:
    """Final counts per event day and status from :func:`run_status_counts_native`."""
    changes = read_batches(spark, out)
    if changes is None:
        return spark.createDataFrame([], STATUS_COUNTS_SCHEMA)
    latest = (changes.groupBy("event_time", "status")
              .agg(F.max_by("lines", "batch_id").alias("lines")))
    return (latest.groupBy(F.to_date("event_time").alias("event_day"), "status")
            .agg(F.sum("lines").cast("long").alias("lines")))


def run_status_counts(spark: SparkSession, updates_path: str, checkpoint: str, out: str,
                      max_files: int | None = None) -> None:
    """Land each micro-batch's status events, counted per export and event minute."""
    def count(batch: DataFrame) -> DataFrame:
        return _events(batch).groupBy(EXPORT_TIME, "event_time", "status").agg(F.count(F.lit(1)).alias("lines"))

    updates = _file_stream(spark, updates_path, ORDER_UPDATE_SCHEMA, max_files)
    q = _start(updates, checkpoint, batch_writer(out, count))
    q.awaitTermination()


def status_counts_per_day(spark: SparkSession, out: str, delay: str = "7 days") -> DataFrame:
    """Counts per event day and status, without the events that came too late.

    An export's watermark is the latest event time of all earlier exports minus ``delay``; the first has none.
    It is worked out here, from everything landed, so neither the order of arrival nor the split of an
    export over micro-batches matters.
    """
    counts = read_batches(spark, out)
    if counts is None:
        return spark.createDataFrame([], STATUS_COUNTS_SCHEMA)
    latest = counts.groupBy(EXPORT_TIME).agg(F.max("event_time").alias("latest"))
    earlier = Window.orderBy(EXPORT_TIME).rowsBetween(Window.unboundedPreceding, -1)
    marks = latest.select(EXPORT_TIME, (F.max("latest").over(earlier) - F.expr(f"INTERVAL {delay}")).alias("watermark"))
    # One row per export, so the window is short and the broadcast small.
    return (counts.join(F.broadcast(marks), EXPORT_TIME)
            .where(F.col("watermark").isNull() | (F.col("event_time") >= F.col("watermark")))
            .groupBy(F.to_date("event_time").alias("event_day"), "status")
            .agg(F.sum("lines").cast("long").alias("lines")))


# --- export files --------------------------------------------------------------------

def run_export_ingest(spark: SparkSession, landing: str, checkpoint: str, out: str,
                      max_files: int | None = None) -> None:
    """Ingest arriving export files: valid lines and quarantined records per micro-batch.

    A micro-batch takes the files that have arrived, oldest first, up to INGEST_BYTES or ``max_files``.
    """
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    else:
        reader = reader.option("maxBytesPerTrigger", str(INGEST_BYTES))
    files = reader.load(landing)
    lines = ef.whole_files_to_lines(files.select("path", "content"))

    def run(batch: DataFrame, batch_id: int) -> None:
        classified = ef.parse_export_lines(batch).persist()
        ef.typed_lines(classified).write.mode("overwrite").parquet(
            f"{out}/order_lines/batch_id={batch_id}")
        ef.quarantined(classified).write.mode("overwrite").parquet(
            f"{out}/quarantine/batch_id={batch_id}")
        classified.unpersist()

    q = _start(lines, checkpoint, run)
    q.awaitTermination()


def ingested_lines(spark: SparkSession, out: str) -> DataFrame:
    """Valid order lines landed by :func:`run_export_ingest`."""
    lines = read_batches(spark, f"{out}/order_lines")
    if lines is None:
        return spark.createDataFrame(
            [], T.StructType([T.StructField("file_name", T.StringType())] + ORDER_LINE_SCHEMA.fields))
    return lines.drop("batch_id")
