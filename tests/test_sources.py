"""CSV exports and landed export files: exact round trips on awkward values."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import types as T

from orderwright.schemas import ORDER_SCHEMA, ORDER_UPDATE_SCHEMA
from orderwright.sources import export_files as ef
from orderwright.streaming import jobs
from orderwright.streaming.sinks import batch_writer, read_batches

# Made-up text values chosen to stress quoting, separators, blanks and Unicode.
AWKWARD = ["", None, "a|b", 'say "hi"', "line1\nline2", "tab\there", " pad ",
           "Giao hàng thành công", "cr\r\nlf", '"', "a,b", "fragile | keep dry"]

SCHEMA = T.StructType([T.StructField("i", T.LongType()), T.StructField("v", T.StringType())])


def test_landed_files_read_back_as_their_lines(spark, tmp_path):
    # Made-up export file content: BOM, CRLF endings, a quoted line break and a blank line.
    text = "\ufefforderItemId,x\r\n1,\"a\nb\"\r\n\r\n2,c"
    landing = tmp_path / "landing" / "file_name=orders_export_x.csv"
    landing.mkdir(parents=True)
    (landing / "part-0.txt").write_text(text + "\n", encoding="utf-8")
    rows = ef.read_export_files(spark, str(tmp_path / "landing")).orderBy("line_no").collect()
    assert [(r.file_name, r.line_no, r.line) for r in rows] == [
        ("orders_export_x.csv", i + 1, ln) for i, ln in enumerate(text.split("\n"))]


def test_replayed_micro_batch_replaces_its_own_output(spark, tmp_path):
    out = str(tmp_path / "sink")
    write = batch_writer(out, lambda df: df)
    assert read_batches(spark, out) is None
    write(spark.createDataFrame([(1, "a")], "k long, v string"), 0)
    write(spark.createDataFrame([(2, "b")], "k long, v string"), 1)
    # Batch 1 runs again after a failure, with the rows it read the second time.
    write(spark.createDataFrame([(2, "b"), (3, "c")], "k long, v string"), 1)
    got = sorted((r.batch_id, r.k, r.v) for r in read_batches(spark, out).collect())
    assert got == [(0, 1, "a"), (1, 2, "b"), (1, 3, "c")]


def test_upsert_stream_restarts_from_its_checkpoint(spark, tmp_path):
    def export_rows(day, status):
        # Made-up export rows of one order, exported on the given day.
        row = {f.name: None for f in ORDER_UPDATE_SCHEMA.fields}
        row.update(orderItemId=1, orderNumber=7, deliveryType="standard",
                   createTime="05 Mar 2021 07:08", status=status, itemName="x", sellerSku="s",
                   exportedAt=datetime(2022, 1, day, 6, 0))
        return spark.createDataFrame([tuple(row[f.name] for f in ORDER_UPDATE_SCHEMA.fields)],
                                     ORDER_UPDATE_SCHEMA)

    landing, cp, out = (str(tmp_path / n) for n in ("landing", "cp", "out"))
    export_rows(2, "shipped").write.parquet(f"{landing}/d=2")
    jobs.run_export_updates(spark, landing, cp, out)
    export_rows(3, "delivered").write.parquet(f"{landing}/d=3")
    jobs.run_export_updates(spark, landing, cp, out)
    jobs.run_export_updates(spark, landing, cp, out)  # nothing new arrived: no batch
    base = spark.createDataFrame([], ORDER_SCHEMA)
    table = jobs.upserted_order_table(base, out).collect()
    assert [(r.source_order_id, r.status) for r in table] == [(7, "delivered")]
    assert read_batches(spark, out).select("batch_id").distinct().count() == 2


def test_stream_views_before_any_batch_are_empty(spark, tmp_path):
    out = str(tmp_path / "nothing")
    assert jobs.rolled_order_table(spark, out).count() == 0
    assert jobs.status_counts_per_day(spark, out).columns == ["event_day", "status", "lines"]
    assert jobs.native_counts_per_day(spark, out).count() == 0
    assert jobs.ingested_lines(spark, out).count() == 0
