"""Ingestion of raw seller export files into typed order lines, with a quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderwright.session import new_job_folder
from orderwright.sources import export_files as ef
from orderwright.sources.tables import read_export_lines


def ingest_lines(spark: SparkSession, lines: DataFrame, folder: str) -> DataFrame:
    """Parse physical export lines, append valid lines to ``folder/order_lines`` and invalid
    records to ``folder/quarantine``, and write the per-file audit report beside them
    (``folder/file_report``).

    The classified records are written once and every output reads that table, so the
    parse runs a single time. Returns the classified records.
    """
    ef.parse_export_lines(lines).write.parquet(f"{folder}/_records")
    classified = spark.read.parquet(f"{folder}/_records")
    ef.typed_lines(classified).write.mode("append").parquet(f"{folder}/order_lines")
    ef.quarantined(classified).write.mode("append").parquet(f"{folder}/quarantine")
    ef.file_report(classified, lines).write.parquet(f"{folder}/file_report")
    return classified


def ingest_landed_files(spark: SparkSession, landing: str, folder: str) -> DataFrame:
    """Ingest the export files landed under ``landing`` (CSV text, any folder depth)."""
    return ingest_lines(spark, ef.read_export_files(spark, landing), folder)


def ingest_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed order lines from the raw-lines table of the export files."""
    folder = new_job_folder(spark, "ingest_export_lines")
    ingest_lines(spark, read_export_lines(spark, data_dir), folder)
    return spark.read.parquet(f"{folder}/order_lines")


def infer_export_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column types a header-and-infer read would give the export files."""
    return ef.infer_types(ef.parse_export_lines(read_export_lines(spark, data_dir)))
