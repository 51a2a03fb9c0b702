"""Continuous ingestion of rating lines that keep arriving.

New line records (``file, line_no, line``: one delimited line with its position) land as
Parquet files in a folder. A Structured Streaming query parses each line once, exactly as the
lenient batch ingest does, and appends typed rows and quarantined lines to one table
partitioned by kind, which :func:`ratelens.sources.ingest.read_ingested` reads.

Exactly once across stops and restarts comes from Spark itself: the query records the
files it has consumed in its checkpoint, and the file sink commits each micro-batch in
its ``_spark_metadata`` log, so readers of the output see every line once. There is
no watermark: a line is never dropped for arriving late.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from ratelens.sources.ingest import RATING_BAD_COLUMNS, RATING_ROW_COLUMNS, rows_and_quarantine
from ratelens.sources.parsers import parse_ratings_lenient

LINE_SCHEMA = "file STRING, line_no BIGINT, line STRING"


def start_rating_line_ingest(spark: SparkSession, landing: str, table_path: str, checkpoint: str,
                             available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the ingest; with ``available_now`` it stops once every landed file is processed
    (a scheduled run), otherwise it keeps running."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    parsed = parse_ratings_lenient(reader.parquet(landing))
    writer = (rows_and_quarantine(parsed, RATING_ROW_COLUMNS, RATING_BAD_COLUMNS).writeStream.format("parquet")
              .partitionBy("kind").option("path", table_path).option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
